SELECT competition_id, season, stadiums.team_id, stadium, capacity, image_link, location,
       name, link, est
FROM teams
JOIN stadiums
  ON stadiums.team_id = try_cast(regexp_extract(teams.team_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
