SELECT competition_id, season, team_id, player_id, name, club, position, nation, img_url,
       CASE WHEN len(tokens) > 1 THEN tokens[1] ELSE '' END AS first_name,
       CASE WHEN len(tokens) > 2 THEN tokens[-2] || ' ' || tokens[-1] ELSE tokens[-1] END AS last_name
FROM (SELECT *, string_split(name, ' ') AS tokens FROM players)
