WITH docs AS (
    SELECT *,
           [try_cast(regexp_extract(piece, '^\s*([+-]?[0-9]+)\s*$', 1) AS INT)
            FOR piece IN string_split(score, ' - ')] AS scores
    FROM match_docs
)
SELECT docs.competition_id, docs.season, docs.week, docs.id AS match_id,
       host.name AS home_name, guest.name AS away_name,
       scores[1] AS home_score, scores[2] AS away_score,
       best.name, best.club, best.nation, best.position
FROM docs
LEFT JOIN teams AS host
  ON host.competition_id = docs.competition_id AND host.season = docs.season
 AND host.team_id = docs.home
LEFT JOIN teams AS guest
  ON guest.competition_id = docs.competition_id AND guest.season = docs.season
 AND guest.team_id = docs.away
LEFT JOIN players AS best
  ON best.competition_id = docs.competition_id AND best.season = docs.season
 AND best.player_id = docs.motm
