WITH sides AS (
    SELECT competition_id, season, home_name AS team, home_score AS scored, away_score AS conceded
    FROM ${silver_match_score} AS match_score
    UNION ALL
    SELECT competition_id, season, away_name, away_score, home_score
    FROM ${silver_match_score} AS match_score
), records AS (
    SELECT competition_id, season, team,
           count(*) AS played,
           count(*) FILTER (WHERE scored > conceded) AS won,
           count(*) FILTER (WHERE scored = conceded) AS drawn,
           count(*) FILTER (WHERE scored < conceded) AS lost,
           CAST(sum(scored) AS BIGINT) AS gs,
           CAST(sum(conceded) AS BIGINT) AS ga
    FROM sides
    GROUP BY competition_id, season, team
), placed AS (
    SELECT *,
           CAST(row_number() OVER (
               PARTITION BY competition_id, season
               ORDER BY points DESC, gd DESC NULLS LAST, gs DESC NULLS LAST, team NULLS LAST
           ) AS INT) AS place
    FROM (SELECT *, gs - ga AS gd, 3 * won + drawn AS points FROM records) AS totals
)
SELECT placed.competition_id, placed.season, place, team, played, won, drawn, lost, gs, ga, gd, points,
       stadium, capacity, location, link, est
FROM placed
LEFT JOIN ${silver_team_info} AS club
  ON club.competition_id = placed.competition_id AND club.season = placed.season
 AND club.name = placed.team
