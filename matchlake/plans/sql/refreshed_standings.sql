-- Standings from each match's newest document of either table.
WITH sides AS (
    SELECT competition_id, season, unnest([home, away]) AS team_id,
           unnest(string_split(score, ' - '))::INT AS scored,
           unnest(list_reverse(string_split(score, ' - ')))::INT AS conceded
    FROM ${newest_crawls}
    WHERE home <> away AND regexp_full_match(score, '[0-9]{1,3} - [0-9]{1,3}')
)
SELECT competition_id, season, team_id,
       count(*) AS played,
       count(*) FILTER (scored > conceded) AS won,
       count(*) FILTER (scored = conceded) AS drawn,
       count(*) FILTER (scored < conceded) AS lost,
       sum(scored)::BIGINT AS gs,
       sum(conceded)::BIGINT AS ga,
       3 * won + drawn AS points
FROM sides
GROUP BY competition_id, season, team_id
