WITH sides AS (
    SELECT competition_id, season,
           unnest([home_name, away_name]) AS team, unnest(['home', 'away']) AS venue,
           unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS conceded
    FROM ${silver_match_score}
)
SELECT competition_id, season, team, venue,
       count(*) AS played,
       count(*) FILTER (scored > conceded) AS won,
       count(*) FILTER (scored = conceded) AS drawn,
       count(*) FILTER (scored < conceded) AS lost,
       sum(scored)::BIGINT AS gs,
       sum(conceded)::BIGINT AS ga
FROM sides
GROUP BY ALL
