WITH lineups AS (
    SELECT DISTINCT id, competition_id, season, startings, unnest(list_concat(startings, subs)) AS player_id
    FROM ${latest_match_docs}
), credits AS (
    SELECT competition_id, season, player_id, if(list_contains(startings, player_id), 'start', 'sub') AS kind
    FROM lineups
    UNION ALL SELECT competition_id, season, player_id, kind FROM ${events_resolved_by_lineup}
    UNION ALL SELECT competition_id, season, motm, 'awards' FROM ${latest_match_docs}
)
SELECT competition_id, season, player_id,
       count(*) FILTER (kind IN ('start', 'sub')) AS appearances,
       count(*) FILTER (kind = 'start') AS starts,
       count(*) FILTER (kind = 'goals') AS goals,
       count(*) FILTER (kind = 'assists') AS assists,
       count(*) FILTER (kind = 'yellow_cards') AS yellow_cards,
       count(*) FILTER (kind = 'red_cards') AS red_cards,
       count(*) FILTER (kind = 'awards') AS awards
FROM credits
WHERE player_id <> 'placeholder'
GROUP BY ALL
