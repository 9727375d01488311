WITH lineups AS (
    SELECT DISTINCT id, season, startings, unnest(list_concat(startings, subs)) AS player_id
    FROM ${latest_match_docs}
), played AS (
    SELECT player_id, count(*) AS appearances,
           count(*) FILTER (list_contains(startings, player_id)) AS starts,
           count(DISTINCT season) AS seasons
    FROM lineups
    WHERE player_id <> 'placeholder'
    GROUP BY ALL
), credits AS (
    SELECT player_id, kind FROM ${events_resolved_by_lineup}
    UNION ALL SELECT motm, 'awards' FROM ${latest_match_docs}
)
SELECT player_id, appearances, starts, seasons,
       count(*) FILTER (kind = 'goals') AS goals,
       count(*) FILTER (kind = 'assists') AS assists,
       count(*) FILTER (kind = 'yellow_cards') AS yellow_cards,
       count(*) FILTER (kind = 'red_cards') AS red_cards,
       count(*) FILTER (kind = 'awards') AS awards
FROM played LEFT JOIN credits USING (player_id)
GROUP BY ALL
