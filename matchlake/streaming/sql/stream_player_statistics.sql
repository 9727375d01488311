SELECT competition_id, season, player_id,
       count(*) FILTER (kind = 'goals') AS goals,
       count(*) FILTER (kind = 'assists') AS assists,
       count(*) FILTER (kind = 'yellow_cards') AS yellow_cards,
       count(*) FILTER (kind = 'red_cards') AS red_cards
FROM ${latest_match_events} AS event
JOIN (
    SELECT DISTINCT competition_id, season, player_id, last_name AS name FROM ${silver_player_info}
) AS player USING (competition_id, season, name)
GROUP BY ALL
