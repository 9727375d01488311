WITH measured AS (
    SELECT *,
           unnest(['goals', 'assists', 'yellow_cards', 'red_cards']) AS measure,
           unnest([goals, assists, yellow_cards, red_cards]) AS value
    FROM ${player_statistics_mart}
)
SELECT competition_id, season, measure,
       row_number() OVER (
           PARTITION BY competition_id, season, measure
           ORDER BY value DESC, player_id, first_name, player_last_name, club
       )::INT AS place,
       player_id, first_name, player_last_name, club, value
FROM measured
WHERE value > 0
QUALIFY place <= 20
