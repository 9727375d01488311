WITH lineups AS (
    SELECT competition_id, season, id AS match_id, unnest(list_concat(startings, subs)) AS player_id
    FROM ${latest_match_docs}
), fielded AS (
    SELECT DISTINCT match_id, player_id, last_name AS name
    FROM lineups JOIN ${silver_player_info} AS player USING (competition_id, season, player_id)
    WHERE player_id <> 'placeholder'
)
SELECT competition_id, season, match_id, kind, seq, name, minute,
       count(player_id)::INT AS candidates,
       CASE WHEN count(player_id) = 1 THEN min(player_id) END AS player_id
FROM ${latest_match_events} AS event LEFT JOIN fielded USING (match_id, name)
GROUP BY competition_id, season, match_id, kind, seq, name, minute
