-- One row per entry of every document's four event lists.
WITH lists AS (
    SELECT competition_id, season, week, id AS match_id, crawled_at,
           unnest(['goals', 'assists', 'yellow_cards', 'red_cards']) AS kind,
           unnest([goals, assists, yellow_cards, red_cards]) AS entries
    FROM match_docs
), numbered AS (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1)::INT AS seq, unnest(entries) AS entry
    FROM lists
)
SELECT * EXCLUDE (entry), entry.name AS name, entry.minute AS minute FROM numbered
