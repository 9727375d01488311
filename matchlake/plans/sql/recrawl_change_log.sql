WITH versions AS (
    SELECT * FROM ${all_crawls}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, crawled_at ORDER BY recrawled DESC) = 1
), fields AS (
    SELECT id, crawled_at,
           unnest(['week', 'date', 'home', 'away', 'score', 'motm']) AS field,
           unnest([week::VARCHAR, date, home, away, score, motm]) AS shown,
           NULL::VARCHAR AS content
    FROM versions
    UNION ALL
    SELECT id, crawled_at,
           unnest(['goals', 'assists', 'yellow_cards', 'red_cards', 'startings', 'subs']),
           unnest([len(goals), len(assists), len(yellow_cards), len(red_cards),
                   len(startings), len(subs)])::VARCHAR,
           unnest([goals::VARCHAR, assists::VARCHAR, yellow_cards::VARCHAR, red_cards::VARCHAR,
                   startings::VARCHAR, subs::VARCHAR])
    FROM versions
)
SELECT id, crawled_at, lag(crawled_at) OVER history AS previous_at, field,
       lag(shown) OVER history AS old_value, shown AS new_value
FROM fields
WINDOW history AS (PARTITION BY id, field ORDER BY crawled_at)
QUALIFY previous_at IS NOT NULL
    AND (old_value IS DISTINCT FROM new_value OR lag(content) OVER history IS DISTINCT FROM content)
