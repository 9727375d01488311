WITH minutes AS (
    SELECT competition_id, kind,
           try_cast(regexp_extract(minute, '^([0-9]{1,3})([^0-9]|$)', 1) AS INT) AS base
    FROM ${match_events}
), ordered AS (
    SELECT competition_id, kind, count(*) AS event_count, list(base ORDER BY base) AS bases
    FROM minutes
    WHERE base IS NOT NULL
    GROUP BY ALL
)
SELECT competition_id, kind, event_count,
       bases[(event_count + 9) // 10] AS p10,
       bases[(5 * event_count + 9) // 10] AS p50,
       bases[(9 * event_count + 9) // 10] AS p90
FROM ordered
