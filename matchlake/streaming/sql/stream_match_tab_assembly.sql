WITH tabs AS (
    SELECT regexp_replace(url, '\?tab=[a-z]+$', '') AS link, string_split(url, '=')[-1] AS tab,
           last(page_id ORDER BY fetched_at, page_id) AS latest_page, min(fetched_at) AS first_seen
    FROM match_pages
    WHERE regexp_matches(url, '\?tab=(stats|lineups|recap)$') AND html <> ''
    GROUP BY ALL
)
SELECT link,
       max(latest_page) FILTER (tab = 'stats') AS stats_page_id,
       max(latest_page) FILTER (tab = 'lineups') AS lineups_page_id,
       max(latest_page) FILTER (tab = 'recap') AS recap_page_id,
       count(*) = 3 AS complete,
       CASE WHEN count(*) = 3 THEN max(first_seen) END AS ready_at
FROM tabs
GROUP BY link
