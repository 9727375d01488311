SELECT date_trunc('hour', fetched_at) AS window_start,
       if(contains(url, '?tab='), string_split(url, '?tab=')[-1], 'none') AS tab,
       count(*) AS fetches,
       count(*) FILTER (regexp_full_match(coalesce(html, ''), '[ \t\n\r]*')) AS empty_pages,
       sum(coalesce(strlen(html), 0))::BIGINT AS total_bytes,
       max(coalesce(strlen(html), 0)) AS max_bytes
FROM match_pages
GROUP BY ALL
