WITH replaced AS (
    SELECT competition_id, season, week, max(crawled_at) AS crawled_at
    FROM ${all_crawls} AS crawl
    GROUP BY competition_id, season, week
    HAVING max(crawl.crawled_at) FILTER (recrawled) = max(crawl.crawled_at)
)
SELECT competition_id, season, week, id, crawled_at, score, motm,
       coalesce(len(goals), 0)::INT AS goal_count, false AS replaced
FROM match_docs ANTI JOIN replaced USING (competition_id, season, week)
UNION ALL
SELECT DISTINCT competition_id, season, week, id, crawled_at, score, motm,
       coalesce(len(goals), 0)::INT, true
FROM match_recrawls JOIN replaced USING (competition_id, season, week, crawled_at)
WHERE id IS NOT NULL
