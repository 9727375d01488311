WITH weeks AS (
    SELECT competition_id, season, week, max(crawled_at) AS crawled_at,
           count(DISTINCT match_recrawls.crawled_at) AS crawls
    FROM match_recrawls
    GROUP BY competition_id, season, week
)
SELECT competition_id, season, week, crawled_at, crawls, count(id) AS match_count,
       coalesce(sum(len(goals)), 0)::BIGINT AS goal_count
FROM weeks
LEFT JOIN (SELECT DISTINCT * FROM match_recrawls WHERE id IS NOT NULL) AS found
  USING (competition_id, season, week, crawled_at)
GROUP BY ALL
