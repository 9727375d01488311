SELECT id, competition_id, season, week, crawled_at, score, motm,
       coalesce(len(goals), 0)::INT AS goal_count,
       CASE WHEN id NOT IN (SELECT id FROM match_docs) THEN 'inserted'
            WHEN recrawled THEN 'updated'
            ELSE 'kept' END AS action
FROM ${newest_crawls}
