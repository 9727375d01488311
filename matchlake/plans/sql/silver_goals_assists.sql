SELECT competition_id, season, week, match_id, minute AS goal_minute, name AS last_name,
       (kind = 'goals')::INT AS cate
FROM ${match_events}
WHERE kind IN ('goals', 'assists')
