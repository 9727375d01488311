SELECT DISTINCT competition_id, season, week, match_id, crawled_at, kind, seq, name, minute
FROM ${match_events}
