SELECT table_name, competition_id, season, week, count(*) AS row_count
FROM (
    SELECT 'goals_assists' AS table_name, competition_id, season, week FROM ${gold_goals_assists}
    UNION ALL SELECT 'cards', competition_id, season, week FROM ${gold_cards}
    UNION ALL SELECT 'appearance', competition_id, season, week FROM ${silver_appearance}
    UNION ALL SELECT 'match_score', competition_id, season, week FROM ${silver_match_score}
)
GROUP BY ALL
