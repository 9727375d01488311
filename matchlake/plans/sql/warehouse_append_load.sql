WITH offered AS (
    SELECT 'goals_assists' AS table_name, competition_id, season,
           greatest(length(first_name), length(player_last_name), length(club), length(nation),
                    length(goal_minute)) > 100 OR length(position) > 50 AS too_long
    FROM ${gold_goals_assists}
    UNION ALL
    SELECT 'cards', competition_id, season,
           greatest(length(first_name), length(player_last_name), length(club), length(nation)) > 100
           OR length(position) > 50 OR length(minute) > 10
    FROM ${gold_cards}
    UNION ALL SELECT 'appearance', competition_id, season, false FROM ${silver_appearance}
    UNION ALL SELECT 'match_score', competition_id, season, false FROM ${silver_match_score}
    UNION ALL SELECT 'player_info', competition_id, season, false FROM ${silver_player_info}
    UNION ALL SELECT 'team_info', competition_id, season, false FROM ${silver_team_info}
)
SELECT table_name, competition_id, season,
       count(*) FILTER (too_long IS NOT TRUE) AS loaded_rows,
       count(*) FILTER (too_long) AS rejected_rows
FROM offered
GROUP BY ALL
