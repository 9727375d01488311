WITH counted AS (
    SELECT competition_id, season, week, id AS match_id,
           CASE WHEN regexp_full_match(score, '[0-9]{1,3} - [0-9]{1,3}')
                THEN split_part(score, ' - ', 1)::INT + split_part(score, ' - ', 2)::INT
           END AS scored,
           coalesce(len(goals), 0)::INT AS goal_count,
           coalesce(len(assists), 0)::INT AS assist_count,
           coalesce(len(startings), 0)::INT AS starter_count
    FROM ${latest_match_docs}
)
SELECT competition_id, season, week, match_id,
       'goal_count' AS issue, scored AS expected, goal_count AS found
FROM counted WHERE goal_count <> scored
UNION ALL
SELECT competition_id, season, week, match_id, 'too_many_assists', goal_count, assist_count
FROM counted WHERE assist_count > goal_count
UNION ALL
SELECT competition_id, season, week, match_id, 'starter_count', 22, starter_count
FROM counted WHERE scored IS NOT NULL AND starter_count <> 22
UNION ALL
SELECT competition_id, season, week, match_id, 'goals_without_score', 0, goal_count
FROM counted WHERE scored IS NULL AND goal_count > 0
