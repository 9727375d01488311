WITH lone AS (
    SELECT * FROM ${latest_match_events}
    QUALIFY count(*) OVER (PARTITION BY match_id, kind, minute) = 1 AND name IS NOT NULL
)
SELECT goal.competition_id, goal.season, assist.name AS assist_name, goal.name AS scorer_name,
       count(*) AS goals, count(DISTINCT match_id) AS match_count
FROM lone AS goal JOIN lone AS assist USING (match_id, minute)
WHERE goal.kind = 'goals' AND assist.kind = 'assists'
GROUP BY ALL
