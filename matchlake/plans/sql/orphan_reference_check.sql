WITH mentioned AS (
    SELECT competition_id, season, week, id, 'team' AS entity, unnest([home, away]) AS ref_id
    FROM match_docs
    UNION ALL
    SELECT competition_id, season, week, id, 'player', unnest(list_concat(startings, subs, [motm]))
    FROM match_docs
), known AS (
    SELECT competition_id, season, 'team' AS entity, team_id AS ref_id FROM teams
    UNION ALL SELECT competition_id, season, 'player', player_id FROM players
)
SELECT competition_id, season, entity, ref_id, count(*) AS mentions,
       count(DISTINCT id) AS match_count, min(week) AS first_week
FROM mentioned ANTI JOIN known USING (competition_id, season, entity, ref_id)
WHERE ref_id IS NOT NULL
GROUP BY ALL
