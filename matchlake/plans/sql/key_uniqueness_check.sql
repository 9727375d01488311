SELECT check_name, key_value, count(*) AS row_count
FROM (
    SELECT 'match_docs.id' AS check_name, id AS key_value FROM match_docs
    UNION ALL SELECT 'stadiums.team_id', team_id::VARCHAR FROM stadiums
    UNION ALL
    SELECT 'players.player_id', competition_id || '/' || season || '/' || player_id FROM players
    UNION ALL SELECT 'teams.team_id', competition_id || '/' || season || '/' || team_id FROM teams
    UNION ALL SELECT 'teams.name', competition_id || '/' || season || '/' || name FROM teams
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
