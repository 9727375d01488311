SELECT competition_id, season, team, points, player_id, player_last_name, goals, assists
FROM ${league_table_mart} AS leader
JOIN ${player_statistics_mart} AS player USING (competition_id, season)
WHERE place = 1 AND club = team AND goals >= 5
