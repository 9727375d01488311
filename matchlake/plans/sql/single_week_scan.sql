SELECT competition_id, season, week, id, date, home, away, score, motm,
       len(goals)::INT AS goal_count, len(startings)::INT AS starter_count
FROM match_docs
WHERE season = 2024 AND week = 5
