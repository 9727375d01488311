-- Each result from both teams' view.
SELECT *, true AS at_home, home AS team_id, away AS opponent,
       home_score AS scored, away_score AS conceded
FROM ${results}
UNION ALL
SELECT *, false, away, home, away_score, home_score FROM ${results}
