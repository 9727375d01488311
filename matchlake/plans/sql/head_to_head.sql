WITH meetings AS (
    SELECT *, least(home, away) AS team_a, greatest(home, away) AS team_b,
           if(home < away, home_score, away_score) AS a_score,
           if(home < away, away_score, home_score) AS b_score
    FROM ${results}
)
SELECT team_a, team_b, count(*) AS meetings,
       count(*) FILTER (a_score > b_score) AS a_wins,
       count(*) FILTER (a_score = b_score) AS draws,
       count(*) FILTER (a_score < b_score) AS b_wins,
       sum(a_score)::BIGINT AS a_goals,
       sum(b_score)::BIGINT AS b_goals,
       last(id ORDER BY season, week, id) AS last_match_id
FROM meetings
GROUP BY ALL
