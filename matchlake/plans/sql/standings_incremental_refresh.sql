WITH earlier AS (
    SELECT competition_id, season, team_id,
           3 * count(*) FILTER (scored > conceded) + count(*) FILTER (scored = conceded) AS points_before
    FROM ${team_results}
    GROUP BY ALL
)
SELECT * FROM ${refreshed_standings} AS refreshed
LEFT JOIN earlier USING (competition_id, season, team_id)
