WITH totals AS (
    SELECT competition_id, season, calendar.week, team_id,
           count(*) AS played, sum(scored)::BIGINT AS gs, sum(scored - conceded)::BIGINT AS gd,
           3 * count(*) FILTER (scored > conceded) + count(*) FILTER (scored = conceded) AS points
    FROM (SELECT DISTINCT competition_id, season, week FROM ${results}) AS calendar
    JOIN ${team_results} AS side USING (competition_id, season)
    WHERE side.week <= calendar.week
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           PARTITION BY competition_id, season, week ORDER BY points DESC, gd DESC, gs DESC, team_id
       )::INT AS place
FROM totals
