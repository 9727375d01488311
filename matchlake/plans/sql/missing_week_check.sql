WITH calendar AS (
    SELECT competition_id, season, unnest(generate_series(1, max(week)))::INT AS week
    FROM match_docs
    GROUP BY competition_id, season
), missing AS (
    SELECT *, week - row_number() OVER (PARTITION BY competition_id, season ORDER BY week) AS gap
    FROM calendar ANTI JOIN match_docs USING (competition_id, season, week)
)
SELECT competition_id, season, min(week) AS from_week, max(week) AS to_week
FROM missing
GROUP BY competition_id, season, gap
