WITH starts AS (
    SELECT id, at_home, scored - conceded AS margin, unnest(starters) AS player
    FROM ${starting_elevens}
)
SELECT a.player AS player_a, b.player AS player_b, count(*) AS starts_together,
       count(*) FILTER (a.margin > 0) AS wins, sum(a.margin)::BIGINT AS goal_difference
FROM starts AS a JOIN starts AS b USING (id, at_home)
WHERE a.player < b.player
GROUP BY ALL
