WITH sequenced AS (
    SELECT *,
           lag(starters) OVER (PARTITION BY competition_id, season, team_id ORDER BY week, id) AS earlier
    FROM ${starting_elevens}
), compared AS (
    SELECT *,
           CASE WHEN earlier IS NOT NULL
                THEN len([player FOR player IN starters IF NOT list_contains(earlier, player)])
           END AS changes
    FROM sequenced
)
SELECT competition_id, season, team_id, count(*) AS lineups,
       len(list_distinct(flatten(list(starters)))) AS players_started,
       avg(changes) AS mean_changes, count(*) FILTER (changes = 0) AS unchanged
FROM compared
GROUP BY ALL
