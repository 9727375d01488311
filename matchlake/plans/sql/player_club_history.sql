WITH seasons AS (
    SELECT player_id, team_id, season, min(club) AS club
    FROM players
    WHERE player_id <> 'placeholder'
    GROUP BY ALL
), marked AS (
    SELECT *,
           lag(season) OVER stint IS DISTINCT FROM season - 1 AS opens,
           lead(season) OVER stint IS DISTINCT FROM season + 1 AS closes
    FROM seasons
    WINDOW stint AS (PARTITION BY player_id, team_id ORDER BY season)
)
SELECT player_id, team_id,
       max(season) FILTER (opens) OVER (PARTITION BY player_id, team_id ORDER BY season) AS from_season,
       season AS to_season, season = (SELECT max(season) FROM players) AS is_current, club
FROM marked
QUALIFY closes
