WITH requested AS (
    SELECT DISTINCT competition_id, season, trim(unnest(string_split(team_ids, ',')), ' ') AS team_id
    FROM crawl_requests
), wanted AS (
    SELECT *,
           unnest(['club', 'squad']) AS kind,
           unnest([
               'https://league.example/en/clubs/' || team_id || '/overview',
               'https://league.example/en/players?competition=' || competition_id
               || '&season=' || season || '&team=' || team_id
           ]) AS url
    FROM requested
    WHERE team_id <> ''
), fetched AS (
    SELECT 'club' AS kind, url, fetched_at FROM club_pages
    UNION ALL SELECT 'squad', url, fetched_at FROM squad_pages
)
SELECT competition_id, season, team_id, kind, url, count(fetched_at) AS fetches,
       max(fetched_at) AS last_fetched_at, count(fetched_at) = 0 AS pending
FROM wanted LEFT JOIN fetched USING (kind, url)
GROUP BY ALL
