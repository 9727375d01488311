WITH ordered AS (
    SELECT competition_id, season, team_id, player_id, name, club, position, nation, img_url,
           count(*) OVER () AS total,
           row_number() OVER (
               ORDER BY competition_id, season, team_id, player_id, name, club, position, nation, img_url
           ) AS place
    FROM players
)
SELECT 'head' AS slice, place::INT AS row_no, * EXCLUDE (total, place) FROM ordered WHERE place <= 5
UNION ALL
SELECT 'tail', (place - greatest(total - 5, 0))::INT, * EXCLUDE (total, place)
FROM ordered
WHERE place > total - 5
