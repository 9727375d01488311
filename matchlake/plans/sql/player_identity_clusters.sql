WITH RECURSIVE listings AS (
    SELECT DISTINCT player_id, team_id, nullif(nation, '') AS nation,
           nullif(trim(regexp_replace(lower(name), '[ \x{A0}]+', ' ', 'g'), ' '), '') AS name
    FROM players
    WHERE player_id <> 'placeholder'
), links AS (
    SELECT a.player_id AS source, b.player_id AS target
    FROM listings AS a JOIN listings AS b USING (team_id, name, nation)
), reached AS (
    SELECT player_id, player_id AS other FROM listings
    UNION
    SELECT player_id, target FROM reached JOIN links ON source = other
)
SELECT player_id, min(other) AS person_id, count(DISTINCT other) AS id_count
FROM reached
GROUP BY player_id
