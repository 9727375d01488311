WITH entries AS (
    SELECT competition_id, season, week, unnest(startings) AS player_id, id AS match_id, 1 AS flag
    FROM match_docs
    UNION ALL
    SELECT competition_id, season, week, unnest(subs), id, 0 FROM match_docs
)
SELECT entries.*, team_id, name, club, position, nation, img_url
FROM entries LEFT JOIN players USING (competition_id, season, player_id)
