WITH timed AS (
    SELECT *,
           [try_cast(regexp_extract(goal.minute, '^([0-9]{1,3})([^0-9]|$)', 1) AS INT)
            FOR goal IN coalesce(goals, [])] AS minutes
    FROM ${team_results}
), halves AS (
    SELECT *,
           if(at_home, 1, -1) * (
               len([m FOR m IN minutes[1:home_score] IF m <= 45])
               - len([m FOR m IN minutes[home_score + 1:] IF m <= 45])
           ) AS margin
    FROM timed
    WHERE len(minutes) = home_score + away_score AND list_count(minutes) = len(minutes)
)
SELECT competition_id, season, team_id, count(*) AS match_count,
       count(*) FILTER (margin > 0) AS led,
       count(*) FILTER (margin < 0) AS trailed,
       count(*) FILTER (margin < 0 AND scored > conceded) AS comeback_wins,
       count(*) FILTER (margin > 0 AND scored <= conceded) AS leads_lost,
       3 * comeback_wins + count(*) FILTER (margin < 0 AND scored = conceded) AS points_from_behind
FROM halves
GROUP BY competition_id, season, team_id
