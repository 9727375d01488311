WITH looked_up AS (
    SELECT competition_id, season, kind,
           (SELECT count(*) FROM ${silver_player_info} AS player
            WHERE player.competition_id = event.competition_id AND player.season = event.season
              AND player.last_name = event.name) AS hits
    FROM ${match_events} AS event
)
SELECT competition_id, season, kind,
       count(*) AS event_count,
       count(*) FILTER (hits = 0) AS unmatched,
       count(*) FILTER (hits = 1) AS matched_once,
       count(*) FILTER (hits > 1) AS ambiguous,
       coalesce(sum(hits - 1) FILTER (hits > 1), 0)::BIGINT AS extra_credits
FROM looked_up
GROUP BY ALL
