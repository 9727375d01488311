WITH credits AS (
    SELECT competition_id, season, player_id, first_name, player_last_name, club, position, nation,
           img_url, category, true AS is_scoring
    FROM ${gold_goals_assists} AS scoring_events
    UNION ALL
    SELECT competition_id, season, player_id, first_name, player_last_name, club, position, nation,
           img_url, category, false
    FROM ${gold_cards} AS card_events
), listings AS (
    SELECT competition_id, season, player_id, first_name, player_last_name, club, position, nation,
           img_url, is_scoring,
           count(*) FILTER (WHERE category = 1) AS ones,
           count(*) FILTER (WHERE category = 0) AS zeros
    FROM credits
    WHERE coalesce(first_name, player_last_name) IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(scorer.competition_id, booked.competition_id) AS competition_id,
       coalesce(scorer.season, booked.season) AS season,
       coalesce(scorer.player_id, booked.player_id) AS player_id,
       coalesce(scorer.first_name, booked.first_name) AS first_name,
       coalesce(scorer.player_last_name, booked.player_last_name) AS player_last_name,
       coalesce(scorer.club, booked.club) AS club,
       coalesce(scorer.position, booked.position) AS position,
       coalesce(scorer.nation, booked.nation) AS nation,
       coalesce(scorer.img_url, booked.img_url) AS link_img_player,
       coalesce(scorer.ones, 0) AS goals,
       coalesce(scorer.zeros, 0) AS assists,
       coalesce(booked.ones, 0) AS yellow_cards,
       coalesce(booked.zeros, 0) AS red_cards
FROM (SELECT * FROM listings WHERE is_scoring) AS scorer
FULL JOIN (SELECT * FROM listings WHERE NOT is_scoring) AS booked
  ON scorer.competition_id = booked.competition_id AND scorer.season = booked.season
 AND scorer.player_id = booked.player_id
 AND (scorer.first_name = booked.first_name OR scorer.player_last_name = booked.player_last_name)
