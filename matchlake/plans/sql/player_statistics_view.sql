-- The player mart as a view. Everybody without a photo shares one id, so listings are never compared by
-- id alone: each part of the name is a join key of its own.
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
           img_url AS link_img_player,
           count_if(is_scoring AND category = 1) AS goals,
           count_if(is_scoring AND category = 0) AS assists,
           count_if(NOT is_scoring AND category = 1) AS yellow_cards,
           count_if(NOT is_scoring AND category = 0) AS red_cards,
           is_scoring
    FROM credits
    WHERE coalesce(first_name, player_last_name) IS NOT NULL
    GROUP BY ALL
), name_parts AS (
    SELECT *, posexplode(array(first_name, player_last_name)) AS (part, name) FROM listings
)
SELECT scorer.competition_id, scorer.season, scorer.player_id,
       coalesce(scorer.first_name, booked.first_name) AS first_name,
       coalesce(scorer.player_last_name, booked.player_last_name) AS player_last_name,
       coalesce(scorer.club, booked.club) AS club,
       coalesce(scorer.position, booked.position) AS position,
       coalesce(scorer.nation, booked.nation) AS nation,
       coalesce(scorer.link_img_player, booked.link_img_player) AS link_img_player,
       scorer.goals, scorer.assists, booked.yellow_cards, booked.red_cards
FROM name_parts AS scorer
JOIN name_parts AS booked USING (competition_id, season, player_id, part, name)
WHERE scorer.is_scoring AND NOT booked.is_scoring
  AND (part = 0 OR (scorer.first_name = booked.first_name) IS NOT TRUE)
UNION ALL
SELECT competition_id, season, player_id, first_name, player_last_name, club, position, nation,
       link_img_player, goals, assists, yellow_cards, red_cards
FROM listings
ANTI JOIN (SELECT * EXCEPT (is_scoring), NOT is_scoring AS is_scoring FROM listings)
    USING (competition_id, season, player_id, first_name, is_scoring)
ANTI JOIN (SELECT * EXCEPT (is_scoring), NOT is_scoring AS is_scoring FROM listings)
    USING (competition_id, season, player_id, player_last_name, is_scoring)
