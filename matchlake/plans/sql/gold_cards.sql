SELECT competition_id, season, week, player_id, first_name, player.last_name AS player_last_name,
       club, position, nation, img_url, match_id, card_minute AS minute, cate AS category
FROM ${silver_cards} AS event
LEFT JOIN ${silver_player_info} AS player USING (competition_id, season, last_name)
