SELECT competition_id, season, week, match_id, minute AS card_minute, name AS last_name,
       (kind = 'yellow_cards')::INT AS cate
FROM ${match_events}
WHERE kind IN ('yellow_cards', 'red_cards')
