WITH labels AS (
    SELECT *,
           string_split(date, '-') AS numbers,
           list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun',
                          'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], split_part(date, ' ', 3)) AS month
    FROM match_docs
), dated AS (
    SELECT *,
           try_cast(CASE
               WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
               THEN numbers[3] || '-' || numbers[2] || '-' || numbers[1]
               WHEN regexp_full_match(date, '[A-Za-z]{3} [0-9]{1,2} [A-Za-z]{3}')
               THEN if(month >= 7, season, season + 1) || '-' || month || '-' || split_part(date, ' ', 2)
           END AS DATE) AS match_date,
           match_date - make_date(season, 8, 16) AS days
    FROM labels
)
SELECT competition_id, season, week, id, match_date,
       (floor(days / 7) + 1)::INT AS calendar_week, (days - 7 * floor(days / 7))::INT AS day_offset
FROM dated
