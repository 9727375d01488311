-- The matches whose latest document shows two different teams and a final score.
SELECT *,
       try_cast(split_part(score, ' - ', 1) AS INT) AS home_score,
       try_cast(split_part(score, ' - ', 2) AS INT) AS away_score
FROM ${latest_match_docs}
WHERE home <> away AND regexp_full_match(score, '[0-9]{1,3} - [0-9]{1,3}')
