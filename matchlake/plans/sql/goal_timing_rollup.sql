WITH minutes AS (
    SELECT competition_id, season,
           try_cast(regexp_extract(minute, '^([0-9]{1,3})([^0-9]|$)', 1) AS INT) AS base
    FROM ${latest_match_events}
    WHERE kind = 'goals'
), banded AS (
    SELECT *,
           CASE WHEN base <= 15 THEN '01-15' WHEN base <= 30 THEN '16-30' WHEN base <= 45 THEN '31-45'
                WHEN base <= 60 THEN '46-60' WHEN base <= 75 THEN '61-75' WHEN base <= 90 THEN '76-90'
                WHEN base > 90 THEN '91+' ELSE 'unknown' END AS band
    FROM minutes
), levels AS (
    SELECT 'season' AS level, competition_id, season, band, count(*) AS goals FROM banded GROUP BY ALL
    UNION ALL SELECT 'competition', competition_id, NULL, band, count(*) FROM banded GROUP BY ALL
    UNION ALL SELECT 'all', NULL, NULL, band, count(*) FROM banded GROUP BY ALL
)
SELECT *, goals / sum(goals) OVER (PARTITION BY level, competition_id, season) AS share FROM levels
