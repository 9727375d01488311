SELECT name, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total
FROM ${match_events}
WHERE name IS NOT NULL
GROUP BY name
QUALIFY 2000 * count_estimate >= total
