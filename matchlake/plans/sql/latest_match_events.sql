-- The events of each match's latest document.
SELECT DISTINCT event.*
FROM ${match_events} AS event
JOIN ${latest_match_docs} AS doc ON doc.id = event.match_id AND doc.crawled_at = event.crawled_at
