-- Each match's latest document, copies once.
SELECT * FROM match_docs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC) = 1
