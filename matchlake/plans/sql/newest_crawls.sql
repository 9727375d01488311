-- Each match's newest document of either table; a re-crawl wins a tie.
SELECT * FROM ${all_crawls}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, recrawled DESC) = 1
