-- Regular crawls and re-crawls together.
SELECT *, false AS recrawled FROM match_docs
UNION ALL BY NAME
SELECT *, true AS recrawled FROM match_recrawls
