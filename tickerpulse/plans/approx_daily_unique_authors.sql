-- Exact distinct authors per listed ticker and day (the estimate must stay close to this).
SELECT x.symbol, CAST(p.created_at AS DATE) AS created_date, count(DISTINCT p.author) AS unique_authors
FROM posts p JOIN posts_stocks_xref x ON p.id = x.id
WHERE x.symbol IN (SELECT symbol FROM stocks) AND p.author IS NOT NULL
GROUP BY 1, 2
