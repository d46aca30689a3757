-- Posts joined to their tags for the cohort tickers, one row per bridge row.
SELECT p.id, x.symbol, p.author, p.created_at, p.vader_score_title, p.roberta_score_title,
       p.vader_score_post_text, p.roberta_score_post_text, CAST(p.created_at AS DATE) AS created_date
FROM posts p
JOIN posts_stocks_xref x ON p.id = x.id
WHERE x.symbol IN (SELECT symbol FROM cohorts)
