-- Tagged posts per listed ticker, day, label column and label; NULL labels not counted.
WITH tagged AS (
    SELECT x.symbol, CAST(p.created_at AS DATE) AS created_date,
           p.vader_score_title, p.roberta_score_title, p.vader_score_post_text, p.roberta_score_post_text
    FROM posts p JOIN posts_stocks_xref x ON p.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM stocks)
),
long AS (
    UNPIVOT tagged ON vader_score_title, roberta_score_title, vader_score_post_text, roberta_score_post_text
    INTO NAME score_column VALUE label
)
SELECT symbol, created_date, score_column, label, count(*) AS posts
FROM long
WHERE label IS NOT NULL
GROUP BY ALL
