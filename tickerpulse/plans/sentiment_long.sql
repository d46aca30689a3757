-- Daily mean encoded label per listed ticker and label column over complete posts.
WITH kept AS (
    SELECT x.symbol, CAST(p.created_at AS DATE) AS created_date,
           p.vader_score_title, p.roberta_score_title, p.vader_score_post_text, p.roberta_score_post_text
    FROM posts p JOIN posts_stocks_xref x ON p.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM stocks)
      AND p.author IS NOT NULL AND p.vader_score_title IS NOT NULL AND p.roberta_score_title IS NOT NULL
      AND p.vader_score_post_text IS NOT NULL AND p.roberta_score_post_text IS NOT NULL
),
long AS (
    UNPIVOT kept ON vader_score_title, roberta_score_title, vader_score_post_text, roberta_score_post_text
    INTO NAME score_column VALUE label
)
SELECT symbol, score_column, created_date,
       avg(CASE label WHEN 'negative' THEN -1.0 WHEN 'neutral' THEN 0.0 WHEN 'positive' THEN 1.0 END) AS score
FROM long
GROUP BY symbol, score_column, created_date
