-- Daily mean encoded comment label per listed ticker and label column, with the rows averaged.
WITH kept AS (
    SELECT x.symbol, CAST(c.created_at AS DATE) AS created_date, c.vader_score_body, c.roberta_score_body
    FROM comments c JOIN comments_stocks_xref x ON c.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM stocks)
      AND c.author IS NOT NULL AND c.vader_score_body IS NOT NULL AND c.roberta_score_body IS NOT NULL
),
long AS (UNPIVOT kept ON vader_score_body, roberta_score_body INTO NAME score_column VALUE label)
SELECT symbol, score_column, created_date,
       avg(CASE label WHEN 'negative' THEN -1.0 WHEN 'neutral' THEN 0.0 WHEN 'positive' THEN 1.0 END) AS score,
       count(*) AS comments
FROM long
GROUP BY symbol, score_column, created_date
