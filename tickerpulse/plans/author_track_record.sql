-- Calls of each author that have a later price, and how often they were right.
WITH tags AS (SELECT DISTINCT id, symbol FROM posts_stocks_xref WHERE symbol IN (SELECT symbol FROM stocks)),
moves AS (
    SELECT p.author, (f.rolling_close / f.close - 1) * CASE p.roberta_score_title WHEN 'negative' THEN -1 ELSE 1 END AS move
    FROM posts p JOIN tags x ON p.id = x.id
    JOIN (@_fwd2@) f ON f.symbol = x.symbol AND f.date = CAST(p.created_at AS DATE)
    WHERE p.author IS NOT NULL AND p.roberta_score_title IN ('positive', 'negative')
      AND f.rolling_close IS NOT NULL AND f.close > 0
)
SELECT author, count(*) AS calls, count(*) FILTER (move > 0) AS hits,
       count(*) FILTER (move > 0) / count(*) AS hit_rate, avg(move) AS mean_move
FROM moves GROUP BY author
