-- Daily title sentiment per listed ticker beside its bar and window-2 forward means.
WITH bars AS (
    SELECT DISTINCT upper(regexp_extract(file_name, '^(.*)_us_d\.csv$', 1)) AS symbol,
           date, open, high, low, close, volume
    FROM daily_bars
    WHERE ends_with(file_name, '_us_d.csv') AND length(file_name) > length('_us_d.csv')
),
fwd AS (
    SELECT *,
           CASE WHEN count(open) OVER w = 2 THEN avg(open) OVER w END AS rolling_open,
           CASE WHEN count(high) OVER w = 2 THEN avg(high) OVER w END AS rolling_high,
           CASE WHEN count(low) OVER w = 2 THEN avg(low) OVER w END AS rolling_low,
           CASE WHEN count(close) OVER w = 2 THEN avg(close) OVER w END AS rolling_close,
           CASE WHEN count(volume) OVER w = 2 THEN avg(volume) OVER w END AS rolling_volume
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 FOLLOWING AND 5 FOLLOWING)
),
daily AS (
    SELECT x.symbol, CAST(p.created_at AS DATE) AS created_date,
           avg(CASE p.roberta_score_title WHEN 'negative' THEN -1.0 WHEN 'neutral' THEN 0.0
                                          WHEN 'positive' THEN 1.0 END) AS score
    FROM posts p JOIN posts_stocks_xref x ON p.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM stocks)
      AND p.author IS NOT NULL AND p.vader_score_title IS NOT NULL AND p.roberta_score_title IS NOT NULL
      AND p.vader_score_post_text IS NOT NULL AND p.roberta_score_post_text IS NOT NULL
      AND CAST(p.created_at AS DATE) >= DATE '2020-12-01' AND CAST(p.created_at AS DATE) < DATE '2023-01-01'
    GROUP BY 1, 2
)
SELECT d.symbol, d.created_date, d.score, f.open, f.high, f.low, f.close, f.volume,
       f.rolling_open, f.rolling_high, f.rolling_low, f.rolling_close, f.rolling_volume
FROM daily d LEFT JOIN fwd f ON f.symbol = d.symbol AND f.date = d.created_date
