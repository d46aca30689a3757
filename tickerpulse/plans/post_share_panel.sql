-- Each cohort ticker's share of the day's posts beside its bar and window-2 forward means.
WITH fwd AS (@_fwd2@),
counts AS (
    SELECT x.symbol, CAST(p.created_at AS DATE) AS created_date, count(*) AS num_posts
    FROM posts p JOIN posts_stocks_xref x ON p.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM cohorts)
    GROUP BY 1, 2
),
totals AS (SELECT CAST(created_at AS DATE) AS created_date, count(*) AS total_num_posts FROM posts GROUP BY 1)
SELECT c.symbol, c.created_date, c.num_posts, t.total_num_posts,
       c.num_posts / t.total_num_posts AS post_share,
       f.open, f.high, f.low, f.close, f.volume,
       f.rolling_open, f.rolling_high, f.rolling_low, f.rolling_close, f.rolling_volume
FROM counts c
LEFT JOIN totals t ON t.created_date IS NOT DISTINCT FROM c.created_date
LEFT JOIN fwd f ON f.symbol = c.symbol AND f.date = c.created_date
