-- Prices around days with over three times the usual number of posts about a ticker.
WITH bars AS (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS bar FROM (@load_price_files@)
),
daily AS (
    SELECT x.symbol, CAST(p.created_at AS DATE) AS date, count(DISTINCT p.id) AS posts
    FROM posts p JOIN posts_stocks_xref x ON p.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM stocks) AND p.created_at IS NOT NULL GROUP BY 1, 2
),
surges AS (
    SELECT d.symbol, d.date FROM daily d
    WHERE d.posts >= 3
      AND d.posts * 28 > 3 * coalesce((SELECT sum(e.posts) FROM daily e WHERE e.symbol = d.symbol
                                       AND e.date >= d.date - 28 AND e.date < d.date), 0)
      AND d.date >= (SELECT min(CAST(created_at AS DATE)) FROM posts) + 28
),
events AS (
    SELECT DISTINCT s.symbol, (SELECT min(b.bar) FROM bars b WHERE b.symbol = s.symbol AND b.close > 0
                               AND b.date >= s.date AND b.date <= s.date + 7) AS bar
    FROM surges s
),
returns AS (
    SELECT b.bar - e.bar AS bar_offset, b.close / c.close - 1 AS r
    FROM events e JOIN bars c ON c.symbol = e.symbol AND c.bar = e.bar
    JOIN bars b ON b.symbol = e.symbol AND b.bar BETWEEN e.bar - 5 AND e.bar + 10
)
SELECT CAST(o.i AS INTEGER) AS bar_offset, count(r) AS events, avg(r) AS mean_return,
       avg(CASE WHEN r > 0 THEN 1.0 WHEN r <= 0 THEN 0.0 END) AS up_share
FROM range(-5, 11) o(i) LEFT JOIN returns ON bar_offset = o.i GROUP BY 1
