-- Weekly returns of the tickers with a positive mood in the week before, and of all with a mood.
WITH tags AS (SELECT DISTINCT id, symbol FROM posts_stocks_xref WHERE symbol IN (SELECT symbol FROM stocks)),
moods AS (
    SELECT symbol, CAST(date_trunc('week', created_at) AS DATE) + 7 AS week_start,
           count(*) FILTER (roberta_score_title = 'positive') - count(*) FILTER (roberta_score_title = 'negative') AS mood
    FROM posts JOIN tags USING (id)
    WHERE roberta_score_title IS NOT NULL
    GROUP BY 1, 2
),
bars AS (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week_start FROM (@load_price_files@) b),
ends AS (SELECT symbol, week_start, min(date) AS first_day, max(date) AS last_day FROM bars GROUP BY 1, 2),
changes AS (
    SELECT e.symbol, e.week_start, z.close / a.open - 1 AS change
    FROM ends e
    JOIN bars a ON a.symbol = e.symbol AND a.date = e.first_day
    JOIN bars z ON z.symbol = e.symbol AND z.date = e.last_day
    WHERE a.open > 0
),
weeks AS (
    SELECT m.week_start, count(*) AS symbols, count(*) FILTER (mood > 0) AS held,
           coalesce(avg(change) FILTER (mood > 0), 0) AS strategy_return, avg(change) AS market_return
    FROM moods m JOIN changes c ON c.symbol = m.symbol AND c.week_start = m.week_start
    GROUP BY 1
)
SELECT *, exp(sum(ln(1 + strategy_return)) OVER (ORDER BY week_start)) AS strategy_growth,
       exp(sum(ln(1 + market_return)) OVER (ORDER BY week_start)) AS market_growth
FROM weeks
