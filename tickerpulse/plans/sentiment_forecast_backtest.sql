-- Price changes beside forecasts from rows whose change was known before the month.
WITH known AS (SELECT *, lead(date, 5) OVER (PARTITION BY symbol ORDER BY date) AS known FROM (@_fwd2@)),
panel AS (
    SELECT d.symbol, d.created_date, d.score, ln(k.rolling_close / k.close) AS actual, k.known
    FROM (@_all_ticker_sentiment_panel@) d JOIN known k ON k.symbol = d.symbol AND k.date = d.created_date
    WHERE k.close > 0 AND k.rolling_close > 0
),
fits AS (
    SELECT m.month, count(*) AS train_rows, avg(p.actual) AS baseline,
           CASE WHEN min(p.score) < max(p.score) THEN regr_slope(p.actual, p.score) END AS b,
           CASE WHEN min(p.score) < max(p.score) THEN regr_intercept(p.actual, p.score) END AS a
    FROM (SELECT DISTINCT date_trunc('month', created_date) AS month FROM panel) m JOIN panel p ON p.known < m.month
    GROUP BY 1
)
SELECT symbol, created_date, score, actual, coalesce(train_rows, 0) AS train_rows, baseline, a + b * score AS forecast
FROM panel LEFT JOIN fits ON fits.month = date_trunc('month', created_date)
