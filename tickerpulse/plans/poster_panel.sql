-- Tagged posts of cohort tickers with that ticker's bar and window-2 forward means on the post's day.
WITH fwd AS (@_fwd2@)
SELECT p.id, x.symbol, p.author, CAST(p.created_at AS DATE) AS created_date,
       f.open, f.high, f.low, f.close, f.volume,
       f.rolling_open, f.rolling_high, f.rolling_low, f.rolling_close, f.rolling_volume
FROM posts p
JOIN posts_stocks_xref x ON p.id = x.id
LEFT JOIN fwd f ON f.symbol = x.symbol AND f.date = CAST(p.created_at AS DATE)
WHERE x.symbol IN (SELECT symbol FROM cohorts)
