-- Mean of daily means per cohort ticker, label column and calendar year (2021, 2022).
WITH long AS (@sentiment_long@)
SELECT symbol, score_column, CAST(year(created_date) AS INTEGER) AS calendar_year,
       avg(score) AS mean_score, count(*) AS days
FROM long
WHERE symbol IN (SELECT symbol FROM cohorts)
  AND created_date >= DATE '2021-01-01' AND created_date < DATE '2023-01-01'
GROUP BY ALL
