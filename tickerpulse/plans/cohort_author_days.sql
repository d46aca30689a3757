-- Daily unique authors summed over each cohort's tickers and days.
SELECT k.cohort, sum(d.unique_authors) AS author_days
FROM (@daily_unique_authors@) d JOIN cohorts k ON k.symbol = d.symbol
GROUP BY k.cohort
