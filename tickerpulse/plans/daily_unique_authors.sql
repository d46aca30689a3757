-- Exact distinct authors per cohort ticker and day with all four forward price means present.
SELECT symbol, created_date, count(DISTINCT author) AS unique_authors,
       any_value(rolling_open) AS rolling_open, any_value(rolling_high) AS rolling_high,
       any_value(rolling_low) AS rolling_low, any_value(rolling_close) AS rolling_close
FROM (@poster_panel@)
WHERE author IS NOT NULL AND rolling_open IS NOT NULL AND rolling_close IS NOT NULL
  AND rolling_low IS NOT NULL AND rolling_high IS NOT NULL
GROUP BY symbol, created_date
