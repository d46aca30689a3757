-- Daily unique authors per cohort ticker during 2021.
SELECT symbol, created_date, unique_authors
FROM (@daily_unique_authors@)
WHERE created_date >= DATE '2021-01-01' AND created_date < DATE '2022-01-01'
