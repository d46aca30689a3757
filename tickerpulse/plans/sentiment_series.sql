-- Daily mean title label (transformer) per cohort ticker.
SELECT symbol, created_date, score
FROM (@sentiment_long@)
WHERE score_column = 'roberta_score_title' AND symbol IN (SELECT symbol FROM cohorts)
