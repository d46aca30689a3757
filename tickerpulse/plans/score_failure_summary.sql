-- Texts whose counting result failed, per text column, model and error.
SELECT text_column, model, error, count(*) AS failures
FROM (@_latest_results@)
WHERE NOT ok
GROUP BY ALL
