-- Distinct comments (first fetch per id) naming each listed ticker, per UTC day.
WITH first AS (
    SELECT * FROM raw_comments WHERE id IS NOT NULL AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc) = 1
),
runs AS (
    SELECT id, created_utc, unnest(regexp_extract_all(body, '\$?[A-Za-z0-9]+')) AS run FROM first
),
keys AS (
    SELECT DISTINCT id, created_utc,
           CASE WHEN starts_with(run, '$') THEN upper(substr(run, 2)) ELSE run END AS symbol
    FROM runs WHERE regexp_full_match(run, '\$?[A-Za-z]+')
)
SELECT k.symbol, CAST(make_timestamp(k.created_utc * 1000000) AS DATE) AS created_date,
       count(DISTINCT k.id) AS comments
FROM keys k JOIN stocks s ON s.symbol = k.symbol
GROUP BY 1, 2
