-- Listed tickers named in a comment body, by the same rule as for posts.
WITH runs AS (
    SELECT id, unnest(regexp_extract_all(body, '\$?[A-Za-z0-9]+')) AS run
    FROM comments WHERE id IS NOT NULL AND body IS NOT NULL
),
keys AS (
    SELECT id, CASE WHEN starts_with(run, '$') THEN upper(substr(run, 2)) ELSE run END AS symbol
    FROM runs WHERE regexp_full_match(run, '\$?[A-Za-z]+')
)
SELECT DISTINCT k.id, k.symbol FROM keys k JOIN stocks s ON s.symbol = k.symbol
