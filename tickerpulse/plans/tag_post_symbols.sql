-- Listed tickers named in a post's title or body: an all-letter alphanumeric run equal to the
-- ticker, or a '$' run equal to it in any case.
WITH runs AS (
    SELECT id, unnest(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(post_text, ''),
                                         '\$?[A-Za-z0-9]+')) AS run
    FROM posts WHERE id IS NOT NULL
),
keys AS (
    SELECT id, CASE WHEN starts_with(run, '$') THEN upper(substr(run, 2)) ELSE run END AS symbol
    FROM runs WHERE regexp_full_match(run, '\$?[A-Za-z]+')
)
SELECT DISTINCT k.id, k.symbol FROM keys k JOIN stocks s ON s.symbol = k.symbol
