-- Price moves after posts with a word against those after all other posts about a ticker.
WITH tags AS (SELECT DISTINCT id, symbol FROM posts_stocks_xref WHERE symbol IN (SELECT symbol FROM stocks)),
cases AS (
    SELECT p.id, x.symbol, f.rolling_close / f.close - 1 AS move,
           string_split_regex(lower(coalesce(p.title, '') || ' ' || coalesce(p.post_text, '')), '[ \t\r\n]') AS pieces
    FROM posts p JOIN tags x ON p.id = x.id
    JOIN (@_fwd2@) f ON f.symbol = x.symbol AND f.date = CAST(p.created_at AS DATE)
    WHERE f.rolling_close IS NOT NULL AND f.close > 0
),
pieces AS (SELECT id, symbol, move, unnest(pieces) AS piece FROM cases),
words AS (
    SELECT DISTINCT id, symbol, move, CASE WHEN piece IN (SELECT token FROM lexicon) THEN piece
        ELSE regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') END AS word
    FROM pieces
),
with_word AS (
    SELECT word, count(*) AS n, sum(move) AS s, avg(move) AS m, var_samp(move) AS v, sum(move * move) AS q
    FROM words WHERE word <> '' GROUP BY word
),
everything AS (SELECT count(*) AS n, sum(move) AS s, sum(move * move) AS q FROM cases),
sides AS (
    SELECT w.word, w.n, w.m, w.v, a.n - w.n AS other_n, (a.s - w.s) / nullif(a.n - w.n, 0) AS other_m,
           (a.q - w.q - (a.s - w.s) * (a.s - w.s) / nullif(a.n - w.n, 0)) / nullif(a.n - w.n - 1, 0) AS other_v
    FROM with_word w, everything a
)
SELECT word, n AS cases, m AS mean_move, other_m AS other_mean_move,
       CASE WHEN n > 1 AND other_n > 1 THEN (m - other_m) / sqrt(v / n + other_v / other_n) END AS t_stat, l.valence
FROM sides LEFT JOIN lexicon l ON l.token = word
