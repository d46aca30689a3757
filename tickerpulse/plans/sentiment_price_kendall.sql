-- Per cohort ticker, Kendall tau-b by brute force over all pairs of complete rows.
WITH panel AS (@sentiment_price_panel@),
numbered AS (SELECT row_number() OVER () AS rid, * FROM panel),
long AS (
    UNPIVOT numbered ON score, open, high, low, close, volume,
        rolling_open, rolling_high, rolling_low, rolling_close, rolling_volume
    INTO NAME measure VALUE v
),
pairs AS (
    SELECT a.rid, a.symbol, a.measure AS col_a, b.measure AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b ON a.rid = b.rid
),
row_pairs AS (
    SELECT p.symbol, p.col_a, p.col_b, sign(p.x - q.x) AS sx, sign(p.y - q.y) AS sy
    FROM pairs p JOIN pairs q
      ON p.symbol = q.symbol AND p.col_a = q.col_a AND p.col_b = q.col_b AND p.rid < q.rid
),
counts AS (SELECT symbol, col_a, col_b, count(*) AS n FROM pairs GROUP BY ALL),
tau AS (
    SELECT symbol, col_a, col_b,
           CASE WHEN sum(CASE WHEN sx <> 0 THEN 1 ELSE 0 END) > 0 AND sum(CASE WHEN sy <> 0 THEN 1 ELSE 0 END) > 0
                THEN sum(sx * sy) / sqrt(sum(CASE WHEN sx <> 0 THEN 1 ELSE 0 END)
                                         * sum(CASE WHEN sy <> 0 THEN 1 ELSE 0 END)) END AS r
    FROM row_pairs GROUP BY ALL
),
names(m) AS (VALUES ('score'), ('open'), ('high'), ('low'), ('close'), ('volume'), ('rolling_open'),
                    ('rolling_high'), ('rolling_low'), ('rolling_close'), ('rolling_volume')),
grid AS (
    SELECT s.symbol, a.m AS col_a, b.m AS col_b
    FROM (SELECT DISTINCT symbol FROM panel) s CROSS JOIN names a CROSS JOIN names b
)
SELECT g.symbol, g.col_a, g.col_b, coalesce(c.n, 0) AS n, t.r
FROM grid g
LEFT JOIN counts c ON c.symbol = g.symbol AND c.col_a = g.col_a AND c.col_b = g.col_b
LEFT JOIN tau t ON t.symbol = g.symbol AND t.col_a = g.col_a AND t.col_b = g.col_b
