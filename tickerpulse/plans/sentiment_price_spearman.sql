-- Per cohort ticker, Spearman r: Pearson r of average ranks within each pair's complete rows.
WITH panel AS (@sentiment_price_panel@),
numbered AS (SELECT row_number() OVER () AS rid, * FROM panel),
long AS (
    UNPIVOT numbered ON score, open, high, low, close, volume,
        rolling_open, rolling_high, rolling_low, rolling_close, rolling_volume
    INTO NAME measure VALUE v
),
pairs AS (
    SELECT a.symbol, a.measure AS col_a, b.measure AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b ON a.rid = b.rid
),
ranked AS (
    SELECT symbol, col_a, col_b,
           rank() OVER (PARTITION BY symbol, col_a, col_b ORDER BY x)
             + (count(*) OVER (PARTITION BY symbol, col_a, col_b, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY symbol, col_a, col_b ORDER BY y)
             + (count(*) OVER (PARTITION BY symbol, col_a, col_b, y) - 1) / 2.0 AS ry
    FROM pairs
),
names(m) AS (VALUES ('score'), ('open'), ('high'), ('low'), ('close'), ('volume'), ('rolling_open'),
                    ('rolling_high'), ('rolling_low'), ('rolling_close'), ('rolling_volume')),
grid AS (
    SELECT s.symbol, a.m AS col_a, b.m AS col_b
    FROM (SELECT DISTINCT symbol FROM panel) s CROSS JOIN names a CROSS JOIN names b
)
SELECT g.symbol, g.col_a, g.col_b, count(p.rx) AS n,
       CASE WHEN count(p.rx) >= 2 AND regr_sxx(p.ry, p.rx) > 0 AND regr_syy(p.ry, p.rx) > 0
            THEN regr_sxy(p.ry, p.rx) / sqrt(regr_sxx(p.ry, p.rx) * regr_syy(p.ry, p.rx)) END AS r
FROM grid g LEFT JOIN ranked p ON p.symbol = g.symbol AND p.col_a = g.col_a AND p.col_b = g.col_b
GROUP BY g.symbol, g.col_a, g.col_b
