-- Per listed ticker, Pearson r and pair count for every ordered pair of the eleven panel measures.
WITH panel AS (@_all_ticker_sentiment_panel@),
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
names(m) AS (VALUES ('score'), ('open'), ('high'), ('low'), ('close'), ('volume'), ('rolling_open'),
                    ('rolling_high'), ('rolling_low'), ('rolling_close'), ('rolling_volume')),
grid AS (
    SELECT s.symbol, a.m AS col_a, b.m AS col_b
    FROM (SELECT DISTINCT symbol FROM panel) s CROSS JOIN names a CROSS JOIN names b
)
SELECT g.symbol, g.col_a, g.col_b, count(p.x) AS n,
       CASE WHEN count(p.x) >= 2 AND regr_sxx(p.y, p.x) > 0 AND regr_syy(p.y, p.x) > 0
            THEN regr_sxy(p.y, p.x) / sqrt(regr_sxx(p.y, p.x) * regr_syy(p.y, p.x)) END AS r
FROM grid g LEFT JOIN pairs p ON p.symbol = g.symbol AND p.col_a = g.col_a AND p.col_b = g.col_b
GROUP BY g.symbol, g.col_a, g.col_b
