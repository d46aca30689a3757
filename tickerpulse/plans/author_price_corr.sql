-- Per cohort, Pearson r of daily unique authors and the four forward price means.
WITH panel AS (
    SELECT k.cohort, d.* FROM (@daily_unique_authors@) d JOIN cohorts k ON k.symbol = d.symbol
),
numbered AS (SELECT row_number() OVER () AS rid, * FROM panel),
long AS (
    UNPIVOT (SELECT rid, cohort, CAST(unique_authors AS DOUBLE) AS unique_authors, rolling_open,
                    rolling_close, rolling_low, rolling_high FROM numbered)
    ON unique_authors, rolling_open, rolling_close, rolling_low, rolling_high
    INTO NAME measure VALUE v
),
pairs AS (
    SELECT a.cohort, a.measure AS col_a, b.measure AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b ON a.rid = b.rid
),
names(m) AS (VALUES ('unique_authors'), ('rolling_open'), ('rolling_close'), ('rolling_low'),
                    ('rolling_high')),
grid AS (
    SELECT s.cohort, a.m AS col_a, b.m AS col_b
    FROM (SELECT DISTINCT cohort FROM panel) s CROSS JOIN names a CROSS JOIN names b
)
SELECT g.cohort, g.col_a, g.col_b, count(p.x) AS n,
       CASE WHEN count(p.x) >= 2 AND regr_sxx(p.y, p.x) > 0 AND regr_syy(p.y, p.x) > 0
            THEN regr_sxy(p.y, p.x) / sqrt(regr_sxx(p.y, p.x) * regr_syy(p.y, p.x)) END AS r
FROM grid g LEFT JOIN pairs p ON p.cohort = g.cohort AND p.col_a = g.col_a AND p.col_b = g.col_b
GROUP BY g.cohort, g.col_a, g.col_b
