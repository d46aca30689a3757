-- Per cohort, share rows joined on the date alone to every cohort ticker's bar, then Pearson r.
WITH fwd AS (@_fwd2@),
shares AS (
    SELECT k.cohort, s.created_date, s.post_share
    FROM (@post_share_panel@) s JOIN cohorts k ON k.symbol = s.symbol
),
cbars AS (SELECT k.cohort, f.* FROM fwd f JOIN cohorts k ON k.symbol = f.symbol),
panel AS (
    SELECT s.cohort, s.post_share, b.rolling_open, b.rolling_high, b.rolling_low, b.rolling_close,
           b.rolling_volume
    FROM shares s LEFT JOIN cbars b ON b.cohort = s.cohort AND b.date = s.created_date
),
numbered AS (SELECT row_number() OVER () AS rid, * FROM panel),
long AS (
    UNPIVOT numbered ON post_share, rolling_open, rolling_high, rolling_low, rolling_close, rolling_volume
    INTO NAME measure VALUE v
),
pairs AS (
    SELECT a.cohort, a.measure AS col_a, b.measure AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b ON a.rid = b.rid
),
names(m) AS (VALUES ('post_share'), ('rolling_open'), ('rolling_high'), ('rolling_low'),
                    ('rolling_close'), ('rolling_volume')),
grid AS (
    SELECT s.cohort, a.m AS col_a, b.m AS col_b
    FROM (SELECT DISTINCT cohort FROM panel) s CROSS JOIN names a CROSS JOIN names b
)
SELECT g.cohort, g.col_a, g.col_b, count(p.x) AS n,
       CASE WHEN count(p.x) >= 2 AND regr_sxx(p.y, p.x) > 0 AND regr_syy(p.y, p.x) > 0
            THEN regr_sxy(p.y, p.x) / sqrt(regr_sxx(p.y, p.x) * regr_syy(p.y, p.x)) END AS r
FROM grid g LEFT JOIN pairs p ON p.cohort = g.cohort AND p.col_a = g.col_a AND p.col_b = g.col_b
GROUP BY g.cohort, g.col_a, g.col_b
