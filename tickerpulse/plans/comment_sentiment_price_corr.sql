-- Per cohort ticker, Pearson r of daily comment sentiment with raw and forward price measures.
WITH fwd AS (@_fwd2@),
daily AS (
    SELECT x.symbol, CAST(c.created_at AS DATE) AS created_date,
           avg(CASE c.roberta_score_body WHEN 'negative' THEN -1.0 WHEN 'neutral' THEN 0.0
                                         WHEN 'positive' THEN 1.0 END) AS score
    FROM comments c JOIN comments_stocks_xref x ON c.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM cohorts)
      AND c.author IS NOT NULL AND c.vader_score_body IS NOT NULL AND c.roberta_score_body IS NOT NULL
      AND CAST(c.created_at AS DATE) >= DATE '2020-12-01' AND CAST(c.created_at AS DATE) < DATE '2023-01-01'
    GROUP BY 1, 2
),
panel AS (
    SELECT d.symbol, d.score, f.open, f.high, f.low, f.close, f.volume,
           f.rolling_open, f.rolling_high, f.rolling_low, f.rolling_close, f.rolling_volume
    FROM daily d LEFT JOIN fwd f ON f.symbol = d.symbol AND f.date = d.created_date
),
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
