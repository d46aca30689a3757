-- One daily title score over all cohort tickers, joined on the date to every cohort ticker's bar.
WITH fwd AS (@_fwd2@),
daily AS (
    SELECT CAST(p.created_at AS DATE) AS created_date,
           avg(CASE p.roberta_score_title WHEN 'negative' THEN -1.0 WHEN 'neutral' THEN 0.0
                                          WHEN 'positive' THEN 1.0 END) AS score
    FROM posts p JOIN posts_stocks_xref x ON p.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM cohorts)
      AND p.author IS NOT NULL AND p.vader_score_title IS NOT NULL AND p.roberta_score_title IS NOT NULL
      AND p.vader_score_post_text IS NOT NULL AND p.roberta_score_post_text IS NOT NULL
      AND CAST(p.created_at AS DATE) >= DATE '2020-12-01' AND CAST(p.created_at AS DATE) < DATE '2023-01-01'
    GROUP BY 1
),
panel AS (
    SELECT d.created_date, d.score, f.rolling_open, f.rolling_high, f.rolling_low, f.rolling_close,
           f.rolling_volume
    FROM daily d
    LEFT JOIN (SELECT * FROM fwd WHERE symbol IN (SELECT symbol FROM cohorts)) f ON f.date = d.created_date
),
numbered AS (SELECT row_number() OVER () AS rid, * FROM panel),
long AS (
    UNPIVOT numbered ON score, rolling_open, rolling_high, rolling_low, rolling_close, rolling_volume
    INTO NAME measure VALUE v
),
pairs AS (
    SELECT a.measure AS col_a, b.measure AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b ON a.rid = b.rid
),
names(m) AS (VALUES ('score'), ('rolling_open'), ('rolling_high'), ('rolling_low'), ('rolling_close'),
                    ('rolling_volume')),
grid AS (SELECT a.m AS col_a, b.m AS col_b FROM names a CROSS JOIN names b)
SELECT g.col_a, g.col_b, count(p.x) AS n,
       CASE WHEN count(p.x) >= 2 AND regr_sxx(p.y, p.x) > 0 AND regr_syy(p.y, p.x) > 0
            THEN regr_sxy(p.y, p.x) / sqrt(regr_sxx(p.y, p.x) * regr_syy(p.y, p.x)) END AS r
FROM grid g LEFT JOIN pairs p ON p.col_a = g.col_a AND p.col_b = g.col_b
GROUP BY g.col_a, g.col_b
