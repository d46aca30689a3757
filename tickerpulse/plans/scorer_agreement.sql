-- Agreement of the two scorers' stored labels, and Cohen's kappa.
WITH labels AS (
    SELECT 'title' AS text_column, vader_score_title AS v, roberta_score_title AS r FROM posts
    UNION ALL SELECT 'post_text', vader_score_post_text, roberta_score_post_text FROM posts
    UNION ALL SELECT 'body', vader_score_body, roberta_score_body FROM comments
),
both_set AS (SELECT * FROM labels WHERE v IS NOT NULL AND r IS NOT NULL),
totals AS (SELECT text_column, count(*) AS texts, count(*) FILTER (v = r) AS agreed FROM both_set GROUP BY 1),
chance AS (
    SELECT a.text_column, sum(a.n * b.n) AS hits
    FROM (SELECT text_column, v, count(*) AS n FROM both_set GROUP BY 1, 2) a
    JOIN (SELECT text_column, r, count(*) AS n FROM both_set GROUP BY 1, 2) b
      ON a.text_column = b.text_column AND a.v = b.r
    GROUP BY 1
)
SELECT text_column, texts, agreed,
       CASE WHEN coalesce(hits, 0) < texts * texts
            THEN (agreed / texts - coalesce(hits, 0) / (texts * texts)) / (1 - coalesce(hits, 0) / (texts * texts)) END AS kappa
FROM totals LEFT JOIN chance USING (text_column)
