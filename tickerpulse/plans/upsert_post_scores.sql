-- Posts with both labels of a text column replaced where both models' counting results succeeded.
WITH latest AS (@_latest_results@),
per AS (
    SELECT id, text_column,
           count(*) FILTER (WHERE ok AND model IN ('vader', 'roberta')) = 2 AS both_ok,
           max(label) FILTER (WHERE model = 'vader') AS vader,
           max(label) FILTER (WHERE model = 'roberta') AS roberta
    FROM latest GROUP BY id, text_column
)
SELECT p.id, p.title, p.post_text, p.author, p.num_comments, p.created_at,
       CASE WHEN t.both_ok THEN t.vader ELSE p.vader_score_title END AS vader_score_title,
       CASE WHEN t.both_ok THEN t.roberta ELSE p.roberta_score_title END AS roberta_score_title,
       CASE WHEN b.both_ok THEN b.vader ELSE p.vader_score_post_text END AS vader_score_post_text,
       CASE WHEN b.both_ok THEN b.roberta ELSE p.roberta_score_post_text END AS roberta_score_post_text
FROM posts p
LEFT JOIN per t ON t.id = p.id AND t.text_column = 'title'
LEFT JOIN per b ON b.id = p.id AND b.text_column = 'post_text'
