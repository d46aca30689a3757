-- Comments with both body labels replaced where both models' counting results succeeded.
WITH latest AS (@_latest_results@),
per AS (
    SELECT id,
           count(*) FILTER (WHERE ok AND model IN ('vader', 'roberta')) = 2 AS both_ok,
           max(label) FILTER (WHERE model = 'vader') AS vader,
           max(label) FILTER (WHERE model = 'roberta') AS roberta
    FROM latest WHERE text_column = 'body' GROUP BY id
)
SELECT c.id, c.parent_id, c.author, c.body, c.created_at,
       CASE WHEN u.both_ok THEN u.vader ELSE c.vader_score_body END AS vader_score_body,
       CASE WHEN u.both_ok THEN u.roberta ELSE c.roberta_score_body END AS roberta_score_body
FROM comments c LEFT JOIN per u ON u.id = c.id
