-- Every stored text with space-delimited pieces starting with 'http' replaced by 'http'.
WITH texts AS (
    SELECT id, 'title' AS text_column, title AS text FROM posts
    UNION ALL SELECT id, 'post_text', post_text FROM posts
    UNION ALL SELECT id, 'body', body FROM comments
)
SELECT id, text_column, regexp_replace(text, '(^| )http[^ ]*', '\1http', 'g') AS masked_text FROM texts
