-- Every first usable fetch of a comment whose resolved post is stored and whose id is not.
WITH flat AS (@_flatten@),
valid AS (
    SELECT * FROM raw_comments
    WHERE id IS NOT NULL AND length(id) BETWEEN 1 AND 7 AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc) = 1
)
SELECT v.id, f.post_id AS parent_id, CASE WHEN v.author <> '[deleted]' THEN v.author END AS author, v.body,
       make_timestamp(v.created_utc * 1000000) AS created_at,
       CAST(NULL AS VARCHAR) AS vader_score_body, CAST(NULL AS VARCHAR) AS roberta_score_body
FROM valid v JOIN flat f ON f.id = v.id
WHERE f.post_id IN (SELECT id FROM posts) AND v.id NOT IN (SELECT id FROM comments WHERE id IS NOT NULL)
