-- New feed comments (first usable fetch per id) of stored posts claiming comments but having none.
WITH flat AS (@_flatten@),
valid AS (
    SELECT * FROM raw_comments
    WHERE id IS NOT NULL AND length(id) BETWEEN 1 AND 7 AND created_utc IS NOT NULL
),
resolved AS (
    SELECT v.*,
           coalesce(CASE WHEN v.link_id IS NOT NULL THEN regexp_replace(v.link_id, '^t3_', '')
                         WHEN starts_with(v.parent_id, 't3_') THEN substr(v.parent_id, 4) END,
                    f.post_id) AS post_id
    FROM valid v LEFT JOIN flat f ON f.id = regexp_replace(v.parent_id, '^t1_', '')
),
backlog AS (
    SELECT id FROM posts
    WHERE num_comments > 0 AND id NOT IN (SELECT parent_id FROM comments WHERE parent_id IS NOT NULL)
)
SELECT id, post_id AS parent_id, CASE WHEN author <> '[deleted]' THEN author END AS author, body,
       make_timestamp(created_utc * 1000000) AS created_at,
       CAST(NULL AS VARCHAR) AS vader_score_body, CAST(NULL AS VARCHAR) AS roberta_score_body
FROM resolved
WHERE post_id IN (SELECT id FROM backlog) AND id NOT IN (SELECT id FROM comments WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc) = 1
