-- Raw comment rows failing a check, including those whose post cannot be resolved.
WITH flat AS (@_flatten@),
checked AS (
    SELECT r.*, CASE WHEN r.id IS NULL THEN 'missing_id'
                     WHEN length(r.id) < 1 OR length(r.id) > 7 THEN 'bad_id'
                     WHEN r.created_utc IS NULL THEN 'missing_time'
                     WHEN f.post_id IS NULL THEN 'unresolved_post' END AS reason
    FROM raw_comments r LEFT JOIN flat f ON f.id = r.id
)
SELECT * FROM checked WHERE reason IS NOT NULL
