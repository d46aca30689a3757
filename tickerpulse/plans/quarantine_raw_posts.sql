-- Raw post rows failing a check, with the first failing reason.
SELECT *, CASE WHEN id IS NULL THEN 'missing_id'
               WHEN length(id) < 1 OR length(id) > 7 THEN 'bad_id'
               WHEN created_utc IS NULL THEN 'missing_time' END AS reason
FROM raw_posts
WHERE id IS NULL OR length(id) < 1 OR length(id) > 7 OR created_utc IS NULL
