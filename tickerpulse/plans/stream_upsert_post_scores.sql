-- After the whole result feed is consumed the posts equal the batch merge.
SELECT * FROM (@upsert_post_scores@)
