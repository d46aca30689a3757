-- New posts of forum 'stockpit' created in [2020-12-01, 2022-01-01), first fetch per id, not stored yet.
WITH valid AS (
    SELECT * FROM raw_posts
    WHERE id IS NOT NULL AND length(id) BETWEEN 1 AND 7 AND created_utc IS NOT NULL
      AND subreddit = 'stockpit'
      AND created_utc >= epoch(TIMESTAMP '2020-12-01') AND created_utc < epoch(TIMESTAMP '2022-01-01')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc) = 1
)
SELECT id, title, selftext AS post_text, CASE WHEN author <> '[deleted]' THEN author END AS author,
       num_comments, make_timestamp(created_utc * 1000000) AS created_at,
       CAST(NULL AS VARCHAR) AS vader_score_title, CAST(NULL AS VARCHAR) AS roberta_score_title,
       CAST(NULL AS VARCHAR) AS vader_score_post_text, CAST(NULL AS VARCHAR) AS roberta_score_post_text
FROM valid
WHERE id NOT IN (SELECT id FROM posts WHERE id IS NOT NULL)
