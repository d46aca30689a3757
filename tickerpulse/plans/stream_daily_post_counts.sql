-- Distinct usable 'stockpit' post ids per UTC creation day of their first fetch.
WITH first AS (
    SELECT * FROM raw_posts
    WHERE id IS NOT NULL AND length(id) BETWEEN 1 AND 7 AND created_utc IS NOT NULL
      AND subreddit = 'stockpit'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc) = 1
)
SELECT CAST(make_timestamp(created_utc * 1000000) AS DATE) AS created_date, count(*) AS posts
FROM first GROUP BY 1
