-- The first ten posts (by time, then id) of each UTC day of forum 'stockpit'.
WITH valid AS (
    SELECT * FROM raw_posts
    WHERE id IS NOT NULL AND length(id) BETWEEN 1 AND 7 AND created_utc IS NOT NULL
      AND subreddit = 'stockpit'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc) = 1
),
ranked AS (
    SELECT CAST(make_timestamp(created_utc * 1000000) AS DATE) AS created_date,
           CAST(row_number() OVER (PARTITION BY CAST(make_timestamp(created_utc * 1000000) AS DATE)
                                   ORDER BY created_utc, id) AS INTEGER) AS day_rank,
           id, make_timestamp(created_utc * 1000000) AS created_at
    FROM valid
)
SELECT * FROM ranked WHERE day_rank <= 10
