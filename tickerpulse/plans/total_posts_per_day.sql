-- All stored posts per UTC day.
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS total_num_posts
FROM posts
GROUP BY 1
