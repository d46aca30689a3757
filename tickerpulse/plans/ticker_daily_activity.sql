-- Tagged posts, tagged comments and distinct post authors per listed ticker and day.
WITH pc AS (
    SELECT x.symbol, CAST(p.created_at AS DATE) AS created_date, count(*) AS posts,
           count(DISTINCT p.author) AS post_authors
    FROM posts p JOIN posts_stocks_xref x ON p.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM stocks)
    GROUP BY 1, 2
),
cc AS (
    SELECT x.symbol, CAST(c.created_at AS DATE) AS created_date, count(*) AS comments
    FROM comments c JOIN comments_stocks_xref x ON c.id = x.id
    WHERE x.symbol IN (SELECT symbol FROM stocks)
    GROUP BY 1, 2
)
SELECT coalesce(pc.symbol, cc.symbol) AS symbol, coalesce(pc.created_date, cc.created_date) AS created_date,
       coalesce(pc.posts, 0) AS posts, coalesce(cc.comments, 0) AS comments,
       coalesce(pc.post_authors, 0) AS post_authors
FROM pc FULL JOIN cc ON pc.symbol = cc.symbol AND pc.created_date IS NOT DISTINCT FROM cc.created_date
