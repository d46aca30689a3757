-- Every key, reference and length violation of the stored tables.
WITH dup AS (
    SELECT 'posts' AS t, 'id' AS c, id AS v, count(*) AS n FROM posts GROUP BY id
    UNION ALL SELECT 'comments', 'id', id, count(*) FROM comments GROUP BY id
    UNION ALL SELECT 'stocks', 'symbol', symbol, count(*) FROM stocks GROUP BY symbol
),
ref AS (
    SELECT 'comments' AS t, 'parent_id' AS c, parent_id AS v, count(*) AS n FROM comments
    WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM posts WHERE id IS NOT NULL) GROUP BY 3
    UNION ALL SELECT 'posts_stocks_xref', 'id', id, count(*) FROM posts_stocks_xref
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM posts WHERE id IS NOT NULL) GROUP BY 3
    UNION ALL SELECT 'posts_stocks_xref', 'symbol', symbol, count(*) FROM posts_stocks_xref
    WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM stocks WHERE symbol IS NOT NULL) GROUP BY 3
    UNION ALL SELECT 'comments_stocks_xref', 'id', id, count(*) FROM comments_stocks_xref
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM comments WHERE id IS NOT NULL) GROUP BY 3
    UNION ALL SELECT 'comments_stocks_xref', 'symbol', symbol, count(*) FROM comments_stocks_xref
    WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM stocks WHERE symbol IS NOT NULL) GROUP BY 3
),
long_values AS (
    SELECT 'posts' AS t, 'id' AS c, id AS v, 7 AS lim FROM posts
    UNION ALL SELECT 'comments', 'id', id, 7 FROM comments
    UNION ALL SELECT 'comments', 'parent_id', parent_id, 7 FROM comments
    UNION ALL SELECT 'posts_stocks_xref', 'id', id, 7 FROM posts_stocks_xref
    UNION ALL SELECT 'comments_stocks_xref', 'id', id, 7 FROM comments_stocks_xref
    UNION ALL SELECT 'stocks', 'symbol', symbol, 5 FROM stocks
    UNION ALL SELECT 'posts_stocks_xref', 'symbol', symbol, 5 FROM posts_stocks_xref
    UNION ALL SELECT 'comments_stocks_xref', 'symbol', symbol, 5 FROM comments_stocks_xref
)
SELECT 'duplicate_key' AS rule, t AS table_name, c AS column_name, v AS offending_value, n AS row_count
FROM dup WHERE v IS NOT NULL AND n > 1
UNION ALL
SELECT 'null_key', t, c, v, n FROM dup WHERE v IS NULL
UNION ALL
SELECT 'missing_parent', t, c, v, n FROM ref
UNION ALL
SELECT 'too_long', t, c, v, count(*) FROM long_values WHERE length(v) > lim GROUP BY t, c, v
