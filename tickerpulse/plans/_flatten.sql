-- Per distinct comment id (first-fetched row): its post, following reply chains; NULL on a
-- missing parent or a cycle.
WITH RECURSIVE nodes AS (
    SELECT * FROM raw_comments WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc) = 1
),
base AS (
    SELECT id,
           CASE WHEN link_id IS NOT NULL THEN regexp_replace(link_id, '^t3_', '')
                WHEN starts_with(parent_id, 't3_') THEN substr(parent_id, 4) END AS direct,
           regexp_replace(parent_id, '^t1_', '') AS parent
    FROM nodes
),
walk(start_id, cur, post, path) AS (
    SELECT id, id, direct, [id] FROM base
    UNION ALL
    SELECT w.start_id, b.id, b.direct, list_append(w.path, b.id)
    FROM walk w JOIN base c ON c.id = w.cur JOIN base b ON b.id = c.parent
    WHERE w.post IS NULL AND NOT list_contains(w.path, b.id)
),
resolved AS (SELECT start_id AS id, max(post) AS post_id FROM walk GROUP BY start_id)
SELECT n.id, r.post_id, CASE WHEN n.author <> '[deleted]' THEN n.author END AS author, n.body,
       make_timestamp(n.created_utc * 1000000) AS created_at, n.link_id, n.parent_id
FROM nodes n JOIN resolved r ON r.id = n.id
