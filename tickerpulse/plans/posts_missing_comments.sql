-- Stored posts claiming comments with none stored.
SELECT id, num_comments FROM posts
WHERE num_comments > 0
  AND NOT EXISTS (SELECT 1 FROM comments c WHERE c.parent_id = posts.id)
