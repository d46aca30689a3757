-- One row per feed comment id with the post it belongs to.
SELECT id, post_id, author, body, created_at FROM (@_flatten@)
