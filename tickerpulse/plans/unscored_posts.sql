-- Stored posts without a lexicon title label.
SELECT id, title, post_text, created_at FROM posts WHERE vader_score_title IS NULL
