-- After the whole feed is consumed the appended rows equal the batch collector's.
SELECT * FROM (@collect_posts@)
