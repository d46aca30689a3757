"""Named jobs: each takes ``(spark, base_dir)`` plus keyword parameters.

``base_dir`` is the folder holding the stored tables (``posts.parquet`` and
so on).  Parameters default to the settings of the sentiment study; pass
others to ask the same question of other tickers, dates or windows.
"""
