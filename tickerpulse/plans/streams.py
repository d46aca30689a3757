"""The streaming jobs run over the archived feeds until they are caught up.

Each call consumes what the feed has and returns the result table: the rows
appended, the running counts or the merged posts.  ``out`` holds the result and
the stream's checkpoint; a call with the same folder continues where the last
one stopped.  Without it, a new folder under the shared one is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.session import work_dir
from tickerpulse.sources.tables import Tables, table_path
from tickerpulse.streaming import jobs


def stream_collect_posts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return jobs.stream_collect_posts(spark, table_path(base_dir, "raw_posts"), t.posts,
                                     out or work_dir(spark, "stream_collect_posts"))


def stream_collect_comments(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return jobs.stream_collect_comments(spark, table_path(base_dir, "raw_comments"), t.posts,
                                        t.comments, out or work_dir(spark, "stream_collect_comments"))


def stream_daily_post_counts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    return jobs.stream_daily_post_counts(spark, table_path(base_dir, "raw_posts"),
                                         out or work_dir(spark, "stream_daily_post_counts"))


def stream_daily_ticker_mentions(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return jobs.stream_daily_ticker_mentions(spark, table_path(base_dir, "raw_comments"), t.stocks,
                                             out or work_dir(spark, "stream_daily_ticker_mentions"))


def stream_upsert_post_scores(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return jobs.stream_upsert_post_scores(spark, table_path(base_dir, "score_results"), t.posts,
                                          out or work_dir(spark, "stream_upsert_post_scores"))
