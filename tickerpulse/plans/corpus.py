"""Building the corpus: collecting posts and comments, tagging, integrity checks.

Feeds and stored tables are read from ``base_dir``.  Jobs that add or replace
rows write to ``store_dir`` (a new folder under the shared one if left out) and
return what they wrote.  Called again with the same folder, after a stop or with
the same feed, a collector adds only what is in neither place yet.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.functions.time import utc_date
from tickerpulse.operators import constraints, ingest, tagging
from tickerpulse.session import ensure_checkpoint_dir, work_dir
from tickerpulse.sources import sinks
from tickerpulse.sources.store import open_store
from tickerpulse.sources.tables import Tables, table_path

FORUM = ingest.DEFAULT_FORUM
COLLECT_START, COLLECT_END = "2020-12-01", "2022-01-01"


def append_new(spark: SparkSession, base_dir: str, store_dir: str | None, name: str, rejected: DataFrame,
               build: Callable[[DataFrame], DataFrame], by_day: bool = False) -> DataFrame:
    """Append to a table the rows that ``build`` makes from all its rows so far, and set the feed's ``rejected`` rows aside.

    The new rows are checkpointed first: they are computed once, and the append
    can't change what they are computed from.
    """
    folder = store_dir or work_dir(spark, "collected")
    path = table_path(folder, name)
    stored = getattr(Tables(spark, base_dir), name)
    if sinks.table_exists(spark, path):
        stored = stored.unionByName(getattr(Tables(spark, folder), name))
    rejected.write.parquet(f"{folder}/quarantine_raw_{name}/run={uuid.uuid4().hex[:12]}")
    ensure_checkpoint_dir(spark)
    new = build(stored).checkpoint()
    if by_day:
        dated = new.withColumn("created_date", utc_date("created_at"))
        sinks.append_rows(dated.hint("rebalance", "created_date"), path, ["created_date"])
    else:
        sinks.append_rows(new, path)
    return new


def collect_posts(spark: SparkSession, base_dir: str, forum: str = FORUM, start=COLLECT_START, end=COLLECT_END,
                  store_dir: str | None = None) -> DataFrame:
    """Append archived posts of one forum and date range that are not stored yet, by creation day."""
    raw = Tables(spark, base_dir).raw_posts
    return append_new(spark, base_dir, store_dir, "posts", ingest.quarantine_posts(raw),
                      lambda stored: ingest.new_posts(raw, stored, forum, start, end), by_day=True)


def flatten_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comment of the feed with the post it belongs to, at any reply depth."""
    return ingest.flatten_comments(Tables(spark, base_dir).raw_comments)


def collect_comments(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append feed comments of stored posts that claim comments but have none stored."""
    t = Tables(spark, base_dir)
    folder = work_dir(spark, "flattened")
    ingest.flatten_comments(t.raw_comments).select("id", "post_id").write.parquet(folder)
    flattened = spark.read.parquet(folder)
    return append_new(spark, base_dir, store_dir, "comments", ingest.quarantine_comments(t.raw_comments, flattened),
                      lambda stored: ingest.new_comments(t.raw_comments, t.posts, stored, flattened))


def first_posts_per_day(spark: SparkSession, base_dir: str, forum: str = FORUM,
                        limit: int = 10) -> DataFrame:
    return ingest.first_posts_per_day(Tables(spark, base_dir).raw_posts, forum, limit)


def posts_missing_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingest.posts_missing_comments(t.posts, t.comments)


def unscored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.unscored_posts(Tables(spark, base_dir).posts)


def quarantine_raw_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.quarantine_posts(Tables(spark, base_dir).raw_posts)


def quarantine_raw_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Tables(spark, base_dir).raw_comments
    return ingest.quarantine_comments(raw, ingest.flatten_comments(raw))


def constraint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return constraints.constraint_report(t.posts, t.comments, t.stocks, t.posts_stocks_xref,
                                         t.comments_stocks_xref)


def replace_bridge(spark: SparkSession, base_dir: str, store_dir: str | None, table: str,
                   tag: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    store = open_store(spark, base_dir, store_dir)
    store.keep(f"{table}_stocks_xref", lambda: tag(store.read(table), store.read("stocks")))
    store.publish()
    return store.read(f"{table}_stocks_xref")


def tag_post_symbols(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace the post bridge with the tickers that each stored post mentions."""
    return replace_bridge(spark, base_dir, store_dir, "posts", tagging.tag_posts)


def tag_comment_symbols(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace the comment bridge with the tickers that each stored comment mentions."""
    return replace_bridge(spark, base_dir, store_dir, "comments", tagging.tag_comments)
