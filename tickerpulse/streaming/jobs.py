"""The streaming jobs: collectors, running counts and score merging.

Every job takes the feed path, the stored tables it needs and an output
folder; it keeps its stream checkpoint in ``<out>/_checkpoint`` so calling
it again resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickerpulse.functions.time import epoch_day, utc_date
from tickerpulse.operators import ingest, scoring, tagging
from tickerpulse.session import ensure_checkpoint_dir
from tickerpulse.sources import schemas, sinks
from tickerpulse.streaming.feeds import (
    latest_version,
    read_feed,
    read_version,
    read_versions_before,
    run_until_caught_up,
    write_until_caught_up,
    write_version,
)

POSTS_WITH_DAY = T.StructType(schemas.POSTS.fields + [T.StructField("created_date", T.DateType())])
DAY_COUNTS = T.StructType([T.StructField("created_date", T.DateType()),
                           T.StructField("posts", T.LongType())])
MENTION_COUNTS = T.StructType([T.StructField("symbol", T.StringType()),
                               T.StructField("created_date", T.DateType()),
                               T.StructField("comments", T.LongType())])
RESOLVED = T.StructType([T.StructField("id", T.StringType()), T.StructField("post_id", T.StringType())])
SEEN_IDS = T.StructType([T.StructField("id", T.StringType())])
LATEST_RESULTS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("text_column", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("scores", schemas.CLASS_SCORES), T.StructField("error", T.StringType())])


def _appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if sinks.table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# --------------------------------------------------------------------------- posts

class FirstFetched(StatefulProcessor):
    """Lets one row of each id through, the first fetched of those that arrive together, and none once the id is known."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", T.StructType([T.StructField("known", T.BooleanType())]))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if not self.known.exists():
            self.known.update((True,))
            yield min(rows, key=lambda row: row.retrieved_utc)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.known.update((True,))

    def close(self) -> None:
        pass


def stream_collect_posts(spark: SparkSession, feed_path: str, stored_posts: DataFrame, out: str,
                         forum: str = ingest.DEFAULT_FORUM, start="2020-12-01", end="2022-01-01",
                         files_per_batch: int | None = None) -> DataFrame:
    """Append feed posts to ``<out>/posts.parquet`` (by creation day), once per id.

    Known ids are keyed state: the stored ones are read with the first batch,
    later batches only look up their own.  So re-crawls are dropped however late
    they come, and a batch costs what it brings.  Rejected rows go to
    ``<out>/quarantine_raw_posts``.
    """
    feed = read_feed(spark, feed_path, schemas.RAW_POSTS, files_per_batch)
    write_until_caught_up(ingest.quarantine_posts(feed), f"{out}/quarantine_raw_posts", f"{out}/_checkpoint_quarantine")
    posts_path, provider = f"{out}/posts.parquet", "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        first = ingest.valid_posts(feed, forum, start, end).groupBy("id").transformWithState(
            FirstFetched(), schemas.RAW_POSTS, "Append", "None", stored_posts.select("id").where("id IS NOT NULL").groupBy("id"))
        dated = ingest.as_stored_posts(first).withColumn("created_date", utc_date("created_at"))
        write_until_caught_up(dated, posts_path, f"{out}/_checkpoint", ["created_date"])
    finally:
        spark.conf.set(provider, before)
    return _appended(spark, posts_path, POSTS_WITH_DAY).select(*schemas.POSTS.fieldNames())


def stream_daily_post_counts(spark: SparkSession, feed_path: str, out: str,
                             forum: str = ingest.DEFAULT_FORUM,
                             files_per_batch: int | None = None) -> DataFrame:
    """Running count of distinct posts per creation day; late rows update their day.

    Each batch keeps the first-fetched row of its new ids (ids seen in earlier
    batches are skipped), records them under ``<out>/seen`` and adds their
    per-day counts to the previous version of ``<out>/counts``.
    """
    seen_root, counts_root = f"{out}/seen", f"{out}/counts"
    seen_schema = T.StructType([T.StructField("id", T.StringType()),
                                T.StructField("created_date", T.DateType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        winners = ingest.first_fetched(ingest.valid_posts(batch, forum))
        seen = read_versions_before(spark, seen_root, batch_id, seen_schema).select("id")
        new = (winners.join(seen, "id", "left_anti")
               .select("id", epoch_day("created_utc").alias("created_date"))).checkpoint()
        write_version(new, seen_root, batch_id)
        delta = new.groupBy("created_date").agg(F.count(F.lit(1)).alias("delta"))
        previous = read_version(spark, counts_root, batch_id - 1, DAY_COUNTS)
        merged = previous.join(delta, "created_date", "full").select(
            "created_date",
            (F.coalesce("posts", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("bigint").alias("posts"))
        write_version(merged, counts_root, batch_id)

    run_until_caught_up(read_feed(spark, feed_path, schemas.RAW_POSTS, files_per_batch), handle,
                        f"{out}/_checkpoint")
    return latest_version(spark, counts_root, DAY_COUNTS)


# --------------------------------------------------------------------------- comments

def stream_collect_comments(spark: SparkSession, feed_path: str, stored_posts: DataFrame,
                            stored_comments: DataFrame, out: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Append every new comment of a stored post to ``<out>/comments.parquet``, once per id.

    ``<out>/resolved`` has the post of each comment so far, ``<out>/waiting`` the
    replies whose parent isn't there yet.  A batch resolves its new comments and
    the waiting ones against them; it reads no earlier feed rows.
    """
    comments_root, resolved_root, waiting_root = f"{out}/comments.parquet", f"{out}/resolved", f"{out}/waiting"
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reasons = ingest.rejection_reason(F.col("id"), F.col("created_utc"))
        write_version(batch.withColumn("reason", reasons).where(F.col("reason").isNotNull()),
                      f"{out}/quarantine_raw_comments", batch_id)
        resolved = read_versions_before(spark, resolved_root, batch_id, RESOLVED)
        waiting = read_version(spark, waiting_root, batch_id - 1, schemas.RAW_COMMENTS)
        seen = resolved.select("id").unionByName(waiting.select("id"))
        new = ingest.first_fetched(batch.where(F.col("id").isNotNull())).join(seen, "id", "left_anti")
        rows = waiting.unionByName(new).checkpoint()
        known = resolved.select(F.col("id").alias("ptr"), "post_id")
        state = ingest.pointers(rows).join(known, "ptr", "left").select("id", F.coalesce("post", "post_id").alias("post"), "ptr")
        found = ingest.resolve_pointers(state).where(F.col("post_id").isNotNull())
        write_version(found, resolved_root, batch_id)
        found = read_version(spark, resolved_root, batch_id, RESOLVED)
        write_version(rows.join(found, "id", "left_anti"), waiting_root, batch_id)
        wanted = (ingest.valid_comments(rows).join(found, "id")
                  .join(stored_posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
                  .join(stored_comments.select("id"), "id", "left_anti"))
        write_version(ingest.as_stored_comments(wanted), comments_root, batch_id)

    run_until_caught_up(read_feed(spark, feed_path, schemas.RAW_COMMENTS, files_per_batch), handle,
                        f"{out}/_checkpoint")
    return _appended(spark, comments_root, schemas.COMMENTS).select(*schemas.COMMENTS.fieldNames())


def stream_daily_ticker_mentions(spark: SparkSession, feed_path: str, stocks: DataFrame, out: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Running count of distinct comments naming each ticker per UTC day."""
    seen_root, counts_root = f"{out}/seen", f"{out}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
        winners = ingest.first_fetched(rows)
        seen = read_versions_before(spark, seen_root, batch_id, SEEN_IDS)
        new = winners.join(seen, "id", "left_anti").checkpoint()
        write_version(new.select("id"), seen_root, batch_id)
        named = tagging.mentions(new.select("id", "body"), ["body"], stocks)
        dated = named.join(new.select("id", epoch_day("created_utc").alias("created_date")), "id")
        delta = dated.groupBy("symbol", "created_date").agg(F.count(F.lit(1)).alias("delta"))
        previous = read_version(spark, counts_root, batch_id - 1, MENTION_COUNTS)
        keys = ["symbol", "created_date"]
        merged = previous.join(delta, keys, "full").select(
            *keys, (F.coalesce("comments", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("bigint")
            .alias("comments"))
        write_version(merged, counts_root, batch_id)

    run_until_caught_up(read_feed(spark, feed_path, schemas.RAW_COMMENTS, files_per_batch), handle,
                        f"{out}/_checkpoint")
    return latest_version(spark, counts_root, MENTION_COUNTS)


# --------------------------------------------------------------------------- scores

def stream_upsert_post_scores(spark: SparkSession, feed_path: str, stored_posts: DataFrame, out: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Keep ``<out>/posts`` equal to the stored posts merged with every result so far.

    The counting result per text and model is kept as a versioned table
    (``<out>/latest``), so results arriving out of time order still resolve
    to the latest one; each batch writes a new posts version from it.
    """
    latest_root, posts_root = f"{out}/latest", f"{out}/posts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = read_version(spark, latest_root, batch_id - 1, LATEST_RESULTS)
        latest = scoring.latest_results(previous.unionByName(batch.select(*previous.columns)))
        write_version(latest, latest_root, batch_id)
        current = read_version(spark, latest_root, batch_id, LATEST_RESULTS)
        write_version(scoring.upsert_post_scores(stored_posts, current), posts_root, batch_id)

    run_until_caught_up(read_feed(spark, feed_path, schemas.SCORE_RESULTS, files_per_batch), handle,
                        f"{out}/_checkpoint")
    return latest_version(spark, posts_root, schemas.POSTS)
