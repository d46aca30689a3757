"""Refreshing the store end to end, and publishing the result as the new store.

A refresh collects posts and comments from the feeds, rebuilds both ticker
bridges and brings the labels up to date, either by running the scorers or by
merging results that a scorer delivered.  All tables go to one new version of
the store (:mod:`tickerpulse.sources.store`): a stopped run called again
continues with the first table that is missing, and the next refresh starts
from what the last one published.

The functions taking ``base_dir`` read feeds, reference tables and the first
version of the store from there.  ``store_dir`` is the store's own folder; a
new one under the shared folder is taken where it is left out.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import ingest, scoring, tagging
from tickerpulse.plans.corpus import COLLECT_END, COLLECT_START
from tickerpulse.plans.scoring import keep_scored_comments, keep_scored_posts, scorers_of
from tickerpulse.sources.store import Store, open_store
from tickerpulse.sources.tables import Tables

STAGES = ("collect_posts", "collect_comments", "tag_posts", "tag_comments", "score_posts", "score_comments")


def collect_and_tag(store: Store, feed: Tables, forum: str = ingest.DEFAULT_FORUM,
                    start=COLLECT_START, end=COLLECT_END) -> tuple[DataFrame, DataFrame]:
    """Posts and comments grown by what the feeds add; both bridges rebuilt, invalid rows set aside."""
    store.keep("quarantine_raw_posts", lambda: ingest.quarantine_posts(feed.raw_posts))
    old_posts, old_comments = store.read("posts"), store.read("comments")
    posts = old_posts.unionByName(store.keep(
        "new_posts", lambda: ingest.new_posts(feed.raw_posts, old_posts, forum, start, end)))
    flattened = store.keep("flattened_comments", lambda: ingest.flatten_comments(feed.raw_comments).select("id", "post_id"))
    store.keep("quarantine_raw_comments", lambda: ingest.quarantine_comments(feed.raw_comments, flattened))
    comments = old_comments.unionByName(store.keep(
        "new_comments", lambda: ingest.new_comments(feed.raw_comments, posts, old_comments, flattened)))
    store.keep("posts_stocks_xref", lambda: tagging.tag_posts(posts, feed.stocks))
    store.keep("comments_stocks_xref", lambda: tagging.tag_comments(comments, feed.stocks))
    return posts, comments


def score_and_publish(spark: SparkSession, base_dir: str, store: Store, factory: Callable[[], object] | None = None) -> DataFrame:
    """One refresh with both scorers; returns the rows that each stage handled."""
    feed = Tables(spark, base_dir)
    posts, comments = collect_and_tag(store, feed)
    handled = [store.made(name) for name in ("new_posts", "new_comments", "posts_stocks_xref", "comments_stocks_xref")]
    handled += [ingest.unscored_posts(posts), comments]
    scorers = scorers_of(feed, factory)
    keep_scored_posts(store, posts, scorers)
    keep_scored_comments(store, comments, scorers)
    store.publish()
    counts = [(i, stage, rows.count()) for i, (stage, rows) in enumerate(zip(STAGES, handled, strict=True), 1)]
    return spark.createDataFrame(counts, "stage_no int, stage string, row_count long")


def texts_with_tags(store: Store) -> DataFrame:
    """Every post and comment of the published store with its tickers and labels."""
    def side(kind: str, table: str, parent: str, title: bool, text: str) -> DataFrame:
        tags = (store.read(f"{table}_stocks_xref").groupBy("id")
                .agg(F.array_sort(F.collect_set("symbol")).alias("symbols")))
        labels = [(F.col(f"{m}_score_title") if title else F.lit(None).cast("string")).alias(f"{m}_score_title")
                  for m in scoring.MODELS]
        return store.read(table).join(tags, "id", "left").select(
            F.lit(kind).alias("kind"), "id", F.expr(parent).alias("parent_id"), "author", "created_at",
            F.coalesce("symbols", F.array().cast("array<string>")).alias("symbols"), *labels,
            *[F.col(f"{m}_score_{text}").alias(f"{m}_score_text") for m in scoring.MODELS])

    return side("post", "posts", "CAST(NULL AS STRING)", True, "post_text").unionByName(
        side("comment", "comments", "parent_id", False, "body"))


def publish_refresh(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Refresh the store, taking labels from delivered scorer results; returns its posts and comments."""
    store, feed = open_store(spark, base_dir, store_dir), Tables(spark, base_dir)
    posts, comments = collect_and_tag(store, feed)
    store.keep("posts", lambda: scoring.upsert_post_scores(posts, feed.score_results))
    store.keep("comments", lambda: scoring.upsert_comment_scores(comments, feed.score_results))
    store.publish()
    return texts_with_tags(store)


def refresh_corpus(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                   factory: Callable[[], object] | None = None) -> DataFrame:
    """Refresh the store with both scorers; returns its posts and comments."""
    store = open_store(spark, base_dir, store_dir)
    score_and_publish(spark, base_dir, store, factory)
    return texts_with_tags(store)


def refresh_corpus_counts(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                          factory: Callable[[], object] | None = None) -> DataFrame:
    """Refresh the store with both scorers; returns how many rows each stage handled."""
    return score_and_publish(spark, base_dir, open_store(spark, base_dir, store_dir), factory)
