import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickerpulse.operators import ingest, tagging
from tickerpulse.plans import corpus
from tickerpulse.sources import schemas
from tickerpulse.sources.tables import Tables
from tickerpulse.streaming import jobs


def split_feed(src: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one table as ``parts`` files in arrival (row) order."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
        time.sleep(0.05)
    return paths


def hidden(path):
    """The same file under a name that Spark's readers pass over."""
    return os.path.join(os.path.dirname(path), f"_{os.path.basename(path)}")


def hide(paths):
    for p in paths:
        os.rename(p, hidden(p))


def reveal(paths):
    for p in paths:
        os.rename(hidden(p), p)
        os.utime(p)


def test_daily_post_counts_survive_a_restart(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    paths = split_feed(f"{sf001}/raw_posts.parquet", feed, 3)
    out = str(tmp_path / "out")
    hide(paths[2:])
    jobs.stream_daily_post_counts(spark, feed, out, files_per_batch=1)
    reveal(paths[2:])
    got = jobs.stream_daily_post_counts(spark, feed, out, files_per_batch=1)
    raw = Tables(spark, sf001).raw_posts
    want = (ingest.first_fetched(ingest.valid_posts(raw))
            .groupBy(ingest.epoch_day("created_utc").alias("created_date")).count())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_collected_posts_stream_equals_batch(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    paths = split_feed(f"{sf001}/raw_posts.parquet", feed, 4)
    out = str(tmp_path / "out")
    stored = Tables(spark, sf001).posts
    hide(paths[1:])
    jobs.stream_collect_posts(spark, feed, stored, out, files_per_batch=1)
    reveal(paths[1:])
    got = jobs.stream_collect_posts(spark, feed, stored, out, files_per_batch=2)
    want = corpus.collect_posts(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    # stored ids are in the state now, so a later batch does without the stored posts
    pq.write_table(pq.read_table(paths[0]), os.path.join(feed, "again.parquet"))
    again = jobs.stream_collect_posts(spark, feed, stored.limit(0), out)
    assert again.count() == want.count()
    rejected = spark.read.parquet(f"{out}/quarantine_raw_posts")
    assert rejected.count() == corpus.quarantine_raw_posts(spark, sf001).count() + ingest.quarantine_posts(spark.read.parquet(paths[0])).count()


def test_ticker_mentions_stream_equals_batch(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    split_feed(f"{sf001}/raw_comments.parquet", feed, 3)
    t = Tables(spark, sf001)
    got = jobs.stream_daily_ticker_mentions(spark, feed, t.stocks, str(tmp_path / "out"), files_per_batch=1)
    rows = t.raw_comments.where(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
    first = ingest.first_fetched(rows)
    want = (tagging.mentions(first, ["body"], t.stocks)
            .join(first.select("id", ingest.epoch_day("created_utc").alias("created_date")), "id")
            .groupBy("symbol", "created_date").agg(F.countDistinct("id").alias("comments")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_comment_stream_waits_for_late_parents(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    split_feed(f"{sf001}/raw_comments.parquet", feed, 3)
    t = Tables(spark, sf001)
    got = jobs.stream_collect_comments(spark, feed, t.posts, t.comments, str(tmp_path / "out"),
                                       files_per_batch=1)
    flat = ingest.flatten_comments(t.raw_comments).select("id", "post_id")
    winners = ingest.first_fetched(ingest.valid_comments(t.raw_comments)).join(flat, "id")
    want = (winners.join(t.posts.selectExpr("id as post_id"), "post_id", "left_semi")
            .join(t.comments.select("id"), "id", "left_anti"))
    assert got.count() == want.count()
    assert got.select("id").exceptAll(want.select("id")).count() == 0


def test_a_late_parent_frees_its_replies_after_a_restart(spark, tmp_path):
    # a made-up thread whose first comment comes last, a repeat, and a reply to a comment that never comes
    rows = [[("c3", None, "t1_c2", "a", "third", 3, 10), ("x", None, "t1_gone", "a", "lost", 3, 10)],
            [("c2", None, "t1_c1", "a", "second", 2, 20), ("c3", "t3_p2", "t3_p2", "a", "again", 3, 20)],
            [("c1", None, "t3_p1", "a", "first", 1, 30), ("c4", None, "t1_c3", "a", "fourth", 4, 30)]]
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    posts = spark.createDataFrame([("p1",), ("p2",)], "id string")
    none = spark.createDataFrame([], schemas.COMMENTS)
    found = []
    for part in rows:
        spark.createDataFrame(part, schemas.RAW_COMMENTS).coalesce(1).write.mode("append").parquet(feed)
        got = jobs.stream_collect_comments(spark, feed, posts, none, out)
        found.append(sorted((r.id, r.parent_id, r.body) for r in got.collect()))
    assert found == [[], [], [("c1", "p1", "first"), ("c2", "p1", "second"), ("c3", "p1", "third"), ("c4", "p1", "fourth")]]
    assert [r.id for r in spark.read.parquet(f"{out}/waiting/batch_id=2").collect()] == ["x"]
