import datetime as dt

from tickerpulse.operators import ingest
from tickerpulse.plans import corpus
from tickerpulse.sources import schemas
from tickerpulse.sources.store import open_store

RAW_COMMENT_COLS = "id string, link_id string, parent_id string, author string, body string, " \
                   "created_utc long, retrieved_utc long"


def raw_comments(spark, rows):
    return spark.createDataFrame(rows, RAW_COMMENT_COLS)


def test_flatten_follows_replies_of_any_depth(spark):
    # Invented reply chains: a ten-level thread, a cycle and a reply to a missing comment.
    rows = [("c0", None, "t3_p1", "a", "top", 10, 100)]
    rows += [(f"c{i}", None, f"t1_c{i - 1}", "a", "reply", 10 + i, 100) for i in range(1, 10)]
    rows += [("x1", None, "t1_x2", "[deleted]", "loop", 5, 100), ("x2", None, "t1_x1", None, "loop", 5, 100)]
    rows += [("m1", None, "t1_gone", "b", "orphan", 5, 100)]
    rows += [("l1", "t3_p9", "t1_gone", "b", "linked", 5, 100)]
    rows += [("c0", None, "t3_p1", "late", "refetch", 10, 50)]
    got = {r.id: r for r in ingest.flatten_comments(raw_comments(spark, rows)).collect()}
    assert {got[f"c{i}"].post_id for i in range(10)} == {"p1"}
    assert got["c0"].author == "late"
    assert got["x1"].post_id is None and got["x2"].post_id is None
    assert got["x1"].author is None
    assert got["m1"].post_id is None
    assert got["l1"].post_id == "p9"
    assert got["c3"].created_at == dt.datetime(1970, 1, 1, 0, 0, 13)


def test_quarantine_reasons_first_failure_only(spark):
    rows = [(None, None, "t3_p", "a", "b", 1, 1), ("", None, "t3_p", "a", "b", None, 1),
            ("waytoolong", None, "t3_p", "a", "b", 1, 1), ("ok", None, "t3_p", "a", "b", None, 1),
            ("r1", None, "t1_nope", "a", "b", 1, 1), ("good", None, "t3_p", "a", "b", 1, 1)]
    raw = raw_comments(spark, rows)
    got = {(r.id, r.reason) for r in ingest.quarantine_comments(raw, ingest.flatten_comments(raw)).collect()}
    assert got == {(None, "missing_id"), ("", "bad_id"), ("waytoolong", "bad_id"), ("ok", "missing_time"),
                   ("r1", "unresolved_post")}


def test_backlog_ignores_null_parents(spark):
    posts = spark.createDataFrame([("p1", 3), ("p2", 0), ("p3", 2), ("p4", None)], "id string, num_comments int")
    comments = spark.createDataFrame([("c1", "p3"), ("c2", None), ("c3", "zz")], "id string, parent_id string")
    assert [r.id for r in ingest.posts_missing_comments(posts, comments).collect()] == ["p1"]


def test_collect_posts_twice_appends_nothing_new(spark, tmp_path):
    # Invented feed rows: a re-crawl with more comments, another forum, a late duplicate.
    feed = spark.createDataFrame([
        ("a1", "u1", " Title\t", "body", 1, 1609459200, 1609459300, "stockpit"),
        ("a1", "u1", " Title\t", "body", 9, 1609459200, 1609999999, "stockpit"),
        ("a2", "[deleted]", "t2", None, 0, 1609459300, 1609459400, "stockpit"),
        ("a3", "u3", "t3", "x", 0, 1609459300, 1609459400, "elsewhere"),
        ("t3_abcdef", "u4", "t4", "x", 0, 1609459300, 1609459400, "stockpit"),
        ("old", "u5", "t5", "x", 0, 1609459300, 1609459400, "stockpit"),
    ], schemas.RAW_POSTS)
    base, store = str(tmp_path / "base"), str(tmp_path / "store")
    feed.write.parquet(f"{base}/raw_posts.parquet")
    spark.createDataFrame([("old", "t", "b", "u", 0, dt.datetime(2020, 12, 30), None, None, None, None)], schemas.POSTS) \
        .write.parquet(f"{base}/posts.parquet")
    posts = {r.id: r for r in corpus.collect_posts(spark, base, store_dir=store).collect()}
    assert corpus.collect_posts(spark, base, store_dir=store).count() == 0
    assert set(posts) == {"a1", "a2"} and posts["a2"].author is None
    assert posts["a1"].num_comments == 1 and posts["a1"].title == " Title\t"
    appended = spark.read.parquet(f"{store}/posts.parquet")
    assert {(r.id, r.created_date) for r in appended.collect()} == {("a1", dt.date(2021, 1, 1)), ("a2", dt.date(2021, 1, 1))}
    quarantined = spark.read.parquet(f"{store}/quarantine_raw_posts").collect()
    assert {(r.id, r.reason) for r in quarantined} == {("t3_abcdef", "bad_id")}


def test_collected_comments_and_bridges_are_stored(spark, odd, tmp_path):
    new = corpus.collect_comments(spark, odd, str(tmp_path / "a"))
    stored = spark.read.schema(schemas.COMMENTS).parquet(str(tmp_path / "a" / "comments.parquet"))
    assert new.count() == stored.count() > 0 and new.exceptAll(stored).count() == 0
    assert corpus.collect_comments(spark, odd, str(tmp_path / "a")).count() == 0
    tags = corpus.tag_post_symbols(spark, odd, str(tmp_path / "b"))
    corpus.tag_comment_symbols(spark, odd, str(tmp_path / "b"))
    store = open_store(spark, odd, str(tmp_path / "b"))
    assert store.published == 2 and store.read("posts_stocks_xref").exceptAll(tags).count() == 0


def test_the_first_fetched_row_under_a_post_in_need_is_collected(spark):
    posts = spark.createDataFrame([("p1", 3), ("p2", 0)], "id string, num_comments int")
    stored = spark.createDataFrame([], "id string, parent_id string")
    feed = spark.createDataFrame(
        [("c1", "t3_p2", "t3_p2", "a", "early", 10, 20), ("c1", "t3_p1", "t3_p1", "a", "late", 10, 30)],
        "id string, link_id string, parent_id string, author string, body string, created_utc long, retrieved_utc long")
    rows = ingest.new_comments(feed, posts, stored).collect()
    assert [(r.id, r.parent_id, r.body) for r in rows] == [("c1", "p1", "late")]
