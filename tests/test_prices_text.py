import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerpulse.functions.text import mask_urls, mention_keys
from tickerpulse.functions.time import epoch_to_utc
from tickerpulse.operators import prices, tagging


def bars(spark, rows):
    return spark.createDataFrame(rows, "file_name string, date date, open double, high double, "
                                       "low double, close double, volume bigint")


def test_forward_mean_window_two(spark):
    start = dt.date(2021, 1, 4)
    rows = [("abc_us_d.csv", start + dt.timedelta(days=i), 1.0, 1.0, 1.0, float(i + 1), 10)
            for i in range(8)]
    out = prices.forward_price_means(bars(spark, rows), window=2).orderBy("date").collect()
    assert [r.rolling_close for r in out] == [5.5, 6.5, 7.5, None, None, None, None, None]
    assert {r.symbol for r in out} == {"ABC"}


def test_tickers_never_mix_and_copies_collapse(spark):
    day = dt.date(2021, 1, 4)
    rows = [("aa_us_d.csv", day + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 1) for i in range(3)]
    rows += [("bb_us_d.csv", day + dt.timedelta(days=i), 2.0, 2.0, 2.0, 2.0, 2) for i in range(3)]
    rows += [rows[0], ("notes.txt", day, 9.0, 9.0, 9.0, 9.0, 9)]
    out = prices.forward_price_means(bars(spark, rows), window=1).orderBy("symbol", "date").collect()
    assert len(out) == 6
    assert [(r.symbol, r.rolling_close) for r in out] == [
        ("AA", 1.0), ("AA", None), ("AA", None), ("BB", 2.0), ("BB", None), ("BB", None)]


@pytest.mark.parametrize("text, want", [
    ("see https://a.b (http://x) httpd HTTP://Y", "see http (http://x) http HTTP://Y"),
    ("http://a.b/c\nword", "http"),
    ("two  spaces http://x", "two  spaces http"),
    ("no links here", "no links here"),
    (None, None),
])
def test_mask_urls(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    once = df.select(mask_urls(F.col("t")).alias("m"))
    assert once.first().m == want
    assert once.select(mask_urls(F.col("m")).alias("m")).first().m == want


def test_mentions_follow_the_ticker_rule(spark):
    # Invented post texts for the matching rule.
    posts = spark.createDataFrame([
        ("p1", "KRKN's run and $blzr too", None),
        ("p2", "krkn alone, KRKN2 and XKRKN do not count", "a$dogy is fine"),
        ("p3", None, None),
        ("p4", "DD DD dd", "DD"),
    ], "id string, title string, post_text string")
    stocks = spark.createDataFrame([("KRKN", "k"), ("BLZR", "b"), ("DOGY", "d"), ("DD", "dd")],
                                   "symbol string, name string")
    got = sorted((r.id, r.symbol) for r in tagging.tag_posts(posts, stocks).collect())
    assert got == [("p1", "BLZR"), ("p1", "KRKN"), ("p2", "DOGY"), ("p4", "DD")]


def test_mention_keys_of_null_text_is_empty(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(mention_keys(F.col("t")).alias("k")).first().k == []


def test_epoch_to_utc_ignores_session_zone(spark):
    df = spark.createDataFrame([(1609459200,)], "s long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(epoch_to_utc(F.col("s")).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2021, 1, 1, 0, 0, 0)
