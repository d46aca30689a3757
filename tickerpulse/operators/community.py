"""Community size: post counts, shares of the day's posts and unique authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.time import utc_date
from tickerpulse.operators.posts import requested_tags, tag_weights


def total_posts_per_day(posts: DataFrame) -> DataFrame:
    """All stored posts per UTC day, tagged or not; NULL times form one NULL day."""
    return (posts.groupBy(utc_date("created_at").alias("created_date"))
            .agg(F.count(F.lit(1)).alias("total_num_posts")))


def daily_tag_counts(texts: DataFrame, xref: DataFrame, symbols: DataFrame,
                     name: str = "num_posts") -> DataFrame:
    """Rows of texts joined to the bridge per ``(symbol, created_date)``; repeats count."""
    return (texts.select("id", utc_date("created_at").alias("created_date"))
            .join(tag_weights(xref, symbols), "id")
            .groupBy("symbol", "created_date")
            .agg(F.sum("tags").alias(name)))


def post_shares(posts: DataFrame, xref: DataFrame, symbols: DataFrame) -> DataFrame:
    """``num_posts``, ``total_num_posts`` and their ratio ``post_share`` per ticker and day."""
    counts = daily_tag_counts(posts, xref, symbols)
    totals = total_posts_per_day(posts)
    return (counts.join(totals, counts["created_date"].eqNullSafe(totals["created_date"]), "left")
            .select("symbol", counts["created_date"], "num_posts", "total_num_posts",
                    F.try_divide(F.col("num_posts").cast("double"), F.col("total_num_posts"))
                    .alias("post_share")))


def distinct_daily_authors(posts: DataFrame, xref: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct ``(symbol, created_date, author)`` of tagged posts with an author.

    Repeated tags do not matter for distinct authors, so the bridge is only
    used as a semi-join key set and partial aggregation collapses repeats.
    """
    tags = requested_tags(xref, symbols).select("id", "symbol").distinct()
    return (posts.where(F.col("author").isNotNull())
            .select("id", "author", utc_date("created_at").alias("created_date"))
            .join(tags, "id")
            .select("symbol", "created_date", "author").distinct())


def exact_unique_authors(posts: DataFrame, xref: DataFrame, symbols: DataFrame) -> DataFrame:
    return (distinct_daily_authors(posts, xref, symbols)
            .groupBy("symbol", "created_date")
            .agg(F.count(F.lit(1)).alias("unique_authors")))


def approx_unique_authors(posts: DataFrame, xref: DataFrame, symbols: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per ticker and day (never below 1).

    No distinct step and no exchange of author strings: each task keeps one
    fixed-size sketch per group, so the cost stays flat however many authors
    a busy ticker has.
    """
    tags = requested_tags(xref, symbols).select("id", "symbol")
    return (posts.where(F.col("author").isNotNull())
            .select("id", "author", utc_date("created_at").alias("created_date"))
            .join(tags, "id")
            .groupBy("symbol", "created_date")
            .agg(F.greatest(F.lit(1), F.approx_count_distinct("author", rsd))
                 .cast("bigint").alias("unique_authors")))
