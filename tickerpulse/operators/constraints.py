"""Integrity report: the key, reference and length rules of the store's schema.

Parquet enforces none of them, so the report lists every violation with
the offending value and how many rows carry it.  Each rule is an aggregate
or an anti-join against de-duplicated keys; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.sources.schemas import MAX_ID_LENGTH, MAX_SYMBOL_LENGTH

REPORT_COLUMNS = ["rule", "table_name", "column_name", "offending_value", "row_count"]


def _tag(df: DataFrame, rule: str, table: str, column: str) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                     F.lit(column).alias("column_name"),
                     F.col("value").cast("string").alias("offending_value"),
                     F.col("row_count").cast("bigint").alias("row_count"))


def key_violations(df: DataFrame, table: str, column: str) -> list[DataFrame]:
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    duplicates = counts.where(F.col("value").isNotNull() & (F.col("row_count") > 1))
    nulls = counts.where(F.col("value").isNull())
    return [_tag(duplicates, "duplicate_key", table, column), _tag(nulls, "null_key", table, column)]


def reference_violations(child: DataFrame, table: str, column: str, parent: DataFrame,
                         parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    counts = (child.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("row_count")))
    return _tag(counts.join(keys, "value", "left_anti"), "missing_parent", table, column)


def length_violations(df: DataFrame, table: str, column: str, limit: int) -> DataFrame:
    counts = (df.select(F.col(column).alias("value")).where(F.length("value") > limit)
              .groupBy("value").agg(F.count(F.lit(1)).alias("row_count")))
    return _tag(counts, "too_long", table, column)


def constraint_report(posts: DataFrame, comments: DataFrame, stocks: DataFrame,
                      posts_xref: DataFrame, comments_xref: DataFrame) -> DataFrame:
    parts = []
    parts += key_violations(posts, "posts", "id")
    parts += key_violations(comments, "comments", "id")
    parts += key_violations(stocks, "stocks", "symbol")
    parts += [
        reference_violations(comments, "comments", "parent_id", posts, "id"),
        reference_violations(posts_xref, "posts_stocks_xref", "id", posts, "id"),
        reference_violations(posts_xref, "posts_stocks_xref", "symbol", stocks, "symbol"),
        reference_violations(comments_xref, "comments_stocks_xref", "id", comments, "id"),
        reference_violations(comments_xref, "comments_stocks_xref", "symbol", stocks, "symbol"),
    ]
    for df, table, column, limit in (
        (posts, "posts", "id", MAX_ID_LENGTH),
        (comments, "comments", "id", MAX_ID_LENGTH),
        (comments, "comments", "parent_id", MAX_ID_LENGTH),
        (posts_xref, "posts_stocks_xref", "id", MAX_ID_LENGTH),
        (comments_xref, "comments_stocks_xref", "id", MAX_ID_LENGTH),
        (stocks, "stocks", "symbol", MAX_SYMBOL_LENGTH),
        (posts_xref, "posts_stocks_xref", "symbol", MAX_SYMBOL_LENGTH),
        (comments_xref, "comments_stocks_xref", "symbol", MAX_SYMBOL_LENGTH),
    ):
        parts.append(length_violations(df, table, column, limit))
    return reduce(DataFrame.unionByName, parts)
