"""Loading files as users have them: JSON feeds and one price CSV per ticker.

Each line is parsed against the declared schema.  Lines that don't fit come
back from ``rejected_*`` with their file and the reason; the readers leave
them out.  Blank lines are neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.operators.prices import PRICE_FILE_SUFFIX, clean_bars
from tickerpulse.sources import schemas

BAD = "_unreadable"
PARSING = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD}


def _lines(spark: SparkSession, folder: str, files: str) -> DataFrame:
    lines = spark.read.option("pathGlobFilter", files).text(folder)
    return lines.select("value", F.col("_metadata.file_name").alias("file_name")).where(F.trim("value") != "")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields) + f", {BAD} string"


def _json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return _lines(spark, folder, "*").withColumn("record", F.from_json("value", _ddl(schema), PARSING))


def _price_lines(spark: SparkSession, folder: str) -> DataFrame:
    header = ",".join(schemas.PRICE_CSV.fieldNames())
    return (_lines(spark, folder, f"*{PRICE_FILE_SUFFIX}").where(F.trim("value") != header)
            .withColumn("record", F.from_csv("value", _ddl(schemas.PRICE_CSV), PARSING)))


def _is_bad() -> Column:
    return F.col("record").isNull() | F.col(f"record.{BAD}").isNotNull()


def _rejected(lines: DataFrame, reason: str) -> DataFrame:
    return lines.where(_is_bad()).select("file_name", F.col("value").alias("line"), F.lit(reason).alias("reason"))


def read_json_feed(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """One row per JSON object in the folder's files, for example with ``schemas.RAW_POSTS``."""
    lines = _json_lines(spark, folder, schema).where(~_is_bad())
    return lines.select(*[F.col(f"record.{name}") for name in schema.fieldNames()])


def rejected_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return _rejected(_json_lines(spark, folder, schema), "not a JSON object with the declared fields")


def read_json_feeds(spark: SparkSession, posts_folder: str, comments_folder: str) -> DataFrame:
    """Archived posts and comments in one table; ``feed`` tells which a row is."""
    posts = read_json_feed(spark, posts_folder, schemas.RAW_POSTS).select(
        F.lit("posts").alias("feed"), "*").withColumnRenamed("selftext", "text")
    comments = read_json_feed(spark, comments_folder, schemas.RAW_COMMENTS).select(
        F.lit("comments").alias("feed"), "*").withColumnRenamed("body", "text")
    return posts.unionByName(comments, allowMissingColumns=True).select(
        "feed", "id", "author", "title", "text", "link_id", "parent_id", "num_comments", "subreddit",
        "created_utc", "retrieved_utc")


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per ticker and day from files named ``<ticker>_us_d.csv``; other files are ignored."""
    names = schemas.PRICE_CSV.fieldNames()
    bars = _price_lines(spark, folder).where(~_is_bad()).select(
        "file_name", *[F.col(f"record.{name}").alias(name.lower()) for name in names])
    return clean_bars(bars)


def rejected_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _rejected(_price_lines(spark, folder), f"not {','.join(schemas.PRICE_CSV.fieldNames())}")
