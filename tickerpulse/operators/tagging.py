"""Ticker tags: which listed tickers a post or comment mentions.

A text mentions ticker S when it holds a run of ASCII letters equal to S
exactly (case-sensitive) with no letter or digit directly before or after
it; with a ``$`` directly before the run, any case names the ticker
(``$krkn``).  ``KRKN's`` counts, a bare ``krkn`` does not.

Each text's candidate runs are extracted and de-duplicated inside the row,
then matched to the ticker table with an equi-join that Spark broadcasts
when the ticker table is small, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import mention_keys


def mentions(texts: DataFrame, text_columns, stocks: DataFrame) -> DataFrame:
    """Distinct ``(id, symbol)`` for every listed ticker named in any of ``text_columns``."""
    keys = F.array_distinct(F.flatten(F.array(*[mention_keys(c) for c in text_columns])))
    candidates = (texts.where(F.col("id").isNotNull())
                  .select("id", F.explode(keys).alias("symbol")))
    listed = stocks.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    # Ids are keys of the text tables and keys are distinct within a row, so
    # the join yields each (id, symbol) once without a de-duplicating shuffle.
    return candidates.join(listed, "symbol").select("id", "symbol")


def tag_posts(posts: DataFrame, stocks: DataFrame) -> DataFrame:
    return mentions(posts, ["title", "post_text"], stocks)


def tag_comments(comments: DataFrame, stocks: DataFrame) -> DataFrame:
    return mentions(comments, ["body"], stocks)
