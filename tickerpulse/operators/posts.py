"""Posts (and comments) joined to the tickers they are tagged with.

The bridge tables have no key: a repeated ``(id, symbol)`` pair counts again
in every count and mean.  Aggregating analyses therefore first collapse the
bridge to ``(id, symbol, tags)`` with a map-side partial aggregate, join that
to the texts and weight by ``tags``; a hot pair that holds a large share of
the bridge never reaches one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.labels import encode_label
from tickerpulse.functions.time import in_half_open, utc_date
from tickerpulse.sources.schemas import LABEL_COLUMNS_POSTS


def requested_tags(xref: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bridge rows whose symbol is one of ``symbols.symbol`` (exact, case-sensitive)."""
    wanted = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return xref.where(F.col("id").isNotNull()).join(wanted, "symbol", "left_semi")


def tag_weights(xref: DataFrame, symbols: DataFrame) -> DataFrame:
    """``(id, symbol, tags)``: how often each requested pair occurs in the bridge."""
    return (requested_tags(xref, symbols)
            .groupBy("id", "symbol")
            .agg(F.count(F.lit(1)).alias("tags")))


def posts_for_symbols(posts: DataFrame, xref: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per matching bridge row: id, symbol, author, time, the four labels, day."""
    tags = requested_tags(xref, symbols).select("id", "symbol")
    return (
        posts.select("id", "author", "created_at", *LABEL_COLUMNS_POSTS)
        .join(tags, "id")
        .select("id", "symbol", "author", "created_at", *LABEL_COLUMNS_POSTS,
                utc_date("created_at").alias("created_date"))
    )


def complete_texts(df: DataFrame, label_columns) -> DataFrame:
    """Rows whose author and every listed label are present (the analyses' NULL filter)."""
    cond = F.col("author").isNotNull()
    for c in label_columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def weighted_tagged(texts: DataFrame, xref: DataFrame, symbols: DataFrame,
                    columns) -> DataFrame:
    """Texts joined to their bridge weights: ``id, symbol, tags, created_date, <columns>``."""
    return (
        texts.select("id", utc_date("created_at").alias("created_date"), *columns)
        .join(tag_weights(xref, symbols), "id")
    )


def daily_label_means(tagged: DataFrame, label_columns, keys=("symbol",)) -> DataFrame:
    """Per ``keys`` and day: ``n`` weighted rows and the mean encoded label per column."""
    w = F.col("tags")
    aggs = [F.sum(w).alias("n")]
    aggs += [(F.sum(encode_label(c) * w) / F.sum(F.when(encode_label(c).isNotNull(), w)))
             .alias(c) for c in label_columns]
    return tagged.groupBy(*keys, "created_date").agg(*aggs)


def complete_daily_scores(texts: DataFrame, xref: DataFrame, symbols: DataFrame,
                          label_columns, start=None, end=None, keys=("symbol",)) -> DataFrame:
    """Daily mean labels over complete texts (author and all labels present).

    ``texts`` is posts or comments; ``label_columns`` the labels that must all
    be present.  Dates outside ``[start, end)`` are dropped when given.
    """
    kept = complete_texts(texts, label_columns)
    tagged = weighted_tagged(kept, xref, symbols, label_columns)
    if start is not None:
        tagged = tagged.where(in_half_open(F.col("created_date"), start, end))
    return daily_label_means(tagged, label_columns, keys)


def sentiment_long(texts: DataFrame, xref: DataFrame, symbols: DataFrame,
                   label_columns=LABEL_COLUMNS_POSTS, with_counts: bool = False) -> DataFrame:
    """``(symbol, score_column, created_date, score)``: the daily means unpivoted.

    A text with any label missing leaves every column (complete cases).  The
    daily aggregate runs first; only its small result is unpivoted.
    """
    daily = complete_daily_scores(texts, xref, symbols, label_columns)
    ids = ["symbol", "created_date"] + (["n"] if with_counts else [])
    long = daily.unpivot(ids, list(label_columns), "score_column", "score")
    cols = ["symbol", "score_column", "created_date", "score"]
    if with_counts:
        long = long.withColumnRenamed("n", "comments")
        cols.append("comments")
    return long.select(*cols)
