"""Merging scorer results into the stored posts and comments.

A scorer result names a text (``id``, ``text_column``), a ``model`` and the
three class proportions, or an error.  Per text and model the latest result
counts (a failure wins a tie).  Both labels of a text column change together
and only when both models' counting results succeeded; otherwise the stored
labels stay as they are.  Results are aggregated to one row per text before
the single join with the stored table, so a retried text costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.labels import scores_label

MODELS = ("vader", "roberta")
POST_TEXT_COLUMNS = ("title", "post_text")
COMMENT_TEXT_COLUMNS = ("body",)


def latest_results(score_results: DataFrame) -> DataFrame:
    """The counting result per ``(id, text_column, model)``: latest, failures winning ties."""
    failed = F.when(F.col("scores").isNull(), F.lit(1)).otherwise(F.lit(0))
    return (score_results
            .groupBy("id", "text_column", "model")
            .agg(F.max(F.struct(F.col("scored_at"), failed.alias("failed"), F.col("scores"),
                                F.col("error"))).alias("_l"))
            .select("id", "text_column", "model", "_l.scored_at", "_l.scores", "_l.error"))


def failed_results(score_results: DataFrame, text_columns=None) -> DataFrame:
    """Counting results that failed: id, text column, model and error."""
    latest = latest_results(score_results)
    if text_columns is not None:
        latest = latest.where(F.col("text_column").isin(list(text_columns)))
    return latest.where(F.col("scores").isNull()).select("id", "text_column", "model", "error")


def failure_summary(score_results: DataFrame) -> DataFrame:
    """Texts whose latest attempt failed, counted per text column, model and error."""
    return (failed_results(score_results)
            .groupBy("text_column", "model", "error")
            .agg(F.count(F.lit(1)).alias("failures")))


def label_updates(score_results: DataFrame, text_columns) -> DataFrame:
    """Per id, for each text column: whether both models succeeded and their labels.

    Columns ``<text>_ok``, ``vader_score_<text>``, ``roberta_score_<text>``.
    """
    latest = latest_results(score_results.where(F.col("text_column").isin(list(text_columns))
                                                & F.col("model").isin(list(MODELS))))
    latest = latest.withColumn("label", scores_label("scores"))
    aggs = []
    for text in text_columns:
        here = F.col("text_column") == text
        for model in MODELS:
            hit = here & (F.col("model") == model)
            aggs.append(F.max(F.when(hit & F.col("scores").isNotNull(), F.lit(1))).alias(f"_{model}_{text}"))
            aggs.append(F.max(F.when(hit, F.col("label"))).alias(f"{model}_score_{text}"))
    updates = latest.groupBy("id").agg(*aggs)
    for text in text_columns:
        ok = F.coalesce(F.col(f"_vader_{text}") + F.col(f"_roberta_{text}") == 2, F.lit(False))
        updates = updates.withColumn(f"{text}_ok", ok)
    return updates.drop(*[f"_{m}_{t}" for m in MODELS for t in text_columns])


def apply_label_updates(stored: DataFrame, updates: DataFrame, text_columns) -> DataFrame:
    """Stored rows with the labels of each text column replaced where its update is ok."""
    renamed = updates.select("id", *[F.col(c).alias(f"_new_{c}") for c in updates.columns if c != "id"])
    joined = stored.join(renamed, "id", "left")
    out = []
    for c in stored.columns:
        col = F.col(c)
        for text in text_columns:
            if c in (f"vader_score_{text}", f"roberta_score_{text}"):
                col = F.when(F.coalesce(F.col(f"_new_{text}_ok"), F.lit(False)), F.col(f"_new_{c}")).otherwise(col)
        out.append(col.alias(c))
    return joined.select(*out)


def upsert_post_scores(posts: DataFrame, score_results: DataFrame) -> DataFrame:
    """Every post with title and body labels merged from scorer results."""
    return apply_label_updates(posts, label_updates(score_results, POST_TEXT_COLUMNS), POST_TEXT_COLUMNS)


def upsert_comment_scores(comments: DataFrame, score_results: DataFrame) -> DataFrame:
    """Every comment with body labels merged from scorer results."""
    return apply_label_updates(comments, label_updates(score_results, COMMENT_TEXT_COLUMNS),
                               COMMENT_TEXT_COLUMNS)
