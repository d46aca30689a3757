"""Sentiment labels: encoding for averages and choosing a label from class scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three stored labels and the numbers they average as.
LABEL_VALUES = {"negative": -1.0, "neutral": 0.0, "positive": 1.0}


def encode_label(label: Column | str) -> Column:
    """negative / neutral / positive to -1.0 / 0.0 / 1.0; anything else is NULL."""
    c = F.col(label) if isinstance(label, str) else label
    expr = None
    for text, value in LABEL_VALUES.items():
        expr = (F.when(c == text, F.lit(value)) if expr is None
                else expr.when(c == text, F.lit(value)))
    return expr


def strict_argmax_label(negative: Column, neutral: Column, positive: Column) -> Column:
    """The class strictly above both others; any tie is neutral; NULL scores give NULL."""
    return (
        F.when(negative.isNull() | neutral.isNull() | positive.isNull(), F.lit(None).cast("string"))
        .when((negative > neutral) & (negative > positive), F.lit("negative"))
        .when((positive > negative) & (positive > neutral), F.lit("positive"))
        .otherwise(F.lit("neutral"))
    )


def scores_label(scores: Column | str) -> Column:
    """Label of a ``struct<negative, neutral, positive>`` of class scores."""
    s = F.col(scores) if isinstance(scores, str) else scores
    return strict_argmax_label(s["negative"], s["neutral"], s["positive"])


def softmax3(a: Column, b: Column, c: Column) -> Column:
    """Three logits to a ``struct<negative, neutral, positive>`` of probabilities."""
    m = F.greatest(a, b, c)
    ea, eb, ec = F.exp(a - m), F.exp(b - m), F.exp(c - m)
    total = ea + eb + ec
    return F.struct((ea / total).alias("negative"), (eb / total).alias("neutral"),
                    (ec / total).alias("positive"))
