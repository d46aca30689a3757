"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
personal data is masked, sources are mixed to their weights, and the texts
become token ids, with the text decoded from them.  Each stage is written as
Parquet and read again, so a lost executor or a stopped run costs one stage at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import bpe, mixing, near_duplicates, pii, toxicity
from tickerpulse.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOXIC_FROM = 0.3
SOURCE_WEIGHTS = [5, 2, 1]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the threshold."""
    return toxicity.score_texts(docs, toxicity.learn_from(spark, sf_dir)).where(F.col("score") < TOXIC_FROM).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80% of its five-word shingles."""
    groups = near_duplicates.group_near_duplicates(docs, words=5, threshold=0.8)
    return docs.join(groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each span of personal data replaced by its kind in angle brackets."""
    masked = pii.mask_texts(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as often as the mix takes them; a part of one counts as one if it is half or more."""
    taken = mixing.mix_sources(docs, SOURCE_WEIGHTS)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(1)
    return (docs.join(taken.select("doc_id", times.alias("times")).where("times > 0"), "doc_id")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), rank_file)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one wrote."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
