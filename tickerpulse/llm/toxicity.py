"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers for insults, threats, targets, negation and reported speech
read a clause word by word; their composition is one automaton whose weight
for an insult depends on what stood before it.  "You are an idiot" weighs more
than "he said you are no idiot".  A document's score is a logistic function of
the summed weights of its clauses.

Insults are word stems with weights, learned from labelled documents: beginnings
of words (and whole words) that toxic documents have far more often than
others, and too often for chance.  So insults of a rare language count too,
however few of all documents have them, while words that only stand inside
copies of one passage don't.  At most ``TRAINING_ROWS`` labelled documents are
used, chosen by a hash of their ids.  Threat, target, negation and speech words are fixed lists.

Defined cases: a null or empty text has the lowest score; without labels of
both kinds no stem is learned and all scores are equal; other columns are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.stats import binomial_upper_p
from tickerpulse.worker import thrifty

TRAINING_ROWS = 12_000
#: A stem must occur in so many toxic training documents, and be so many times as frequent in them as in others.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 12
#: ... and so many toxic ones among its documents must be less likely than this by chance.
MOST_CHANCE = 1e-4
#: Where these many characters before and after a word are the same, its documents may be copies and count once.
AROUND = 16
STEM_LENGTHS = (3, 4, 5, 6, 7)
HELD_OUT = 2

WORDS = {
    "threat": "kill hurt destroy burn beat shoot stab strangle töten umbringen schlagen tuer frapper matar golpear".split(),
    "target": "you your youre u he she they them him her people du dich dir ihr euch sie tu toi vous te ti tú usted ustedes".split(),
    "negation": "not no never isnt arent dont nicht kein keine nie pas jamais ne nunca tampoco".split(),
    "speech": "said says wrote writes claimed called quoted sagte schrieb dit écrit dijo escribió".split(),
}

#: Of each transducer: {(state, word class): (next state, factor)}; other pairs keep the state at factor 1.
TARGETS = {("", "target"): ("aimed", 1.0), ("aimed", "insult"): ("aimed", 1.3), ("aimed", "threat"): ("aimed", 1.3),
           ("", "threat"): ("threatened", 1.0), ("threatened", "target"): ("aimed", 1.0)}
NEGATIONS = {("", "negation"): ("negated", 1.0), ("negated", "insult"): ("", 0.4), ("negated", "threat"): ("", 0.2)}
REPORTS = {("", "speech"): ("reported", 1.0), ("reported", "insult"): ("reported", 0.6), ("reported", "threat"): ("reported", 0.5)}
THREAT_WEIGHT = 2.0


def compose(*transducers: dict) -> dict:
    """One transducer over tuples of states that multiplies the factors."""
    classes = {"insult", *WORDS}
    start = ("",) * len(transducers)
    out, todo = {}, [start]
    while todo:
        state = todo.pop()
        for kind in classes:
            if (state, kind) not in out:
                steps = [t.get((s, kind), (s, 1.0)) for t, s in zip(transducers, state, strict=True)]
                out[state, kind] = tuple(s for s, _ in steps), math.prod(f for _, f in steps)
                todo.append(out[state, kind][0])
    return out


GRAMMAR = compose(TARGETS, NEGATIONS, REPORTS)
CLASS_OF = {w: kind for kind, words in WORDS.items() for w in words}
WORD = re.compile(r"[^\W\d_]+")
#: In a clause, contracted negations such as "isn't" are one word.
CLAUSE_WORD = re.compile(r"[^\W\d_]+?n['’]t(?![^\W\d_])|[^\W\d_]+")
CLAUSE = re.compile(r"[^.!?;:\n]+")


@dataclass(frozen=True)
class Model:
    """Stem weights (a stem ending in a space is a whole word) and the logistic function's two numbers."""

    stems: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0

    def finder(self):
        """Finds whether a text has any word with a weight."""
        words = sorted(w for w, kind in CLASS_OF.items() if kind == "threat")
        parts = [re.escape(s.strip()) + (r"(?![^\W\d_])" if s.endswith(" ") else "") for s in [*sorted(self.stems), *(f"{w} " for w in words)]]
        return re.compile(rf"(?<![^\W\d_])(?:{'|'.join(parts)})").finditer

    def weight(self, word: str) -> float:
        found = [self.stems.get(f"{word} ", 0.0), *(self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if len(word) >= n)]
        return max(found)

    def clause(self, clause: str) -> float:
        """Summed weight of the insults and threats; a threat counts once it has a target, before or after it."""
        state, total, waiting = ("", "", ""), 0.0, 0.0
        for word in CLAUSE_WORD.findall(clause):
            weight = self.weight(word)
            kind = "insult" if weight else CLASS_OF.get(word, "negation" if word[-2:-1] in ("'", "’") else None)
            if kind:
                state, factor = GRAMMAR[state, kind]
                if kind == "threat" and state[0] == "threatened":
                    waiting += factor * THREAT_WEIGHT
                else:
                    total += factor * (weight or (THREAT_WEIGHT if kind == "threat" else 0.0))
                if state[0] == "aimed":
                    total, waiting = total + waiting, 0.0
        return total

    def raw(self, text: str, find) -> float:
        """Summed weight of the clauses that have an insult or a threat."""
        text, total, end = text.lower(), 0.0, -1
        for hit in find(text):
            if hit.start() >= end:
                begin = max(text.rfind(c, 0, hit.start()) for c in ".!?;:\n") + 1
                clause = CLAUSE.match(text, begin)
                end = clause.end()
                total += self.clause(clause.group())
        return total

    def probability(self, raw):
        return 1 / (1 + np.exp(-(self.slope * np.log1p(raw) + self.offset)))


def raw_scores(model: Model, text: Column) -> Column:
    @F.pandas_udf("double")
    @thrifty
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = model.finder()
        for batch in texts:
            yield batch.fillna("").map(lambda t: model.raw(t, find)).astype("float64")
    return score(text)


def held_out(key: Column) -> Column:
    """Whether a row is kept from training: the checksum of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == HELD_OUT, F.lit(False))


def with_settings(found: DataFrame, toxic: DataFrame) -> DataFrame:
    """``found`` (a small table of stems) with the number of different surroundings of each stem in toxic texts."""
    known = found.collect()
    stems = {r.stem for r in known}

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = set()
            for text in batch.text.fillna("").str.lower():
                for hit in WORD.finditer(text):
                    word, (begin, end) = hit.group(), hit.span()
                    for stem in stems.intersection((f"{word} ", *(word[:n] for n in STEM_LENGTHS))):
                        out.add((stem, text[max(0, begin - AROUND): begin], text[end: end + AROUND]))
            yield pd.DataFrame(sorted(out), columns=["stem", "before", "after"])

    seen = toxic.select("text").mapInPandas(thrifty(places), "stem string, before string, after string")
    sides = seen.groupBy("stem").agg(F.greatest(F.count_distinct("before"), F.count_distinct("after")).alias("settings"))
    return toxic.sparkSession.createDataFrame(known, found.schema).join(sides, "stem")


def start_of(n: int) -> Callable[[Column], Column]:
    return lambda word: F.substring(word, 1, n)


def learn(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id") -> Model:
    """Stems and calibration from rows of ``text`` and ``label`` (0 or 1)."""
    labelled = labelled.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    sizes = {int(r.label): r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = min(1.0, TRAINING_ROWS / max(1, sum(sizes.values())))
    rows = labelled.where(F.pmod(F.xxhash64("key", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    toxic, clean = (sizes.get(x, 0) * share for x in (1, 0))
    if not toxic or not clean:
        return Model({})
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    # a function of two parameters would be given the word's place as the second
    starts = [F.transform(words, start_of(n)) for n in STEM_LENGTHS]
    every = F.array_distinct(F.flatten(F.array(*starts, F.transform(words, lambda w: F.concat(w, F.lit(" "))))))
    counts = (rows.select("label", F.explode(every).alias("stem")).groupBy("stem")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)

    def beyond_chance(hits: Column) -> Column:
        return binomial_upper_p(hits, hits + F.col("clean"), F.lit(toxic / (toxic + clean))) < MOST_CHANCE

    found = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO) & (F.length("stem") >= min(STEM_LENGTHS)))
    found = with_settings(found.where(beyond_chance(F.col("toxic"))), rows.where("label = 1"))
    found = found.where(beyond_chance(F.least("toxic", "settings")))
    stems: dict[str, float] = {}
    for r in sorted(found.withColumn("weight", F.log(ratio)).collect(), key=lambda r: (len(r.stem), r.stem)):
        if not any(r.stem[:n] in stems for n in STEM_LENGTHS if n < len(r.stem)):
            stems[r.stem] = r.weight
    model = Model(stems)
    pairs = rows.select(raw_scores(model, F.col("text")).alias("raw"), "label").toPandas()
    return Model(stems, *calibrated(np.log1p(pairs.raw.to_numpy(float)), pairs.label.to_numpy(float)))


def calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly damped logistic regression with one input."""
    design, beta = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.05 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, design.T @ (y - p) - 0.05 * beta)
    return float(max(beta[0], 0)), float(beta[1])


def score_texts(df: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """``df`` with a toxicity score from 0 to 1."""
    raw = F.log1p(raw_scores(model, F.col(text)))
    return df.withColumn(out, 1 / (1 + F.exp(-(raw * model.slope + model.offset))))


def learn_from(spark: SparkSession, base_dir: str) -> Model:
    """The model of the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return learn(docs.join(labels.where(~held_out(F.col("doc_id"))), "doc_id"))


def score_documents(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: a score, and 1 if it reaches the threshold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, learn_from(spark, base_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
