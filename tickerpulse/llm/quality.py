"""Quality by an interpolated modified Kneser-Ney model of trusted text.

The model is of order two over words (A-Z as a-z); an edge mark stands before
and after each text.  All trusted text is counted, and the counts are a table
that grows with it.  An n-gram's *gain* is what knowing it adds to the log
probability over what its parts say: a text's log probability is the sum of the
gains of its words and word pairs, plus that of an unknown word for each word.
So perplexities come from one join of the texts' n-grams with the gains.

N-grams that make up more than 1 / ``SHARE`` of the trusted text are fewer than
``SHARE`` for each order.  Tasks get those in a broadcast and add them up where
the text is.  A bitmap of fixed size tells them which others can't be in the
trusted text and so gain nothing; only the rest is shuffled, in ``TURNS`` turns
by the n-gram, so that the disk never holds more than one turn's share of it.

A text is kept if its perplexity is not above what nearly all trusted texts of
its language have.  Every fifth trusted text serves for these limits and is not
counted, since a model is too sure of what it has seen.

Defined cases: texts without words and null texts have no perplexity and are
not kept; rows without an id are left out, and rows of one id count as one
text; a language without trusted texts has the limit of all languages
together; without any trusted text nothing is kept; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm import rolling
from tickerpulse.session import shuffles_freed, work_dir

#: Share of a language's trusted documents that its limit lets pass.
QUANTILE = 0.99
SHARE = 1 << 19
#: Bits that tell which n-grams may have a gain.
SLOTS = 1 << 27
#: The n-grams are looked up in so many turns (a power of two from 2 on).
TURNS = 4
#: Word pairs that a task adds up before it passes them on.
HELD = 1 << 21
#: Stands for the edge of a text.
EDGE = rolling.mixed(np.array([1], np.uint64))[0]


def tokens(data: np.ndarray, offsets: np.ndarray, powers: rolling.Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word before, word, index of its text); each text ends with an edge."""
    hashes, bounds = rolling.words(data, offsets, powers)
    right = np.insert(hashes, bounds[1:], EDGE)
    return np.r_[EDGE, right[:-1]], right, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds) + 1)


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left ^ (right << np.uint64(21) | right >> np.uint64(43))


def pair_key_column(left: str, right: str) -> Column:
    """The same as :func:`pair_key`."""
    return F.col(left).bitwiseXOR(F.shiftleft(right, 21).bitwiseOR(F.shiftrightunsigned(right, 43)))


def summed(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once, with its total."""
    _, first, which = np.unique(pair_key(left, right), return_index=True, return_inverse=True)
    return left[first], right[first], np.bincount(which, n, len(first)).astype(np.int64)


def count_pairs(texts: DataFrame) -> DataFrame:
    """left, right and n: how often each word follows another in the first column.

    With them come what follows ``left``: the total, and how many words once, twice and more often.
    """
    def rows(parts: list) -> pa.RecordBatch:
        left, right, n = parts[0]
        return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)], ["left", "right", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, parts = rolling.Powers(), []
        for batch in batches:
            for _, data, offsets in rolling.pieces(batch.column(0)):
                left, right, owner = tokens(data, offsets, powers)
                parts.append(summed(left, right, np.ones(len(owner))))
                if sum(len(p[0]) for p in parts) > HELD:
                    parts = [summed(*map(np.concatenate, zip(*parts, strict=True)))]
                    if len(parts[0][0]) > HELD // 2:
                        yield rows(parts)
                        parts = []
        if parts:
            yield rows([summed(*map(np.concatenate, zip(*parts, strict=True)))])

    # one exchange by the word before serves the sums and the window
    pairs = texts.mapInArrow(count, "left long, right long, n long").repartition("left").groupBy("left", "right").agg(F.sum("n").alias("n"))
    after, n = Window.partitionBy("left"), F.col("n")
    return pairs.select("left", "right", "n", F.sum("n").over(after).alias("total"), F.count_if(n == 1).over(after).alias("once"),
                        F.count_if(n == 2).over(after).alias("twice"), F.count_if(n > 2).over(after).alias("more"))


def discounts(counts: DataFrame, n: str) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, by how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, x) for x in counts.agg(*(F.count_if(F.col(n) == i) for i in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.9]).tolist()


def taken_off(n: str, off: list[float]) -> Column:
    return F.when(F.col(n) == 1, off[0]).when(F.col(n) == 2, off[1]).otherwise(off[2])


def learn(texts: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """The texts' words and word pairs (gram, n), the same with their gains, and an unknown word's log probability.

    Gains are worked out where they are read, from the saved counts.
    """
    spark, folder = texts.sparkSession, work_dir(texts.sparkSession, "word-pairs")

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pairs = save(count_pairs(texts), "pairs")
    off = discounts(pairs, "n")
    rest = (F.col("once") * off[0] + F.col("twice") * off[1] + F.col("more") * off[2]) / F.col("total")
    pairs = pairs.select("left", "right", "n", "total", rest.alias("rest"))
    before = pairs.groupBy(F.col("left").alias("word")).agg(F.first("total").alias("n"), F.first("rest").alias("rest"))
    words = save(before.join(pairs.groupBy(F.col("right").alias("word")).agg(F.count("*").alias("kinds")), "word"), "words")
    off_kinds = taken_off("kinds", discounts(words, "kinds"))
    size, kinds, total, spare = words.agg(F.count("*"), F.sum("kinds"), F.sum("n"), F.sum(off_kinds)).first()
    unknown = spare / kinds / (size + 1) if size else 1.0
    words = words.select("word", "n", "rest", ((F.col("kinds") - off_kinds) / F.lit(kinds or 1) + unknown).alias("p"))

    # frequent words are fewer than SHARE; their pairs, most of all, stay where they are
    often = F.col("n") > (total or 0) / SHARE
    chance = words.select(F.col("word").alias("right"), "p", often.alias("often"))
    found = pairs.join(F.broadcast(chance.where("often").drop("often")), "right", "left")
    both = found.where("p IS NOT NULL").unionByName(found.where("p IS NULL").drop("p").join(chance.where("NOT often").drop("often"), "right"))
    lower = F.col("rest") * F.col("p")
    gains = words.select(F.col("word").alias("gram"), "n", F.log(lower / unknown).alias("gain")).union(
        both.select(pair_key_column("left", "right"), "n", F.log((F.col("n") - taken_off("n", off)) / F.col("total") / lower + 1)))
    grams = words.select(F.col("word").alias("gram"), "n").union(pairs.select(pair_key_column("left", "right"), "n"))
    return grams, gains, float(np.log(unknown))


def slots_of(grams: DataFrame) -> np.ndarray:
    """A bitmap of the n-grams' last bits, as bytes."""
    slot = F.col("gram").bitwiseAND(F.lit(SLOTS - 1)) + 1
    rows = (grams.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toPandas())
    out = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for part, bits in zip(rows.part, rows.bits, strict=True):
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def listed(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the keys' last bits are in what :func:`slots_of` returned."""
    slot = keys & (8 * len(slots) - 1)
    return (slots[slot >> 3] >> (slot & 7) & 1).astype(bool)


def texts_of(df: DataFrame, ids: DataFrame, key: str, text: str) -> DataFrame:
    """The texts whose key is in ``ids``; nearly all are picked where they are.

    Of two bitmaps of fixed size one has the hashes of these keys, the other
    those of all other keys in ``df``.  Only texts whose hash is in both are
    shuffled to look their keys up.
    """
    gram = F.xxhash64(key).alias("gram")
    maps = df.sparkSession.sparkContext.broadcast([slots_of(keys.select(gram)) for keys in (ids, df.select(key).join(ids, key, "left_anti"))])

    def pick(batches: Iterator[pa.RecordBatch], both: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, others = (listed(slots, batch.column(0).to_numpy()) for slots in maps.value)
            yield batch.filter(pa.array(wanted & (others == both)))

    rows = df.where(F.col(key).isNotNull()).select(gram, key, text)
    sure, unsure = (rows.mapInArrow(partial(pick, both=both), rows.schema) for both in (False, True))
    return sure.select(text).union(unsure.join(ids, key, "left_semi").select(text))


def perplexities(df: DataFrame, grams: DataFrame, gains: DataFrame, unknown: float, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key``, lang and the perplexity of each text under what :func:`learn` returned."""
    total = (grams.agg(F.sum("n")).first()[0] or 0) / 2
    often, rarely = F.col("n") > total / SHARE, F.col("n") <= total / SHARE
    top = gains.where(often).orderBy("gram").select("gram", "gain").toPandas()
    known = df.sparkSession.sparkContext.broadcast(
        (np.r_[top.gram.to_numpy(np.int64), np.iinfo(np.int64).max], np.r_[top.gain.to_numpy(float), 0.0], slots_of(grams.where(rarely))))
    shift = 65 - TURNS.bit_length()

    def look_up(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        powers, (often, values, slots) = rolling.Powers(), known.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in rolling.pieces(batch.column(1)):
                left, right, owner = tokens(data, offsets, powers)
                of, n = ids[first: first + len(offsets) - 1], np.bincount(owner, minlength=len(offsets) - 1)
                keys, owner = np.r_[right, pair_key(left, right)], np.r_[owner, owner]
                now = keys >> np.uint64(shift) == turn
                keys, owner = keys[now].view(np.int64), owner[now]
                at = np.searchsorted(often, keys)
                here = often[at] == keys
                sums = np.bincount(owner[here], values[at[here]], len(of))
                # a text's own row has a key that no n-gram has, so these rows spread evenly too
                own = rolling.mixed(of.astype(np.uint64) ^ EDGE).view(np.int64)
                ship = ~here & listed(slots, keys)
                rare, owner = keys[ship], owner[ship]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[of, of[owner]]), pa.array(np.r_[own, rare]), pa.array(np.r_[n, np.zeros(len(rare), np.int64)]),
                     pa.array(np.r_[sums, np.zeros(len(rare))]),
                     pa.concat_arrays([batch.column(2).slice(first, len(of)).cast(pa.string()), pa.nulls(len(rare), pa.string())])],
                    ["id", "gram", "words", "known", "lang"])

    texts = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    path = f"{work_dir(df.sparkSession, 'gains')}/sums"
    for turn in range(TURNS):
        rows = texts.mapInArrow(partial(look_up, turn=turn), "id long, gram long, words long, known double, lang string")
        now = F.shiftrightunsigned("gram", shift) == turn
        (rows.join(gains.where(rarely & now).select("gram", "gain"), "gram", "left").groupBy("id")
         .agg(F.sum("words").alias("words"), F.sum(F.col("known") + F.coalesce("gain", F.lit(0.0))).alias("gain"), F.max("lang").alias("lang"))
         .write.mode("append").parquet(path))
    sums = df.sparkSession.read.parquet(path).groupBy("id").agg(F.max("words").alias("words"), F.sum("gain").alias("gain"), F.max("lang").alias("lang"))
    return sums.select(F.col("id").alias(key), "lang", F.when(F.col("words") > 1, F.exp(-F.col("gain") / F.col("words") - unknown)).alias("perplexity"))


def judge(df: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key``, lang, perplexity, the language's limit and whether to keep the text.

    ``trusted`` has the keys of the trusted rows of ``df``.
    """
    spark = df.sparkSession
    trusted = trusted.select(key).distinct()
    for_limits = F.crc32(F.col(key).cast("string")) % 5 == 0
    with shuffles_freed(spark):
        model = learn(texts_of(df, trusted.where(~for_limits), key, text))
        perplexities(df, *model, key, text, lang).write.parquet(path := f"{work_dir(spark, 'perplexity')}/scores")
    scores = spark.read.parquet(path)
    sure = scores.join(trusted.where(for_limits), key, "left_semi")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    by_lang = sure.groupBy("lang").agg(limit.alias("own_limit")).withColumnRenamed("lang", "of")
    return (scores.join(by_lang, F.col("lang").eqNullSafe(F.col("of")), "left").crossJoin(sure.agg(limit.alias("any_limit")))
            .withColumn("limit", F.coalesce("own_limit", "any_limit"))
            .select(key, "lang", "perplexity", "limit", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)).alias("keep")))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return judge(spark.read.parquet(f"{base_dir}/documents.parquet"), labels.where("quality = 1"))
