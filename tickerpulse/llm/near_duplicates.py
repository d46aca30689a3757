"""N-gram Jaccard join: documents whose sets of word n-grams overlap enough, and their groups.

Each set is ordered with its rarest n-grams first, so two sets that are
similar enough share one of their first few.  Documents meet on those prefix
n-grams; length and positional filters drop pairs whose overlap can't suffice
any more, a suffix filter compares small histograms of whole sets, and what
is left is verified once on the whole sets.

Copies and near copies would still meet in all pairs.  So equal sets are taken
together first, and an n-gram's documents are compared in steps: with one
document that has few n-grams of its own, then, as far as they aren't
connected yet, with a few more, and at last those that are still unconnected
with all others.  Every pair is either compared or in one group already, so the
groups are exactly the connected components of all links.

Defined cases: fewer words than the n-gram's length make one n-gram, a null or
empty text none, and it is linked with nothing; the id must be unique; an
empty table gives an empty result; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm import rolling
from tickerpulse.session import work_dir
from tickerpulse.worker import thrifty

#: Hashed n-grams are counted in so many buckets to tell common ones from rare ones.
BUCKETS = 1 << 22
#: Texts that a task has in hand at once.
TEXTS = 1_000
#: Bytes of text that are fingerprinted at once; this takes about fifty times the room.
PIECE = 1 << 18
#: Classes of a set's histogram.
CLASSES = 64
#: An n-gram's documents are compared with the first, then with the next ones up to this place, then all.
HUBS = (1, 6)


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 22)).astype(np.int64)


def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task makes of them stays small."""
    return (batch.slice(i, TEXTS) for batch in batches for i in range(0, batch.num_rows, TEXTS))


def sets_of(texts: pa.Array, words: int, powers: rolling.Powers) -> Iterator[np.ndarray]:
    for _, data, offsets in rolling.pieces(texts, PIECE):
        yield from rolling.shingles(*rolling.words(data, offsets, powers), words)


def common_buckets(df: DataFrame, words: int) -> np.ndarray:
    """How often each bucket occurs, as far as a task finds it more often than by chance."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, counts = rolling.Powers(), np.zeros(BUCKETS, np.uint32)
        for batch in few(batches):
            np.add.at(counts, bucket(np.concatenate(list(sets_of(batch.column(0), words, powers)))), 1)
        mean = counts.mean()
        often = np.flatnonzero(counts > mean + 3 * np.sqrt(mean) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(counts[often].astype(np.int64))], ["bucket", "n"])

    rows = df.mapInArrow(thrifty(count), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.float32)
    out[rows.bucket.to_numpy(np.int64)] = rows.n
    return out


def describe(df: DataFrame, words: int, threshold: float) -> DataFrame:
    """id, n (size of the set), a and b (its digest), histogram, and prefix (its first n-grams, rarest first)."""
    common = df.sparkSession.sparkContext.broadcast(common_buckets(df.select("text"), words))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = rolling.Powers()
        for batch in few(batches):
            rows = []
            for s in sets_of(batch.column(1), words, powers):
                keep = len(s) - int(np.ceil(threshold * len(s) - 1e-9)) + 1 if len(s) else 0
                order = np.lexsort((s, common.value[bucket(s)]))[:keep]
                digest = (int(x) for x in (s.sum(), rolling.mixed(s * rolling.BASE).sum()))
                shape = np.minimum(np.bincount((s & np.uint64(CLASSES - 1)).astype(int), minlength=CLASSES), 255)
                rows.append((len(s), *(x - (x >> 63 << 64) for x in digest), shape.astype(np.uint8).tobytes(), s[order].view(np.int64)))
            n, a, b, shapes, prefix = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (n, a, b)), pa.array(shapes, pa.binary()), pa.array(prefix, pa.list_(pa.int64()))],
                ["id", "n", "a", "b", "histogram", "prefix"])

    return df.select("id", "text").mapInArrow(thrifty(first), "id long, n long, a long, b long, histogram binary, prefix array<long>")


class Listed:
    """A filter for ids in a bitmap of fixed size.

    It lets all listed ids through and others with the same remainder, so it
    spares a shuffle most of the rows that a join after it would drop.
    """

    SLOTS = 1 << 22

    def __init__(self, ids: DataFrame):
        slots = ids.select(F.pmod("id", F.lit(self.SLOTS)).alias("slot")).distinct().toPandas().slot.to_numpy(np.int64)
        bits = np.zeros(self.SLOTS, np.uint8)
        bits[slots] = 1
        self.bits = ids.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def only(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        slot = batch.column(0).to_numpy() % self.SLOTS
        return batch.filter(pa.array((self.bits.value[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)))


def those_listed(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` that :class:`Listed` lets through, for joins: its bitmap is a small table, so this takes no Python worker."""
    slot, place = F.pmod("id", F.lit(Listed.SLOTS)), "cast(slot & 63 as int)"
    bitmap = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("part")).agg(F.expr(f"bit_or(shiftleft(1L, {place}))").alias("bits"))
    rows = df.withColumn("slot", slot).withColumn("part", F.shiftright("slot", 6)).join(F.broadcast(bitmap), "part")
    return rows.where(F.expr(f"getbit(bits, {place}) = 1")).select(*df.columns)


def whole_sets(df: DataFrame, words: int, listed: Listed) -> DataFrame:
    """id and grams (the whole set) of the listed texts."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = rolling.Powers()
        for batch in map(listed.only, few(batches)):
            sets = [s.tobytes() for s in sets_of(batch.column(1), words, powers)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "grams"])

    return df.select("id", "text").mapInArrow(thrifty(whole), "id long, grams binary")


def may_overlap(n: str, m: str, i: str, j: str, threshold: float) -> Column:
    """Length and positional filter for sets of n and m n-grams that share their i-th and j-th (from 0).

    It takes these for the first that both share, as those before can't add to
    the overlap.  Two sets may fail at later ones; if they are alike, they pass at the first.
    """
    n, m, i, j = (F.col(c) for c in (n, m, i, j))
    most = F.least(n - i, m - j)
    return (F.least(n, m) >= F.greatest(n, m) * threshold - 1e-6) & (most * (1 + threshold) >= (n + m) * threshold - 1e-6)


def alike(a: np.ndarray, b: np.ndarray) -> float:
    """The most that two sets with these histograms can be alike."""
    a, b = a.astype(int), b.astype(int)
    if max(a.max(), b.max()) == 255:
        return 1.0
    apart, total = np.abs(a - b).sum(), a.sum() + b.sum()
    return (total - apart) / (total + apart)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(a) + len(b) - shared)


def compared(pairs: DataFrame, values: DataFrame, measure: Callable, kind: type, threshold: float) -> DataFrame:
    """The pairs (x, y) for whose ``values`` (id, value) the measure reaches the threshold."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [measure(*(np.frombuffer(v.as_buffer(), kind) for v in pair)) >= threshold - 1e-12
                    for pair in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["x", "y"]).filter(pa.array(good, pa.bool_()))

    x, y = (values.toDF(c, f"{c}_value") for c in ("x", "y"))
    return pairs.join(x, "x").join(y, "y").select("x", "y", "x_value", "y_value").mapInArrow(thrifty(keep), "x long, y long")


def meeting(x: DataFrame, y: DataFrame, condition: Column, threshold: float) -> DataFrame:
    """Pairs (x, y) of ids that share a prefix n-gram and pass the length and positional filters."""
    x = x.select("gram", *(F.col(c).alias(f"x_{c}") for c in x.columns if c != "gram"))
    return (x.join(y, "gram").where(condition & may_overlap("x_n", "n", "x_place", "place", threshold))
            .select(F.col("x_id").alias("x"), F.col("id").alias("y")).distinct())


def connected(groups: DataFrame, links: DataFrame, save) -> DataFrame:
    """``groups`` (id, group) after ``links`` (x, y) between ids have joined some of them.

    Groups take the smallest group that a link leads to, and then what that
    one has taken, until no link leads from one group to another.
    """
    of = {c: groups.select(F.col("id").alias(c), F.col("group").alias(f"{c}_group")) for c in ("x", "y")}
    edges = links.join(of["x"], "x").join(of["y"], "y").where("x_group != y_group").select(F.col("x_group").alias("x"), F.col("y_group").alias("y"))
    edges = save(edges.union(edges.select("y", "x")).distinct())
    labels = save(edges.select(F.col("x").alias("id")).distinct().withColumn("label", F.col("id")))
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "y"), "y").groupBy("x").agg(F.min("label").alias("least"))
                .withColumnRenamed("x", "id"))
        step = labels.join(near, "id").select("id", F.least("label", "least").alias("to"), F.col("label").alias("was"))
        jump = step.select(F.col("id").alias("to"), F.col("to").alias("further"))
        moved = save(step.join(jump, "to", "left").select("id", F.least("to", F.coalesce("further", "to")).alias("label"), "was"))
        labels = moved.select("id", "label")
        if moved.where("label != was").isEmpty():
            break
    renamed = labels.select(F.col("id").alias("group"), "label")
    return save(groups.join(renamed, "group", "left").select("id", F.coalesce("label", "group").alias("group")))


def group_near_duplicates(df: DataFrame, words: int, threshold: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id, the smallest id that links lead to."""
    spark = df.sparkSession
    folder, tables = work_dir(spark, "near-duplicates"), iter(range(10**9))

    def save(table: DataFrame) -> DataFrame:
        table.write.parquet(path := f"{folder}/{next(tables)}")
        return spark.read.schema(table.schema).parquet(path)

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct()

    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = save(describe(docs, words, threshold))
    shapes = rows.select("id", "histogram")
    equal = rows.where("n > 0").groupBy("n", "a", "b").agg(F.min("id").alias("first"))
    firsts = rows.select("id", "n", "prefix").join(equal.select(F.col("first").alias("id")), "id", "left_semi")
    entries = firsts.select("id", "n", F.size("prefix").alias("most"), F.posexplode("prefix").alias("place", "gram"))
    entries = save(entries.withColumn("sharing", F.count("*").over(Window.partitionBy("gram"))).where("sharing > 1").drop("sharing"))
    own = entries.groupBy("id").agg((F.max("most") - F.count("*")).alias("own"))
    entries = save(entries.join(own, "id").withColumn(
        "turn", F.row_number().over(Window.partitionBy("gram").orderBy("own", "id"))).select("id", "n", "place", "gram", "turn"))

    # texts whose histogram is like that of any text they meet; only their whole sets are needed
    first_come = meeting(entries.where(F.col("turn") <= HUBS[-1]), entries, F.col("x_turn") < F.col("turn"), threshold)
    near = save(ends(compared(first_come, shapes, alike, np.uint8, threshold)))
    others = meeting(entries.join(near, "id", "left_anti"), entries, F.col("x_id") != F.col("id"), threshold)
    near = save(near.union(ends(compared(others, shapes, alike, np.uint8, threshold))).distinct())
    entries = save(entries.join(near, "id", "left_semi"))
    sets = save(whole_sets(docs, words, Listed(near)))

    groups = save(near.select("id", F.col("id").alias("group")))
    for after, upto in zip((0, *HUBS), (*HUBS, None), strict=True):
        found = entries.join(groups, "id")
        if upto is None:
            mixed = found.groupBy("gram").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g != h").select("gram")
            found = found.join(mixed, "gram", "left_semi")
        y = found.where(F.col("turn") > after)
        x = y if upto is None else y.where(F.col("turn") <= upto)
        pairs = meeting(x, y, (F.col("x_turn") < F.col("turn")) & (F.col("x_group") != F.col("group")), threshold)
        pairs = save(compared(pairs, shapes, alike, np.uint8, threshold))
        links = compared(pairs, those_listed(sets, ends(pairs)), jaccard, np.uint64, threshold)
        groups = connected(groups, save(links), save)
    component = (equal.join(groups.withColumnRenamed("id", "first"), "first", "left")
                 .select("n", "a", "b", F.coalesce("group", "first").alias("component")))
    return (rows.join(component, ["n", "a", "b"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def group_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return group_near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), words=3, threshold=0.9)
