"""Remove byte strings that occur twice, by a difference cover of all suffixes.

A difference cover of the residues modulo ``PERIOD`` has, for any two
positions, a common distance to sampled positions.  So where two texts share
``length`` bytes, they also share a string of ``length - PERIOD + 1`` bytes
that begins at a sampled position of both.  The job names those strings at
sampled positions only, an eleventh of all, and keeps the names that occur
again; then it names the whole ``length`` bytes of the remaining suffixes that
begin shortly before such a place, and compares equal neighbours in the order
of the names.  Names are 64-bit fingerprints, not ranks, so no step needs the
ranks of another one and none recurses.

Names are dealt out by their top bits.  Each bucket answers with one bit a
name, in the order in which a text has its names, so positions are never sent.
Its answers go to blocks of texts, packed together, and are told apart there.
Equal texts are taken once.

Defined cases: a null text counts as empty; matches never cross texts but may
overlap; copies of a text of ``length`` bytes or more lose everything; rows
without an id are left out, and ids must be unique; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import rolling
from tickerpulse.session import work_dir

PERIOD = 133
#: Every residue modulo 133 is a difference of two of these.
COVER = np.array([1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121])
#: Bytes of text for each bucket of names.
BUCKET_BYTES = 8 << 20
#: Bytes kept of a name: the first pass is a filter and can do with fewer.
FIRST_WIDTH, LAST_WIDTH = 5, 7


def buckets_of(names: np.ndarray, buckets: int) -> np.ndarray:
    return ((names >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)


def sampled(n: int, length: int) -> np.ndarray:
    """Sampled positions of a text of n bytes at which a name fits."""
    most = n - (length - PERIOD + 1)
    places = (np.arange(0, max(0, most) + 1, PERIOD)[:, None] + COVER).ravel()
    return places[places <= most]


def names_at(sums: np.ndarray, offset: int, starts: np.ndarray, width: int, powers: rolling.Powers) -> np.ndarray:
    starts = starts + offset
    return rolling.ranges(sums, starts, starts + width, powers)


def marked(names: np.ndarray, marks, buckets: int) -> np.ndarray:
    """Which names have been answered with a set bit."""
    out, own = np.zeros(len(names), bool), buckets_of(names, buckets)
    answered = np.zeros(buckets, bool)
    answered[np.frombuffer(marks["buckets"], np.int32)] = True
    places = np.argsort(own, kind="stable")
    places = places[answered[own[places]]]
    out[places] = np.unpackbits(np.frombuffer(marks["bits"], np.uint8), count=len(places))
    return out


def places_of(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of runs with these begins and lengths, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(begins - ends + counts, counts) + np.arange(counts.sum())


def candidates(sums: np.ndarray, offset: int, n: int, length: int, marks, buckets: int, powers: rolling.Powers) -> np.ndarray:
    """Starts from which a sampled position with a repeated name can be reached."""
    places = sampled(n, length)
    again = places[marked(names_at(sums, offset, places, length - PERIOD + 1, powers), marks, buckets)]
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, np.maximum(again - PERIOD + 1, 0), 1)
    np.add.at(change, again + 1, -1)
    return np.flatnonzero(np.cumsum(change[: max(0, n - length + 1)]) > 0)


def texts_of(batch: pa.RecordBatch, powers: rolling.Powers) -> Iterator[tuple[int, np.ndarray, np.ndarray, int, int]]:
    """(row, bytes of its piece, prefix sums, offset, length in bytes) of each text."""
    for first, data, offsets in rolling.pieces(batch.column("text")):
        sums = rolling.prefix_sums(data, rolling.BYTE_VALUES, powers)
        for i, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            yield first + i, data, sums, begin, end - begin


def dealt(ids: np.ndarray, names: list[np.ndarray], buckets: int, width: int) -> pa.RecordBatch:
    """The texts' names by bucket: ids, counts and shortened names, each as bytes."""
    owner = np.repeat(np.arange(len(names)), [len(x) for x in names])
    flat = np.concatenate(names) if names else np.empty(0, np.uint64)
    own = buckets_of(flat, buckets)
    order = np.argsort(own, kind="stable")
    own, owner, short = own[order], owner[order], flat[order].view(np.uint8).reshape(-1, 8)[:, :width]
    runs = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (owner[1:] != owner[:-1])][: len(own)])
    counts = np.diff(np.r_[runs, len(own)])
    rows = []
    for b in np.unique(own):
        i, j = np.searchsorted(own[runs], [b, b + 1])
        k, m = np.searchsorted(own, [b, b + 1])
        rows.append((int(b), ids[owner[runs[i:j]]].tobytes(), counts[i:j].astype(np.uint32).tobytes(), short[k:m].tobytes()))
    b, i, c, n = zip(*rows, strict=True) if rows else ((),) * 4
    return pa.RecordBatch.from_arrays([pa.array(b, pa.int32()), *(pa.array(x, pa.binary()) for x in (i, c, n))], ["bucket", "ids", "counts", "names"])


def answer(rows: pd.DataFrame, buckets: int, width: int) -> pd.DataFrame:
    """Which of a bucket's names occur again, as one row for each block of texts."""
    ids, counts, short = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("ids", np.int64), ("counts", np.uint32), ("names", np.uint8)))
    names = np.zeros((len(short) // width, 8), np.uint8)
    names[:, :width] = short.reshape(-1, width)
    names = names.view(np.uint64).ravel()
    order = np.sort(names)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    again = np.zeros(len(names), bool)
    if len(twice):
        again = twice[np.minimum(np.searchsorted(twice, names), len(twice) - 1)] == names
    ends = np.cumsum(counts, dtype=np.int64)
    begins = ends - counts
    total = np.r_[0, np.cumsum(again)]
    some = np.flatnonzero(total[ends] > total[begins])
    block = (rolling.mixed(ids[some].view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    some, (blocks, firsts) = some[order], np.unique(block[order], return_index=True)
    out = [(ids[part].tobytes(), counts[part].tobytes(), np.packbits(again[places_of(begins[part], ends[part] - begins[part])]).tobytes())
           for part in np.split(some, firsts[1:]) if len(part)]
    return pd.DataFrame(out, columns=["ids", "counts", "bits"]).assign(block=blocks, bucket=int(rows.bucket.iloc[0]))


def gather(rows: pd.DataFrame) -> pd.DataFrame:
    """All buckets' answers to a block of texts, as one row for each text."""
    ids, counts = ([np.frombuffer(x, kind) for x in rows[c]] for c, kind in (("ids", np.int64), ("counts", np.uint32)))
    bits = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=int(n.sum())) for b, n in zip(rows.bits, counts, strict=True)])
    own = np.repeat(rows.bucket.to_numpy(np.int32), [len(x) for x in ids])
    ids, counts = np.concatenate(ids), np.concatenate(counts).astype(np.int64)
    order = np.lexsort((own, ids))
    bits = bits[places_of((np.cumsum(counts) - counts)[order], counts[order])]
    ids, own, ends = ids[order], own[order], np.r_[0, np.cumsum(counts[order])]
    ids, firsts = np.unique(ids, return_index=True)
    runs = list(zip(firsts, np.r_[firsts[1:], len(own)], strict=True))
    return pd.DataFrame({"id": ids, "buckets": [own[i:j].tobytes() for i, j in runs],
                         "bits": [np.packbits(bits[ends[i]: ends[j]]).tobytes() for i, j in runs]})


def repeated(rows: DataFrame, names_of: Callable, buckets: int, width: int) -> DataFrame:
    """(id, marks): for each text with names that occur again, the buckets that have some and their bits."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = rolling.Powers()
        for batch in batches:
            yield dealt(np.array(batch.column("id")), names_of(batch, powers), buckets, width)

    return (rows.mapInArrow(deal, "bucket int, ids binary, counts binary, names binary")
            .groupBy("bucket").applyInPandas(lambda names: answer(names, buckets, width), "block int, bucket int, ids binary, counts binary, bits binary")
            .groupBy("block").applyInPandas(gather, "id long, buckets binary, bits binary")
            .select("id", F.struct("buckets", "bits").alias("marks")))


def remove_repeats(df: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes, n_removed, n_spans and kept (the bytes that are left)."""
    if length <= PERIOD:
        raise ValueError(f"length must be above {PERIOD}")
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "repeats")

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    facts = save(docs.select("id", F.octet_length("text").cast("long").alias("n"), F.unhex(F.md5("text")).alias("digest")), "facts")
    equal = facts.groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    roles = facts.join(equal, ["digest", "n"]).select("id", (F.col("first") == F.col("id")).alias("first"), (F.col("copies") > 1).alias("copied"))
    buckets = max(1, -(-(facts.agg(F.sum("n")).first()[0] or 0) // BUCKET_BYTES))

    def sampled_names(batch: pa.RecordBatch, powers: rolling.Powers) -> list[np.ndarray]:
        return [names_at(sums, begin, sampled(n, length), length - PERIOD + 1, powers) for _, _, sums, begin, n in texts_of(batch, powers)]

    def whole_names(batch: pa.RecordBatch, powers: rolling.Powers) -> list[np.ndarray]:
        marks = batch.column("marks").to_pylist()
        return [names_at(sums, begin, candidates(sums, begin, n, length, marks[i], buckets, powers), length, powers)
                for i, _, sums, begin, n in texts_of(batch, powers)]

    near = save(repeated(docs, sampled_names, buckets, FIRST_WIDTH).join(roles, "id").where("first").select("id", "marks"), "near")
    # the texts' exchange by id is the same here and below, so Spark moves them once
    same = repeated(docs.join(near, "id"), whole_names, buckets, LAST_WIDTH)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = rolling.Powers()
        for batch in batches:
            out, near, same, copied = [], *(batch.column(c).to_pylist() for c in ("near", "same", "copied"))
            for i, data, sums, begin, n in texts_of(batch, powers):
                gone = np.full(n, copied[i] and n >= length)
                if same[i] and not copied[i]:
                    starts = candidates(sums, begin, n, length, near[i], buckets, powers)
                    starts = starts[marked(names_at(sums, begin, starts, length, powers), same[i], buckets)]
                    change = np.zeros(n + 1, np.int32)
                    change[starts] += 1
                    change[starts + length] -= 1
                    gone = np.cumsum(change[:n]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((n, int(gone.sum()), spans, data[begin: begin + n][~gone].tobytes()))
            n, removed, spans, kept = zip(*out, strict=True) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (n, removed, spans)), pa.array(kept, pa.binary())],
                [key, "n_bytes", "n_removed", "n_spans", "kept"])

    marks = near.withColumnRenamed("marks", "near").join(same.withColumnRenamed("marks", "same"), "id")
    return (docs.join(roles.select("id", "copied").join(marks, "id", "left"), "id").select("id", "text", "copied", "near", "same")
            .mapInArrow(cut, f"{key} long, n_bytes long, n_removed long, n_spans long, kept binary"))


def remove_from_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again, as digests."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
