"""Phrases whose words stand together more often than chance, for each language.

A phrase of two or more words is cut in two; its score is how much more often
it occurs than its parts would meet by chance, at the cut where that is least.

Few phrases are frequent, and a frequent one has frequent parts only.  So the
first passes over the texts count hashed phrases, one length after the other,
and keep a bitmap of the frequent ones; that only leaves rare phrases out, and
never a frequent one.  In the last pass each shard of the texts builds a weighted
acyclic automaton of what is left, from its sorted phrases with their counts.
The automata are cut at the same places of the phrases' order, and those of a
range of beginnings are united, their counts summed.  A range's phrases need the
counts of their parts, which other ranges have: the parts make an automaton
for each of those ranges, which is composed with the range's counts.

Words are maximal runs other than spaces, tabs and sentence marks, A-Z taken as
a-z; a phrase doesn't go past a mark or line end.

Defined cases: a null text counts as empty, a null language as ``und``, a text
given twice counts twice, texts of any length count whole, an empty table gives
an empty result, other columns are left out.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm import rolling
from tickerpulse.llm.automata import CountAutomaton, Phrase, united
from tickerpulse.session import work_dir

#: What a byte is: part of a word, a gap between words, or the end of a run of words.
WORD, GAP, MARK = range(3)
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = GAP
KINDS[list(b".,;:!?\n\v\f\r")] = MARK
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
#: Bits of a bitmap: sixteen a phrase between these bounds; a full bitmap saves less and changes no result.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28
#: Words of which a shard's automaton is built, and phrases a range should have.
SHARD_WORDS, RANGE_PHRASES, MOST_RANGES = 4_000_000, 50_000, 4096


class Words:
    """The words of some texts: where they are, their hashes by language, and whether the next one follows directly."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, seeds: np.ndarray, powers: rolling.Powers):
        kinds = KINDS[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kinds == WORD
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts + 1]
        ends[cuts - 1] = inside[cuts]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        text = np.searchsorted(offsets, self.starts, "right") - 1
        run = np.cumsum(kinds == MARK)[self.starts]
        self.follows = (text[1:] == text[:-1]) & (run[1:] == run[:-1])
        self.langs = langs[text]
        sums = rolling.prefix_sums(data, rolling.FOLDED_VALUES, powers)
        self.hashes = rolling.mixed(rolling.ranges(sums, self.starts, self.ends, powers) + seeds[self.langs])

    def phrases(self, bitmaps: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length: hashes of the phrases that begin at each word, and which of them may be frequent.

        The last length has no bitmap yet: its phrases are those with frequent parts.
        """
        hashes, may = self.hashes, np.ones(len(self.hashes), bool)
        for length in range(1, len(bitmaps) + 2):
            if length > 1:
                n = max(len(self.hashes) - length + 1, 0)
                hashes = rolling.mixed(hashes[:n] * rolling.BASE + self.hashes[length - 1:])
                may = may[:n] & may[1: n + 1] & self.follows[:n]
            if length <= len(bitmaps):
                bits = bitmaps[length - 1]
                at = np.flatnonzero(may)
                slots = hashes[at] & np.uint64(8 * len(bits) - 1)
                may = may.copy()
                may[at] = (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1
            yield hashes, may


def words_of(batch: pa.RecordBatch, powers: rolling.Powers) -> Iterator[tuple[np.ndarray, Words, list[str]]]:
    """Bytes, words and language names of runs of texts in a batch of (text, lang)."""
    langs = batch.column(1).dictionary_encode()
    names = langs.dictionary.to_pylist()
    seeds = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names], np.uint64)
    codes = langs.indices.to_numpy()
    for first, data, offsets in rolling.pieces(batch.column(0)):
        yield data, Words(data, offsets, codes[first: first + len(offsets) - 1], seeds, powers), names


def bitmap(frequent: DataFrame) -> np.ndarray:
    """A bit for each hash in ``frequent``, by its low digits; at most ``MOST_BITS``."""
    bits = min(max(1 << (16 * frequent.count()).bit_length(), LEAST_BITS), MOST_BITS)
    slot = F.pmod("hash", F.lit(bits)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(bits // 8, np.uint8)
    for part, found in parts.collect():
        out[(part - 1) * len(found): part * len(found)] = np.frombuffer(found, np.uint8)
    return out


def frequent_hashes(docs: DataFrame, bitmaps: list[np.ndarray], least: int) -> DataFrame:
    """Hashes of the phrases one word longer than the last bitmap's that occur at least ``least`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = rolling.Powers()
        for batch in batches:
            found = []
            for _, words, _ in words_of(batch, powers):
                *_, (hashes, may) = words.phrases(shared.value)
                found.append(hashes[may])
            hashes, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))], ["hash", "n"])

    return docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


class Shard:
    """Counts the phrases of some texts exactly, by words instead of hashes."""

    def __init__(self, longest: int):
        self.longest = longest
        self.numbers: dict[Phrase, int] = {}
        self.codes: list[np.ndarray] = []
        self.may: list[list[np.ndarray]] = [[] for _ in range(longest)]
        self.totals: dict[str, int] = {}
        self.size = 0

    def add(self, data: np.ndarray, words: Words, names: list[str], bitmaps: list[np.ndarray]) -> None:
        n = len(words.starts)
        self.size += n
        for lang, count in enumerate(np.bincount(words.langs, minlength=len(names)).tolist()):
            self.totals[names[lang]] = self.totals.get(names[lang], 0) + count
        for found, (_, may) in zip(self.may, words.phrases(bitmaps), strict=True):
            found.append(np.pad(may, (0, n - len(may))))
        at = np.flatnonzero(self.may[0][-1])
        codes = np.full(n, -1)
        if len(at):
            # every second value is a word, the others are what stands between them
            ends = np.column_stack([words.starts[at], words.ends[at]]).astype(np.int32).ravel()
            values = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(FOLD[data])])
            texts = values.take(pa.array(np.arange(0, len(ends) - 1, 2))).dictionary_encode()
            distinct, where = np.unique(texts.indices.to_numpy() * np.int64(len(names)) + words.langs[at], return_inverse=True)
            spelled = texts.dictionary.to_pylist()
            codes[at] = np.array([self.numbers.setdefault((names[x % len(names)], spelled[x // len(names)].decode()), len(self.numbers))
                                  for x in distinct.tolist()])[where]
        self.codes.append(codes)

    def phrases(self) -> list[tuple[Phrase, int]]:
        """(language, word, ...) with its count, sorted; the language alone has the number of all its words."""
        out = [((lang,), n) for lang, n in self.totals.items()]
        codes = np.concatenate(self.codes)
        singles = list(self.numbers)
        known, begins = singles, codes
        counts = np.bincount(codes[codes >= 0], minlength=len(singles))
        out += zip(singles, counts.tolist(), strict=True)
        for length in range(2, self.longest + 1):
            at = np.flatnonzero(np.concatenate(self.may[length - 1]))
            pairs, where, counts = np.unique(begins[at] * len(singles) + codes[at + length - 1], return_inverse=True, return_counts=True)
            known = [(*known[x // len(singles)], singles[x % len(singles)][1]) for x in pairs.tolist()]
            begins = np.full(len(codes), -1)
            begins[at] = where
            out += zip(known, counts.tolist(), strict=True)
        return sorted(out)


def shard_automata(docs: DataFrame, bitmaps: list[np.ndarray]) -> DataFrame:
    """size, sample (some of the phrases at even distances) and automaton of each shard."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = rolling.Powers()

        def finished() -> pa.RecordBatch:
            phrases = shard.phrases()
            sample = [list(phrase) for phrase, _ in phrases[:: len(phrases) // 64 + 1]]
            return pa.RecordBatch.from_arrays(
                [pa.array([len(phrases)]), pa.array([sample], pa.list_(pa.list_(pa.string()))), pa.array([CountAutomaton(phrases).dump()])],
                ["size", "sample", "automaton"])

        shard = Shard(len(bitmaps) + 1)
        for batch in batches:
            for data, words, names in words_of(batch, powers):
                shard.add(data, words, names, shared.value)
                if shard.size >= SHARD_WORDS:
                    yield finished()
                    shard = Shard(len(bitmaps) + 1)
        if shard.size:
            yield finished()

    return docs.mapInArrow(build, "size long, sample array<array<string>>, automaton binary")


def range_bounds(shards: DataFrame) -> list[Phrase]:
    """Where to cut the order of all phrases, so that the ranges are about even."""
    total = shards.agg(F.sum("size")).first()[0] or 0
    wanted = min(total // RANGE_PHRASES + 1, MOST_RANGES)
    begins = (shards.select(F.explode("sample").alias("phrase")).repartitionByRange(wanted, "phrase")
              .groupBy(F.spark_partition_id()).agg(F.min("phrase").alias("phrase")).collect())
    return sorted(tuple(r.phrase) for r in begins)[1:]


def by_range(phrases: Iterable[tuple[Phrase, int]], bounds: list[Phrase]) -> Iterator[tuple[int, bytes]]:
    """An automaton for each range that some of the sorted phrases fall into."""
    for number, some in groupby(phrases, lambda item: bisect_right(bounds, item[0])):
        yield number, CountAutomaton(some).dump()


def range_counts(shards: DataFrame, bounds: list[Phrase], least: int) -> DataFrame:
    """range, automaton: the counts of all shards united, without phrases that turn out to be rare."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch.automaton:
                yield pd.DataFrame(by_range(CountAutomaton.load(data).phrases(), bounds), columns=["range", "automaton"])

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        all_of_it = united(map(CountAutomaton.load, group.automaton))
        counts = CountAutomaton((phrase, n) for phrase, n in all_of_it if n >= least or len(phrase) == 1)
        return pd.DataFrame({"range": group.range[:1], "automaton": [counts.dump()]})

    kind = "range int, automaton binary"
    return shards.select("automaton").mapInPandas(cut, kind).groupBy("range").applyInPandas(unite, kind)


def scored(counts: DataFrame, bounds: list[Phrase], absorbed_percent: int) -> DataFrame:
    """lang, phrase, a, l, r, n, score of every phrase that no longer one absorbs."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Parts whose counts a range needs, each with the count of the most frequent phrase that is one word longer."""
        for batch in batches:
            for asker, data in zip(batch.range, batch.automaton, strict=True):
                parts: dict[Phrase, int] = {}
                for (lang, *words), n in CountAutomaton.load(data).phrases():
                    for k in range(1, len(words)):
                        for part in (words[:k], words[k:]):
                            key = (lang, *part)
                            parts[key] = max(parts.get(key, 0), n if len(part) == len(words) - 1 else 0)
                        parts[(lang,)] = 0
                out = pd.DataFrame(by_range(sorted(parts.items()), bounds), columns=["range", "automaton"])
                yield out.assign(asker=asker)

    def answer(questions: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        """For each asker its parts' counts; for the range itself its phrases that a longer one absorbs."""
        absorbed, out = set(), []
        for counts in map(CountAutomaton.load, own.automaton):
            for asker, data in zip(questions.asker, questions.automaton, strict=True):
                found = list(CountAutomaton.load(data).compose(counts))
                absorbed |= {part for part, longer, n in found if len(part) > 2 and 100 * longer >= absorbed_percent * n}
                out.append((asker, False, CountAutomaton((part, n) for part, _, n in found).dump()))
            out.append((own.range[0], True, CountAutomaton((part, 0) for part in sorted(absorbed)).dump()))
        return pd.DataFrame(out, columns=["range", "absorbed", "automaton"])

    def score(answers: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found: dict[bool, dict[Phrase, int]] = {True: {}, False: {}}
        for kind, data in zip(answers.absorbed, answers.automaton, strict=True):
            found[kind].update(CountAutomaton.load(data).phrases())
        absorbed, parts, out = found[True], found[False], []
        for phrase, a in (p for data in own.automaton for p in CountAutomaton.load(data).phrases()):
            if len(phrase) > 2 and phrase not in absorbed:
                lang, *words = phrase
                n = parts[(lang,)]
                cuts = ((parts[(lang, *words[:k])], parts[(lang, *words[k:])]) for k in range(1, len(words)))
                value, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                out.append((lang, " ".join(words), a, left, right, n, value))
        return pd.DataFrame(out, columns=["lang", "phrase", "a", "l", "r", "n", "score"])

    questions = counts.mapInPandas(ask, "range int, automaton binary, asker int")
    answers = (questions.groupBy("range").cogroup(counts.groupBy("range"))
               .applyInPandas(answer, "range int, absorbed boolean, automaton binary"))
    return (answers.groupBy("range").cogroup(counts.groupBy("range"))
            .applyInPandas(score, "lang string, phrase string, a long, l long, r long, n long, score long"))


def find_collocations(df: DataFrame, longest: int = 5, least: int = 100, first: int = 2000, absorbed_percent: int = 100,
                      text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``first`` best phrases of 2 to ``longest`` words that occur at least ``least`` times.

    Columns: lang, rank, phrase, a (its count), l and r (those of its two parts
    at the weakest cut), n (all words of the language), score (1000 a n / l r).
    A phrase within a longer one that has ``absorbed_percent`` of its count is left out.
    """
    docs = df.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "collocations")

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    bitmaps: list[np.ndarray] = []
    for length in range(1, longest):
        bitmaps.append(bitmap(save(frequent_hashes(docs, bitmaps, least), f"frequent-{length}")))
    shards = save(shard_automata(docs, bitmaps), "shards")
    bounds = range_bounds(shards)
    counts = save(range_counts(shards, bounds, least), "counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(counts, bounds, absorbed_percent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best 2,000 phrases of each language in all documents."""
    return find_collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
