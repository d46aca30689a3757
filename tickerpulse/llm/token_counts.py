"""Token counts under a SentencePiece BPE model, without making the tokens.

A text starts as its normalised characters, and each merge of two neighbours
leaves one symbol fewer.  So the count is the number of first symbols less
the number of merges; a heap holds the pairs that can merge, best rank and
leftmost first, and a linked list their neighbours.  A character that the
vocabulary lacks stands for its UTF-8 bytes.

Defined cases: a null or empty text has no tokens; texts of any length count
whole; the strings of special tokens are ordinary text; repeated rows count
each for itself; an empty table gives an empty result; other columns are left
out.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.worker import kept

#: SentencePiece writes spaces so.
SPACE = "▁"
#: Types of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Words whose counts a worker remembers at most, and their longest length.
REMEMBERED, LONGEST = 800_000, 24
POSITION = (1 << 40) - 1


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message; fixed-size values as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = varint() if kind == 2 else 4 if kind == 5 else 8
        yield number, message[at: at + size]
        at += size


class MergeCounter:
    """Counts the tokens of a text by counting merges."""

    def __init__(self, model: bytes):
        self.normalize = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        pieces, trainer = [], {}
        for number, value in fields(model):
            if number == 1:
                pieces.append(dict(fields(value)))
            elif number == 2:
                trainer = dict(fields(value))
        types = {piece.get(3, NORMAL) for piece in pieces}
        if trainer.get(3) != 2 or not trainer.get(35) or not types <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("needs a BPE model with byte fallback and without user-defined or unused pieces")
        scores = {p[1].decode(): memoryview(p[2]).cast("f")[0] for p in pieces if p.get(3, NORMAL) == NORMAL}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        if any(c not in scores for piece in scores for c in piece):
            raise ValueError("every character of a piece must be a piece itself")
        # no piece goes on past a space that follows another character, so texts are cut there
        within = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores)
        self.words = (lambda text: [text]) if within else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.known: dict[str, int] = {}

    def first_symbols(self, word: str) -> int:
        if self.characters.issuperset(word):
            return len(word)
        return sum(1 if c in self.characters else len(c.encode()) for c in word)

    def merges(self, word: str) -> int:
        """Number of merges; a heap entry is the pair's rank and, in the low bits, where the pair begins."""
        rank_of, n = self.ranks.get, len(word)
        heap = [rank << 40 | i for i, rank in enumerate(map(rank_of, map(add, word, word[1:]))) if rank is not None]
        heapify(heap)
        parts, after, before = [*word], [*range(1, n + 1)], [*range(-1, n - 1)]
        done = 0
        while heap:
            entry = heappop(heap)
            i = entry & POSITION
            j = after[i]
            if j == n or not parts[i]:
                continue
            piece = parts[i] + parts[j]
            if rank_of(piece) != entry >> 40:
                continue  # one of the two has merged with another neighbour
            done += 1
            parts[i], parts[j] = piece, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = rank_of(piece + parts[k])
                if rank is not None:
                    heappush(heap, rank << 40 | i)
            h = before[i]
            if h >= 0:
                rank = rank_of(parts[h] + piece)
                if rank is not None:
                    heappush(heap, rank << 40 | h)
        return done

    def count(self, text: str) -> int:
        total, known = 0, self.known
        for word in self.words(self.normalize(text)):
            n = known.get(word)
            if n is None:
                n = self.first_symbols(word) - self.merges(word)
                if len(known) < REMEMBERED and len(word) <= LONGEST:
                    known[word] = n
            total += n
        return total


def count_tokens(df: DataFrame, model_file: str, limit: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each row."""
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = kept(f"merges {hashlib.sha256(model.value).hexdigest()}", lambda: MergeCounter(model.value))
        for batch in texts:
            yield batch.fillna("").map(counter.count).astype("int64")

    return (df.select(key, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document.  ``tokenizer_dir``: by default ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(folder, "piece_bpe_32k.model"))
