"""Byte-level BPE with a SentencePiece model written directly from a rank file.

The vocabulary's byte strings become pieces of one printable character a
byte, scored by their negative rank, so SentencePiece merges in the order of
the ranks.  Its normalisation is the identity.  Texts are cut into pre-tokens
by the vocabulary's split pattern and each is encoded for itself; ids are
decoded by the inverse of the byte mapping.

Defined cases: a null text counts as empty and has no tokens; texts of any
length are encoded whole; other columns are left out.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.worker import kept, thrifty

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that stand for themselves; the others take the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Bytes that the encoded words may take that a worker remembers, and those that one takes beside its own.
REMEMBERED, ENTRY = 60_000_000, 190
#: Texts that are encoded and decoded before they are passed on.
TOGETHER = 500


def byte_characters() -> dict[int, str]:
    others = [b for b in range(256) if b not in set(PRINTABLE)]
    return {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(lines: list[str]) -> list[bytes]:
    """The byte strings of a rank file (base64, rank) in the order of their ranks, which have no gaps."""
    found = sorted((int(rank), base64.b64decode(token)) for token, rank in (x.split() for x in lines if x.strip()))
    if [r for r, _ in found] != list(range(len(found))):
        raise ValueError("the ranks must run from 0 without gaps")
    return [token for _, token in found]


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: a varint, a 32-bit float or bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialised_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the ranks; one unknown piece follows them."""
    characters = byte_characters()
    out = [_field(1, _field(1, "".join(characters[b] for b in token).encode()) + _field(2, -float(rank)) + _field(3, 1))
           for rank, token in enumerate(tokens)]
    out.append(_field(1, _field(1, b" unknown ") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(3, 2) + _field(4, len(out)) + _field(40, len(tokens)) + b"".join(_field(n, -1) for n in (41, 42, 43))
    identity = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(out) + _field(2, trainer) + _field(3, identity)


class Codec:
    """Encodes text to token ids and back."""

    #: A white-space run that a cut at every space would tear apart.
    WIDE_GAP = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT).findall
        characters = byte_characters()
        self.mapped = {b: c for b, c in characters.items()}
        back = {c: b for b, c in characters.items()}
        self.token_bytes = [bytes(back[c] for c in self.pieces.id_to_piece(i))
                            for i in range(self.pieces.get_piece_size() - 1)]
        self.words: dict[str, bytes] = {}
        self.room = REMEMBERED

    def _encode(self, text: str) -> bytes:
        """Ids of all pre-tokens as little-endian 32-bit integers."""
        parts = [t.encode().decode("latin-1").translate(self.mapped) for t in self.split(text)]
        return np.fromiter((i for part in parts for i in self.pieces.encode(part)), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """As :meth:`_encode`, but remembering words.

        No pre-token goes on past a space that follows another character, so
        texts are cut there unless the space stands inside a wider gap.
        """
        if not text or self.WIDE_GAP.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        out, words = [self._encode(first)], self.words
        for word in rest:
            ids = words.get(word)
            if ids is None:
                ids = self._encode(f" {word}")
                if self.room > 0 and len(word) < 64:
                    words[word] = ids
                    self.room -= ENTRY + len(word) + len(ids)
            out.append(ids)
        return b"".join(out)

    def forget(self) -> None:
        """Give back the room of the remembered words."""
        self.words.clear()
        self.room = REMEMBERED

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def codec_of(model) -> Codec:
    """The worker's codec of a broadcast model."""
    return kept(f"codec {hashlib.sha256(model.value).hexdigest()}", lambda: Codec(model.value))


def broadcast_model(spark: SparkSession, rank_file: str):
    """The vocabulary's model, of fixed size, for all workers."""
    with open(rank_file) as lines:
        return spark.sparkContext.broadcast(serialised_model(read_ranks(list(lines))))


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of ``text`` as an array of integers."""
    model = broadcast_model(df.sparkSession, rank_file)

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model)
        for batch in texts:
            yield batch.fillna("").map(lambda t: np.frombuffer(codec.encode(t), "<i4"))

    return df.withColumn(out, encode(F.col(text)))


def decode_texts(df: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "text") -> DataFrame:
    """``df`` with the text of the token ids in ``ids``; bytes that aren't UTF-8 become U+FFFD, and null stays null."""
    model = broadcast_model(df.sparkSession, rank_file)

    @F.pandas_udf("string")
    def decode(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model)
        for batch in rows:
            yield batch.map(lambda x: None if x is None else codec.decode(np.asarray(x, "<u4").tobytes()).decode(errors="replace"))

    return df.withColumn(out, decode(F.col(ids)))


def encode_and_decode(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of ``text``, and ``text`` as decoded from them; a null text has no ids and is empty after it.

    One pass does both, a few rows at a time, so a task needs one worker with one vocabulary and little room beside it.
    Words are remembered for one task only, as the worker may have other work next.
    """
    model = broadcast_model(df.sparkSession, rank_file)
    others = [field for field in df.schema.fields if field.name not in (text, ids)]
    names = [*(field.name for field in others), text, ids]

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            for begin in range(0, len(batch), TOGETHER):
                some = batch.slice(begin, TOGETHER)
                found = [codec.encode(t or "") for t in some.column(text).to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                decoded = pa.array([codec.decode(x).decode(errors="replace") for x in found], pa.string())
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([*(some.column(field.name) for field in others), decoded, tokens], names)
        codec.forget()

    schema = T.StructType([*others, T.StructField(text, T.StringType()), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return df.mapInArrow(thrifty(recode), schema)


def round_trip(df: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number and digest of each text's token ids, and the digest of the bytes decoded from them."""
    model = broadcast_model(df.sparkSession, rank_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(model)
        for batch in texts:
            rows = []
            for t in batch.fillna(""):
                ids = codec.encode(t)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select(key, digests(F.col(text)).alias("r")).select(key, "r.*")


def tokenize_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests.  ``tokenizer_dir``: by default ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
