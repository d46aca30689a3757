"""Window and word fingerprints over whole Arrow batches of text.

A batch's UTF-8 bytes stay in one numpy array.  Prefix sums of
``value[byte] * BASE ** position`` (modulo 2**64) give the fingerprint of any
byte range with one subtraction and one multiplication, so words, shingles
and fixed windows need no Python object each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
MIX = np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes that are fingerprinted together; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same with A-Z taken as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of runs of whole texts of ``most`` bytes; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


class Powers:
    """Powers of the base and of its inverse, as far as they were needed yet."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, min(2 * len(self.up), PIECE_BYTES + 1))
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, b)])
                                  for b in (BASE, BASE_INVERSE))


def prefix_sums(data: np.ndarray, values: np.ndarray, powers: Powers) -> np.ndarray:
    powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers.up[: len(data)], out=sums[1:])
    return sums


def ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Fingerprints of the byte ranges [start, end)."""
    return mixed((sums[ends] - sums[starts]) * powers.down[starts])


def words(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words (A-Z as a-z), and where each text's words begin in them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = prefix_sums(data, FOLDED_VALUES, powers)
    return ranges(sums, starts, ends, powers), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct fingerprints of its runs of ``length`` words.

    A text with fewer words has its whole sequence as its one shingle, a text
    without words none.
    """
    runs = hashes.copy()
    for i in range(1, length):
        runs[: len(hashes) - i] = mixed(runs[: len(hashes) - i] * BASE + hashes[i:])
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        n = end - begin
        if n >= length:
            yield np.unique(runs[begin: end - length + 1])
        elif n:
            whole = hashes[begin: begin + 1]
            for i in range(begin + 1, end):
                whole = mixed(whole * BASE + hashes[i: i + 1])
            yield mixed(whole + np.uint64(n))
        else:
            yield np.empty(0, np.uint64)
