"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Blank lines part sections, line ends part paragraphs, and sentences (cut at
``LEAF_CHARS`` characters) are the leaves.  A fingerprint is written as

    root ":" section ";" section ...    section:   paragraph "," paragraph ...
                                        paragraph: four characters a leaf

A paragraph's node is the digest of its own bytes, as its leaves don't say where
sentences ended.  So equal roots mean equal texts, equal parts of the string are equal
subtrees, and the leaves that differ tell where a text was edited.

Defined cases: a null text counts as empty; texts of any length are taken whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF_CHARS = 240


def _leaves(paragraph: str) -> list[str]:
    return [s[i: i + LEAF_CHARS] for s in paragraph.split(". ") for i in range(0, len(s) or 1, LEAF_CHARS)]


def fingerprint(text: str) -> str:
    sections, nodes = [], []
    for section in text.split("\n\n"):
        paragraphs, below = [], []
        for paragraph in section.split("\n"):
            leaves = [hashlib.blake2b(s.encode(), digest_size=15).digest() for s in _leaves(paragraph)]
            paragraphs.append("".join(base64.b64encode(d[:3]).decode() for d in leaves))
            below.append(hashlib.blake2b(paragraph.encode(), digest_size=15).digest())
        sections.append(",".join(paragraphs))
        nodes.append(hashlib.blake2b(b"".join(below), digest_size=15).digest())
    root = hashlib.blake2b(b"".join(nodes) + str(len(text)).encode(), digest_size=16).hexdigest()
    return f"{root}:{';'.join(sections)}"


def leaves_of(mark: str) -> list[str]:
    flat = mark.partition(":")[2].replace(";", "").replace(",", "")
    return [flat[i: i + 4] for i in range(0, len(flat), 4)]


def likeness(a: str, b: str) -> float:
    """Share of leaves that both have, 0 to 1."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    x, y = Counter(leaves_of(a)), Counter(leaves_of(b))
    return min(2 * (x & y).total() / (x.total() + y.total()), 1 - 1e-6)


def differing_leaves(a: str, b: str) -> list[int]:
    """Positions of the leaves of ``a`` that ``b`` doesn't have."""
    other = set(leaves_of(b))
    return [i for i, leaf in enumerate(leaves_of(a)) if leaf not in other]


@F.pandas_udf(T.StringType())
def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column function: the fingerprint of each text."""
    for batch in texts:
        yield batch.fillna("").map(fingerprint)


@F.pandas_udf(T.DoubleType())
def likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: the likeness of two fingerprints."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")
