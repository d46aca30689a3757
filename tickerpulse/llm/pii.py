"""Personal data by fixed patterns and a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their
usual forms.  The random field adds what they miss, such as phone numbers
without a country code, card numbers with a wrong digit and secret keys.  It
scores whole candidate segments by features of the segment (its shape,
checksum, the words before it), and dynamic programming over segments of at
most ``LONGEST`` tokens chooses boundaries and kinds together.  Its weights are
trained on examples drawn from the forms listed in :func:`examples`.

Defined cases: a null or empty text has no spans; texts of any length are read
whole; positions are code points, ends exclusive; where a segment overlaps a
pattern's span, the pattern's span stays and the segment goes.
"""

from __future__ import annotations

import functools
import math
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.worker import thrifty

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def luhn(number: str) -> bool:
    total = sum(int(c) for c in number[::-2]) + sum(sum(divmod(2 * int(c), 10)) for c in number[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its check, by start."""
    out, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            out.append((start, end, "email"))
    for kind, pattern, right in (
            ("ip", IP, lambda s: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in s.split("."))),
            ("card", CARD, lambda s: 12 <= len(d := digits(s)) <= 19 and luhn(d)),
            ("phone", PHONE, lambda s: 9 <= len(digits(s)) <= 15)):
        out += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if right(m.group())]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


#: Tokens of a segment at most.
LONGEST = 16
TOKEN = re.compile(r"[A-Za-z0-9_]+|\s+|.", re.S)
WINDOW = re.compile(r"\S*(?: \S*[0-9@]\S*)*")
SIGN = re.compile(r"[0-9@]")
SECRET_WORDS = re.compile(r"token|key|secret|passw|pwd|auth", re.I)
PHONE_WORDS = re.compile(r"tel|phone|call|fax|mobile|fon", re.I)


def features(segment: str, before: str) -> dict[str, list[str]]:
    """Features of a whole segment for each kind whose form it has."""
    out: dict[str, list[str]] = {}
    number = digits(segment)
    if re.fullmatch(r"[0-9 -]+", segment) and 13 <= len(number) <= 19:
        groups = re.split("[ -]", segment)
        out["card"] = ["any", "checksum" if luhn(number) else "no checksum", f"length {len(number)}",
                       "fours" if {len(g) for g in groups[:-1]} == {4} else "one group" if len(groups) == 1 else "odd groups"]
    if re.fullmatch(r"[+(]?[0-9][0-9 ().-]*[0-9]", segment) and 9 <= len(number) <= 15:
        groups = re.findall("[0-9]+", segment)
        out["phone"] = ["any", "plus" if segment[0] == "+" else "no plus", "brackets" if "(" in segment else "no brackets",
                        "one group" if len(groups) == 1 else "short groups" if max(map(len, groups)) <= 4 else "long groups",
                        f"last {min(len(groups[-1]), 5)}", f"groups {min(len(groups), 5)}",
                        "phone word" if PHONE_WORDS.search(before) else "no phone word", "dots" if "." in segment else "no dots"]
    if re.fullmatch(r"[A-Za-z0-9_]{16,}", segment) and number and len(number) < len(segment):
        out["secret"] = ["any", "secret word" if SECRET_WORDS.search(before) else "no secret word",
                         "long" if len(segment) >= 32 else "short", "mixed" if len(re.findall(r"[0-9]+", segment)) > 3 else "plain"]
    return out


def segments(window: str, before: str) -> tuple[list[int], list[tuple[int, int, str, list[str]]]]:
    """Token ends, and (first token, end token, kind, features) of the candidate segments."""
    ends = [0, *(m.end() for m in TOKEN.finditer(window))]
    found = []
    for i in range(len(ends) - 1):
        if window[ends[i]].isalnum() or window[ends[i]] in "+(":
            for j in range(i + 1, min(i + LONGEST, len(ends) - 1) + 1):
                if window[ends[j] - 1].isalnum():
                    context = before + window[max(0, ends[i] - 20): ends[i]]
                    found += [(i, j, kind, [f"{kind}: {f}" for f in fs]) for kind, fs in features(window[ends[i]: ends[j]], context[-20:]).items()]
    return ends, found


def examples(seed: int = 3, n: int = 240) -> list[tuple[str, str, list[tuple[int, int, str]]]]:
    """(before, window, spans): made-up numbers in the forms that the field should tell apart."""
    rng = random.Random(seed)
    d = lambda k: "".join(rng.choices("0123456789", k=k))
    forms = [
        ("card", lambda: d(16)), ("card", lambda: f"{d(4)} {d(4)} {d(4)} {d(4)}"), ("card", lambda: f"{d(4)}-{d(4)}-{d(4)}-{d(4)}"),
        ("phone", lambda: f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}"), ("phone", lambda: f"({d(3)}) {d(3)}-{d(4)}"),
        ("phone", lambda: f"{d(3)}-{d(3)}-{d(4)}"), ("phone", lambda: f"+{d(2)} {d(3)} {d(4)} {d(3)}"),
        ("secret", lambda: "".join(rng.choices("0123456789abcdef", k=40))), ("secret", lambda: "".join(rng.choices("0123456789abcdefXYZQRS", k=24))),
        ("", lambda: f"20{d(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)} 1{d(1)}:{d(2)}"), ("", lambda: f"{d(3)}.{d(3)}.{d(3)}"),
        ("", lambda: d(rng.randint(7, 12))), ("", lambda: f"19{d(2)} 19{d(2)} 20{d(2)}"), ("", lambda: f"{d(1)}.{d(2)}.{d(5)}.{d(3)}"),
        ("", lambda: f"978-{d(1)}-{d(5)}-{d(3)}-{d(1)}"), ("", lambda: f"{d(5)} {d(6)} {d(5)}"), ("", lambda: f"20{d(12)}"),
        ("", lambda: f"internationalisation{d(1)}"),
    ]
    out = []
    for i in range(n):
        kind, form = forms[i % len(forms)]
        value = form()
        before = rng.choice(["the ", "and ", "call ", "phone: "]) if kind == "phone" else 'token = "' if kind == "secret" else rng.choice(["the ", "on ", "no. "])
        out.append((before, value, [(0, len(value), kind)] if kind else []))
    return out


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


@functools.cache
def trained(rounds: int = 30, rate: float = 0.5) -> dict[str, float]:
    """Feature weights that maximise the likelihood of the examples' segmentations."""
    weights: dict[str, float] = {}
    cases = []
    for before, window, spans in examples():
        ends, found = segments(window, before)
        cases.append((len(ends), found, [s for s in found if (ends[s[0]], ends[s[1]], s[2]) in spans]))
    for turn in range(rounds):
        for n, found, gold in cases:
            scores = [sum(weights.get(f, 0.0) for f in s[3]) for s in found]
            left, right = [0.0] * n, [0.0] * n
            for j in range(1, n):
                left[j] = _log_sum([left[j - 1], *(left[s[0]] + x for s, x in zip(found, scores, strict=True) if s[1] == j)])
            for i in range(n - 2, -1, -1):
                right[i] = _log_sum([right[i + 1], *(right[s[1]] + x for s, x in zip(found, scores, strict=True) if s[0] == i)])
            step = rate / (1 + 0.2 * turn)
            for s, x in zip(found, scores, strict=True):
                expected = math.exp(left[s[0]] + x + right[s[1]] - left[-1])
                for f in s[3]:
                    weights[f] = weights.get(f, 0.0) * (1 - 1e-4) + step * ((s in gold) - expected) / len(s[3])
    return weights


def best_segments(window: str, before: str, weights: dict[str, float]) -> list[Span]:
    """The segmentation with the highest score, without what is outside of entities."""
    ends, found = segments(window, before)
    if not found:
        return []
    best: list[tuple[float, tuple | None]] = [(0.0, None)] * len(ends)
    by_end: dict[int, list] = {}
    for s in found:
        by_end.setdefault(s[1], []).append((s, sum(weights.get(f, 0.0) for f in s[3])))
    for j in range(1, len(ends)):
        best[j] = max([(best[j - 1][0], None), *((best[s[0]][0] + x, s) for s, x in by_end.get(j, []))], key=lambda b: b[0])
    out, j = [], len(ends) - 1
    while j:
        s = best[j][1]
        if s:
            out.append((ends[s[0]], ends[j], s[2]))
        j = s[0] if s else j - 1
    return out[::-1]


def all_spans(text: str, weights: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those with the random field's."""
    base = pattern_spans(text)
    added, end = [], 0
    while hit := SIGN.search(text, end):
        start = hit.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        before, end = text[max(0, start - 20): start], WINDOW.match(text, hit.start()).end()
        if end - start >= 9:
            added += [(a + start, b + start, kind) for a, b, kind in best_segments(text[start: end], before, weights)]
    taken, i, free = sorted((a, b) for a, b, _ in base), 0, []
    reach = 0                                                # furthest end of the patterns' spans that begin before
    for a, b, kind in added:
        while i < len(taken) and taken[i][0] < b:
            reach, i = max(reach, taken[i][1]), i + 1
        if reach <= a:
            free.append((a, b, kind))
    order = (*KINDS, "secret")
    return base, sorted(base + free, key=lambda s: (s[0], order.index(s[2])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_spans(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the number of pattern spans of each kind, base (those spans) and spans (all)."""
    weights = trained()

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for t in batch.fillna(""):
                base, spans = all_spans(t, weights)
                kinds = [s[2] for s in base]
                rows.append((*(kinds.count(k) for k in KINDS), listed(base), listed(spans)))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base", "spans"])

    return df.select(key, find(F.col(text)).alias("r")).select(key, "r.*")


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its first one's kind."""
    out, end = [], 0
    for a, b, kind in spans:
        if a >= end:
            out += [text[end: a], f"<{kind}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def mask_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the kinds of personal data in their places; null texts stay null."""
    weights = trained()

    @F.pandas_udf("string")
    @thrifty
    def mask(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: masked(t, all_spans(t, weights)[1]), na_action="ignore")

    return df.withColumn(text, mask(F.col(text)))


def find_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    found = find_spans(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
