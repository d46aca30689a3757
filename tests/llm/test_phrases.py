"""Collocations and their automata against plain counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tickerpulse.llm.automata import CountAutomaton, united
from tickerpulse.llm.collocations import find_collocations

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(rows, longest, least, first):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(FOLD)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i: i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and a >= f[p[i:j]]}
        for p, a in phrases.items():
            if p not in absorbed:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_texts():
    """Word salad with fixed phrases, odd characters and white space, made up for this test."""
    r = random.Random(4)
    words = ["a", "B", "cat", "Été", "ÉTÉ", "日本", "x-y", "\x00", "dog's", "\xa0"]
    fixed = ["new york City", "by and  large", "a b a b a b", "cat\tdog's"]
    rows = [(r.choice(["", " ", "\n"]).join(r.choice(words + fixed) + r.choice([" ", " ", " ", "\t", ". ", ",", "\r\n"])
                                            for _ in range(r.randint(0, 40))), r.choice(["en", "de", None, "und"])) for _ in range(400)]
    return [*rows, (None, "en"), ("", None), ("one", "rare"), (" ".join(["long text"] * 5000), "en"), *rows[:40]]


@pytest.mark.parametrize(("longest", "least", "first"), [(5, 8, 1000), (3, 3, 7), (2, 100, 2000)])
def test_collocations_equal_plain_counts(spark, longest, least, first):
    rows = made_up_texts()
    df = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, rank int").repartition(3)
    got = find_collocations(df, longest, least, first).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, longest, least, first)


def test_collocations_of_an_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_automata_hold_unite_and_compose_counts():
    r = random.Random(2)
    for _ in range(300):
        a, b = ({tuple(r.choices("abc", k=r.randint(0, 4))): r.randint(0, 9) for _ in range(r.randint(0, 25))} for _ in range(2))
        one, two = CountAutomaton(sorted(a.items())), CountAutomaton.load(CountAutomaton(sorted(b.items())).dump())
        assert list(one.phrases()) == sorted(a.items())
        assert dict(united([one, two])) == {p: a.get(p, 0) + b.get(p, 0) for p in {*a, *b}}
        assert sorted(one.compose(two)) == sorted((p, a[p], b[p]) for p in {*a} & {*b})


def test_equal_ends_share_states():
    phrases = [((x, y, "end"), 5) for x in "abcd" for y in "efgh"]
    assert len(CountAutomaton(phrases).states) == 4
