import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from tickerpulse.operators import scoring
from tickerpulse.sources import schemas

TEXTS = "id string, text_column string, text string"


def texts(spark, rows):
    return spark.createDataFrame([(f"t{i}", "body", t) for i, t in enumerate(rows)], TEXTS)


def plain_lexicon(text, lexicon, modifiers):
    """Shares and label of one text, step by step."""
    if text is None:
        return None, None, None, None
    words = []
    for word in re.split("[ \t\n\r]+", text):
        if word.lower() not in lexicon:
            word = re.sub(r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$", "", word)
            if word.lower() not in lexicon and len(word) < 2:
                continue
        words.append(word)
    low = [w.lower() for w in words]
    mass = {"negative": 0.0, "neutral": 0.0, "positive": 0.0}
    for i, word in enumerate(low):
        v = lexicon.get(word, 0)
        if v != 0:
            if words[i].isupper() and not all(w.isupper() for w in words):
                v += math.copysign(0.733, v)
            for back, fading in ((1, 1), (2, 0.95), (3, 0.9)):
                before = low[i - back] if i >= back else None
                if before in modifiers and before not in lexicon:
                    kind, amount = modifiers[before]
                    v = v * amount if kind == "negate" else v - amount * fading if v < 0 else v + amount * fading
            if "but" in low:
                v *= 0.5 if i < low.index("but") else 1.5 if i > low.index("but") else 1
        mass["positive" if v > 0 else "negative" if v < 0 else "neutral"] += abs(v) + 1
    if mass["positive"] != mass["negative"]:
        mass[max("positive", "negative", key=mass.get)] += 0.292 * min(text.count("!"), 4)
    total = sum(mass.values()) if words else 0
    shares = {k: m / total if total else 0.0 for k, m in mass.items()}
    best = sorted(shares, key=shares.get)
    return *shares.values(), best[2] if shares[best[2]] - shares[best[1]] > 1e-6 else "neutral"


def plain_classes(text, pieces, tensors):
    """Class shares of one text by the model's formulas, one piece at a time; None if it is too long."""
    numbers = [pieces["<s>"]]
    for word in text.lower().replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" "):
        cut, rest, mark = [], word, ""
        while rest:
            size = next((n for n in range(len(rest), 0, -1) if mark + rest[:n] in pieces), None)
            if size is None:
                cut, rest = [pieces["<unk>"]], ""
            else:
                cut, rest, mark = [*cut, pieces[mark + rest[:size]]], rest[size:], "##"
        numbers += cut
    numbers.append(pieces["</s>"])
    if len(numbers) > 512:
        return None
    w = {k: np.array(v) for k, v in tensors.items()}
    x = [w["embedding"][n] for n in numbers]
    ys = []
    for i in range(len(x)):
        js = [j for j in range(i, i - 4, -1) if j >= 0]
        a = np.exp([(w["query"] @ x[i]) @ (w["key"] @ x[j]) / 4 + w["distance"][0][i - j] for j in js])
        h = x[i] + sum(s * (w["value"] @ x[j]) for s, j in zip(a / a.sum(), js, strict=True))
        ys.append(h + w["outer"] @ np.maximum(0, w["inner"] @ h + w["inner_bias"][0]))
    out = np.exp(w["classes"] @ np.mean(ys, 0) + w["classes_bias"][0])
    return out / out.sum()


class Recorder:
    """Calls every text positive, notes the texts it gets in a file, and fails where one is in the batch."""

    labels = ("positive", "neutral", "negative")

    def __init__(self, path):
        self.path = path

    def predict(self, given):
        with open(self.path, "a") as notes:
            notes.writelines(f"{t}\n" for t in given)
        if "fail" in given:
            raise RuntimeError("no luck")
        return np.array([[2.0, 1.0, 0.0]] * len(given))


def result(i, col, model, scores, when, error=None):
    return (i, col, model, scores, error, dt.datetime(2021, 1, 1) + dt.timedelta(minutes=when))


def test_upsert_latest_result_and_both_or_neither(spark):
    posts = spark.createDataFrame([
        ("p1", "t", "b", "a", 1, dt.datetime(2021, 1, 1), None, None, None, None),
        ("p2", "t", "b", "a", 1, dt.datetime(2021, 1, 1), "neutral", "neutral", "neutral", "neutral"),
    ], schemas.POSTS)
    pos, neg, tie = (0.1, 0.2, 0.7), (0.6, 0.3, 0.1), (0.4, 0.2, 0.4)
    results = spark.createDataFrame([
        result("p1", "title", "vader", neg, 1), result("p1", "title", "vader", pos, 2),
        result("p1", "title", "roberta", tie, 1),
        result("p1", "post_text", "vader", pos, 1), result("p1", "post_text", "roberta", None, 1, "timeout"),
        result("p2", "title", "vader", pos, 1), result("p2", "title", "roberta", pos, 3),
        result("p2", "title", "roberta", None, 3, "worker lost"),
        result("p9", "title", "vader", pos, 1), result("p1", "body", "vader", pos, 1),
    ], schemas.SCORE_RESULTS)
    got = {r.id: r for r in scoring.upsert_post_scores(posts, results).collect()}
    assert (got["p1"].vader_score_title, got["p1"].roberta_score_title) == ("positive", "neutral")
    assert got["p1"].vader_score_post_text is None and got["p1"].roberta_score_post_text is None
    assert got["p2"].vader_score_title == "neutral" and got["p2"].roberta_score_title == "neutral"
    assert set(got) == {"p1", "p2"}
    failed = {(r.id, r.text_column, r.model, r.error) for r in scoring.failed_results(results).collect()}
    assert failed == {("p1", "post_text", "roberta", "timeout"), ("p2", "title", "roberta", "worker lost")}
