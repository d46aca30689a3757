"""Influence of authors against a plain solution of its equations."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tickerpulse.operators import influence
from tickerpulse.plans import studies
from tickerpulse.sources.tables import Tables


def solved(answers, texts):
    """author -> (answers received, answered by, influence)."""
    owners = defaultdict(set)
    for parent, author in texts:
        owners[parent].add(author)
    links = {(i, b, a) for i, parent, b in answers if i is not None for a in owners[parent] if parent is not None
             if a != b and not {a, b} & {None, "[deleted]"}}
    names = sorted({n for _, *pair in links for n in pair})
    w = np.zeros((len(names), len(names)))
    for _, b, a in links:
        w[names.index(b), names.index(a)] += 1
    given, n = w.sum(1, keepdims=True), len(names)
    passed = np.where(given > 0, w / np.maximum(given, 1), 1 / n if n else 0)
    values = np.linalg.solve(np.eye(n) - 0.85 * passed.T, np.full(n, 0.15 / n if n else 0))
    return {a: (w[:, i].sum(), (w[:, i] > 0).sum(), values[i]) for i, a in enumerate(names)}


def compare(rows, want):
    assert {r.author for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        received, by, value = want[r.author]
        assert (r.answers_received, r.answered_by) == (received, by)
        assert r.influence == pytest.approx(value, rel=1e-7)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_influence_solves_its_equations(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    raw = t.raw_comments.select("id", "parent_id", "author").collect()
    texts = [(f"t3_{r.id}", r.author) for r in t.posts.select("id", "author").collect() if r.id is not None]
    texts += [(f"t1_{r.id}", r.author) for r in t.comments.select("id", "author").collect() if r.id is not None]
    texts += [(f"t1_{r.id}", r.author) for r in raw if r.id is not None]
    compare(studies.author_influence(spark, base).collect(), solved([tuple(r) for r in raw], texts))


def test_circles_repeats_and_missing_authors(spark):
    # Made-up answers: two closed circles, one row fetched again, and authors that are deleted or missing.
    texts = [("t3_1", "ann"), ("t1_a", "bob"), ("t1_b", "cy"), ("t1_c", "dee"), ("t1_d", "eve"), ("t1_x", "[deleted]"), ("t1_y", None)]
    answers = [("a", "t3_1", "bob"), ("a", "t3_1", "bob"), ("e", "t1_a", "ann"), ("b", "t1_c", "cy"), ("c", "t1_d", "dee"),
               ("d", "t1_b", "eve"), ("f", "t3_1", "cy"), ("g", "t1_x", "ann"), ("h", "t1_y", "bob"), (None, "t3_1", "dee"),
               ("i", "t3_1", "ann"), ("j", None, "ann"), ("k", "t3_1", "[deleted]")]
    frames = spark.createDataFrame(answers, "id string, parent_id string, author string"), spark.createDataFrame(texts, "parent_id string, author string")
    compare(influence.author_influence(*frames).collect(), solved(answers, texts))
    assert influence.author_influence(*(f.limit(0) for f in frames)).collect() == []


def test_no_step_sends_the_authors_through_the_driver(spark, monkeypatch):
    answers = spark.createDataFrame([("a", "t3_1", "bob"), ("b", "t1_a", "ann")], "id string, parent_id string, author string")
    texts = spark.createDataFrame([("t3_1", "ann"), ("t1_a", "bob")], "parent_id string, author string")
    plans, save = [], DataFrameWriter.parquet

    def watched(self, path, *args, **options):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        save(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    monkeypatch.setattr(influence, "SETTLED", 9.0)
    result = influence.author_influence(answers, texts)
    plans.append(result._jdf.queryExecution().executedPlan().toString())
    steps = [p for p in plans if "array_append" in p or "influence" in p]
    assert len(steps) > influence.STEPS and not any("BroadcastHashJoin" in p for p in steps)
