"""The training-data operators against brute force, round trips and odd rows (all texts are made up)."""

import base64
import collections
import glob
import hashlib
import os
import random
import re
import sys
import time
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import bpe, merkle, mixing, near_duplicates, pii, quality, repeats, rolling, search, sharding, toxicity
from tickerpulse.worker import thrifty

SCHEMA = "doc_id long, text string, lang string, source string, size string, label int"


def make(spark, texts, sources=("a",)):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], "other", i % 2) for i, t in enumerate(texts)], SCHEMA)


def words(n, seed, vocabulary=300):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \n ", "one", "one", "two words", "éè \U0001F680　x", "long " * 5000]


def test_shards_are_even_and_numbered(spark):
    rows = sharding.assign_shards(make(spark, ODD + [words(5 + i % 90, i) for i in range(600)]), 4).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(rows) == 608 and len(sizes) == 4 and max(sizes) - min(sizes) < 0.35 * max(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert sharding.assign_shards(make(spark, ["x"]).limit(0), 4).count() == 0


def test_full_shards_pass_arcs_on():
    placed = sharding.place_arcs(dict.fromkeys(range(0, sharding.ARCS, 64), 1), 5, 0.01)
    assert max(collections.Counter(placed.values()).values()) <= 1.01 * 1024 / 5 + 1


def test_mix_takes_its_targets(spark):
    docs = make(spark, [None, "", *(words(1 + i % 30, i) for i in range(400))], ("a", "b", None, "c"))
    rows = mixing.mix_sources(docs, [5, 2, 1]).collect()
    total, taken = collections.defaultdict(float), collections.Counter()
    for r in rows:
        total[r.source_size] = r.target
        taken[r.source_size] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    assert all(abs(taken[s] - t) <= 1 for s, t in total.items())
    assert sum(total.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(rows) == sorted(mixing.mix_sources(docs, [5, 2, 1]).collect())


def test_fingerprints_locate_edits():
    text = "First. Second.\nThird. Fourth.\n\nFifth."
    edited = text.replace("Fourth", "Other")
    a, b = merkle.fingerprint(text), merkle.fingerprint(edited)
    assert merkle.likeness(a, a) == 1 and 0.5 < merkle.likeness(a, b) < 1
    assert merkle.differing_leaves(a, b) == [3]
    assert merkle.likeness(merkle.fingerprint(""), a) == 0


def test_fingerprints_tell_where_sentences_end():
    x, y = "x" * merkle.LEAF_CHARS, "y" * merkle.LEAF_CHARS
    a, b = merkle.fingerprint(f"{x}{y}. z"), merkle.fingerprint(f"{x}. {y}z")
    assert merkle.likeness(a, b) < 1
    a, b = merkle.fingerprint(f"{x}{y}. {x}"), merkle.fingerprint(f"{x}. {y}{x}")
    assert merkle.likeness(a, b) < 1


def test_tokens_are_those_of_tiktoken_and_decode(spark):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path) as lines:
        tokens = bpe.read_ranks(list(lines))
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" \n\tab'sé1. ", k=60)) for _ in range(300)] + ["it's  a   gap \n \n end "]
    rows = {r.doc_id: r for r in bpe.encode_texts(make(spark, texts), path).collect()}
    decoded = {r.doc_id: r.text for r in bpe.decode_texts(bpe.encode_texts(make(spark, texts), path).drop("text"), path).collect()}
    digests = {r.doc_id: r for r in bpe.round_trip(make(spark, texts), path).collect()}
    for i, t in enumerate(texts):
        assert rows[i].token_ids == reference.encode_ordinary(t or "")
        assert decoded[i] == (t or "")
        assert digests[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_white_space_at_the_end_is_one_pre_token():
    codec = bpe.Codec(bpe.serialised_model([*(bytes([b]) for b in range(256)), b"\n "]))
    assert np.frombuffer(codec.encode("end.\n "), "<u4").tolist() == [*b"end.", 256]


def test_a_worker_gives_back_free_memory():
    texts = pa.array(["made up for this test " * 50] * 8_000)

    def process_mb() -> float:
        with open("/proc/self/statm") as sizes:
            resident, shared = map(int, sizes.read().split()[1:3])
        return (resident - shared) * os.sysconf("SC_PAGE_SIZE") / 1e6

    def copies(batches):
        for batch in batches:
            several = [batch.take(pa.array(range(len(batch)))) for _ in range(12)]
            yield pa.RecordBatch.from_arrays([several[-1].column(0).slice(0, 1)], ["text"])

    before = process_mb()
    collections.deque(thrifty(copies)(iter([pa.RecordBatch.from_arrays([texts], ["text"])] * 2)), maxlen=0)
    assert process_mb() - before < 30


def test_rows_for_joins_are_those_that_may_be_listed(spark):
    size = near_duplicates.Listed.SLOTS
    ids = spark.createDataFrame([(i,) for i in (0, 5, 63, 64, size - 1, -3, 5)], "id long")
    rows = [0, 5, 6, 62, 63, 64, 127, size - 1, size, size + 5, size + 6, -3, -4, size - 3, 5]
    found = near_duplicates.those_listed(spark.createDataFrame([(i, str(i)) for i in rows], "id long, grams string"), ids)
    listed = near_duplicates.Listed(ids).only(pa.RecordBatch.from_arrays([pa.array(rows)], ["id"]))
    assert found.columns == ["id", "grams"]
    assert sorted(r.id for r in found.collect()) == sorted(listed.column(0).to_pylist()) == sorted([0, 5, 5, 63, 64, size - 1, size, size + 5, -3, size - 3])


def test_words_are_remembered_for_one_task(spark, tmp_path):
    (tmp_path / "ranks").write_text("".join(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256)))
    with open(tmp_path / "ranks") as lines:
        name = f"codec {hashlib.sha256(bpe.serialised_model(bpe.read_ranks(list(lines)))).hexdigest()}"
    docs = make(spark, ["some words to encode"] * 50)
    assert bpe.encode_and_decode(docs, str(tmp_path / "ranks")).where("text = 'some words to encode'").count() == 50

    def held(batches):
        codec = sys.__dict__.get("_tickerpulse_kept", {}).get(name)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(codec.words) if codec else 0] * len(batch))], ["n"])

    assert docs.mapInArrow(held, "n long").where("n > 0").count() == 0


def test_search_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-5, 6, (300, 6)).tolist() + [[1, 1, 1, 1, 1, 1]] * 5
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6)]
    usable = search.whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1)
    found = collections.defaultdict(list)
    for r in search.top_k(usable.where("id % 20 = 0"), usable, 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 305, 20):
        scores = sorted(((i, int(np.dot(v, vectors[q]))) for i, v in enumerate(vectors) if i != q), key=lambda x: (-x[1], x[0]))
        assert found[q] == scores[:7]


def test_queries_score_a_group_of_candidates_together(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-60, 61, (1500, 32))
    vectors[700:1100] = vectors[7]
    rows = pd.DataFrame({"id": np.arange(1500), "v": list(vectors)})
    calls, products = [], search.products
    monkeypatch.setattr(search, "products", lambda *sides: calls.append(1) or products(*sides))
    found = search.best_of_block(rows[:300], rows, 20)
    assert len(calls) <= 2 * search.PIVOTS
    for q, best in found.groupby("query_id"):
        scores = sorted(((-int(x), i) for i, x in enumerate(vectors @ vectors[q]) if i != q))[:20]
        assert [(-s, i) for s, i in zip(best.score, best.vec_id, strict=True)] == scores


def test_search_takes_large_components_and_refuses_larger_scores(spark):
    def found(*vectors):
        vectors = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
        usable = search.whole_components(vectors, scale=1)
        return [(r.vec_id, r.score) for r in search.top_k(usable.where("id = 0"), usable, 1).collect()]

    assert found([2.0, 1.0], [2e15, 1.0], [float("inf"), 1.0]) == [(1, 4 * 10**15 + 1)]
    for large in (4e15, 1e300):
        with pytest.raises(Exception, match="fit into a long"):
            found([large, 1.0], [large, 1.0])


def test_pattern_spans_equal_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices("a1.@+- (", k=40))
        assert [s[:2] for s in pii.pattern_spans(text) if s[2] == "email"] == [m.span() for m in email.finditer(text)]


def test_personal_data_is_found_and_masked(spark):
    texts = [*ODD, "mail a.b@x.org or +1 (017) 555-7713, key token = \"" + "0a1b2c3d" * 5 + "\" v4.0", "call (017) 555-7713 today"]
    masked = {r.doc_id: r.text for r in pii.mask_texts(make(spark, texts)).collect()}
    assert masked[8] == 'mail <email> or <phone>, key token = "<secret>" v4.0'
    assert masked[9] == "call <phone> today" and [masked[i] for i in range(8)] == ODD


def test_toxicity_learns_stems_and_reads_clauses(spark):
    texts = [f"{words(20, i)}. You are a {'grobli' + 'abcdef'[i % 6] if i % 2 else 'friend'}. {words(9, -i)}" for i in range(400)]
    model = toxicity.learn(make(spark, texts))
    assert model.stems
    rows = {r.doc_id: r.score for r in toxicity.score_texts(make(spark, [None, "", "you grobliq", "w1 friend"]), model).collect()}
    assert rows[2] > 0.5 > rows[3] and rows[0] == rows[1] == rows[3]
    plain, negated, reported = (model.clause(c) for c in ("you are a groblia", "you are not a groblia", "they said you are a groblia"))
    assert plain > reported > negated


def test_threats_and_contractions():
    model = toxicity.Model({"idiot": 2.0})
    before, after, none = (model.clause(c) for c in ("i will kill you", "you kill", "kill the lights"))
    assert before > 0 and after > 0 and none == 0
    plain, *negated = (model.clause(f"you {c} an idiot") for c in ("are", "aren't", "aren’t", "are not"))
    assert plain > negated[0] == negated[1] == negated[2] > 0


def test_rare_insults_are_learned_and_copied_passages_are_not(spark):
    """16 of 1,000 toxic texts have an insult of their own, and 20 hold one passage (all made up)."""
    texts = [f"{words(9, i)} you {'zurpel' if i % 126 == 1 else 'grobli' if i % 2 else 'friend'} {words(9, -i)}" for i in range(2000)]
    for i in range(3, 43, 2):
        texts[i] += " a passage copied as a whole has kelmor well inside of its own words"
    stems = toxicity.learn(make(spark, texts)).stems
    assert {"zur", "gro"} <= stems.keys() and not any(s.startswith("kel") for s in stems)


def test_quality_prefers_text_like_the_trusted(spark):
    texts = [words(60, i) for i in range(200)] + ["%&$ ## " * 40, None, " \n"]
    docs = make(spark, texts)
    rows = {r.doc_id: r for r in quality.judge(docs, docs.where("doc_id < 150")).collect()}
    assert len(rows) == 203 and sum(rows[i].keep for i in range(200)) > 180
    assert not rows[200].keep and not rows[201].keep and rows[201].perplexity is None and rows[202].perplexity is None
    assert not any(r.keep for r in quality.judge(docs, docs.limit(0)).collect())
    assert quality.judge(docs.limit(0), docs).count() == 0


def test_quality_leaves_no_shuffle_files(spark):
    place = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp")

    def files():
        return {f for d in place.split(",") for f in glob.glob(f"{d}/**/shuffle_*.data", recursive=True)}

    docs, before = make(spark, [words(60, i) for i in range(50)]), files()
    quality.judge(docs, docs.where("doc_id < 40"))
    for _ in range(50):  # they are deleted in the background
        if not files() - before:
            break
        time.sleep(0.2)
    assert not files() - before


@pytest.mark.parametrize("slots", [1 << 15, quality.SLOTS])
def test_texts_are_picked_by_their_ids(spark, monkeypatch, slots):
    """Also those whose hash other ids share."""
    monkeypatch.setattr(quality, "SLOTS", slots)
    docs = make(spark, [f"t{i}" for i in range(9000)]).union(make(spark, ["again"])).union(make(spark, ["no id"]).withColumn("doc_id", F.lit(None)))
    ids = docs.where("doc_id % 3 = 0").select("doc_id").distinct()
    found = [r.text for r in quality.texts_of(docs, ids, "doc_id", "text").collect()]
    assert sorted(found) == sorted(["again", *(f"t{i}" for i in range(0, 9000, 3))])


@pytest.mark.parametrize("share", [1, 200, 1 << 19])
def test_perplexity_equals_the_plain_formula(spark, monkeypatch, share):
    """Whether n-grams are looked up in the broadcast, in the join or in both."""
    monkeypatch.setattr(quality, "SHARE", share)
    trusted = [words(50, i, 40) for i in range(30)]
    texts = [words(30, 77, 40), "w1 new W2 w3 new", "w5", "nothing known here"]
    pairs = collections.Counter(p for t in trusted for p in zip(["|", *t.split()], [*t.split(), "|"], strict=True))
    kinds = collections.Counter(b for _, b in pairs)

    def discounts(counts):
        n = [max(1, sum(c == i for c in counts.values())) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        return [0] + [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.05), (0.95, 1.9, 2.9)[i - 1]) for i in (1, 2, 3)]

    high, low = discounts(pairs), discounts(kinds)
    spare = sum(low[min(c, 3)] for c in kinds.values()) / len(pairs) / (len(kinds) + 1)

    def chance(a, b):
        lower = spare + (kinds[b] - low[min(kinds[b], 3)]) / len(pairs)
        after = {p: c for p, c in pairs.items() if p[0] == a}
        if not after:
            return lower
        rest = sum(high[min(c, 3)] for c in after.values())
        return (pairs[a, b] - high[min(pairs[a, b], 3)] + rest * lower) / sum(after.values())

    assert sum(chance("w1", b) for b in [*kinds, "new"]) == pytest.approx(1)
    rows = quality.perplexities(make(spark, texts), *quality.learn(make(spark, trusted).select("text"))).collect()
    for r in rows:
        w = texts[r.doc_id].lower().split()
        logs = [np.log(chance(a, b)) for a, b in zip(["|", *w], [*w, "|"], strict=True)]
        assert r.perplexity == pytest.approx(np.exp(-np.mean(logs)))


@pytest.mark.parametrize("bucket_bytes", [repeats.BUCKET_BYTES, 999])
def test_repeats_equal_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    shared = words(80, 1)
    texts = ODD + [words(40, 50 + i) + shared[i: 300 + i] + words(30, 90 + i) for i in range(12)] + [shared, shared, "ab" * 300]
    rows = {r.doc_id: r for r in repeats.remove_repeats(make(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i: i + 200] for d in data for i in range(len(d) - 199))
    for i, d in enumerate(data):
        gone = {k for s in range(len(d) - 199) if seen[d[s: s + 200]] > 1 for k in range(s, s + 200)}
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(d) if k not in gone)
        assert rows[i].n_removed == len(gone)


def test_a_bucket_answers_blocks_of_texts():
    names = [np.arange(1, 40, dtype=np.uint64) << np.uint64(40)] * 500
    dealt = repeats.dealt(np.arange(500), names, 4, 7).to_pandas()
    answers = pd.concat([repeats.answer(rows, 4, 7) for _, rows in dealt.groupby("bucket")])
    assert len(answers) <= 4 * 4
    marks = pd.concat([repeats.gather(rows) for _, rows in answers.groupby("block")])
    assert sorted(marks.id) == list(range(500))
    assert all(repeats.marked(names[0], m, 4).all() for m in marks.to_dict("records"))


def test_large_batches_are_described_in_parts():
    batch = pa.RecordBatch.from_arrays([pa.array(range(2500))], ["id"])
    parts = list(near_duplicates.few(iter([batch, batch.slice(0, 0)])))
    assert max(p.num_rows for p in parts) <= near_duplicates.TEXTS
    assert pa.Table.from_batches(parts).column(0).to_pylist() == list(range(2500))


def test_shingles_of_many_texts_take_little_room():
    texts = pa.array(["some words " * 1000] * 400)
    tracemalloc.start()
    try:
        assert sum(len(s) for s in near_duplicates.sets_of(texts, 5, rolling.Powers())) == 800
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.9), (5, 0.8)])
def test_groups_are_all_links_components(spark, length, threshold):
    rng = random.Random(5)
    texts = list(ODD)
    for base in range(6):
        for _ in range(25):
            copy = words(120, base).split()
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(120)] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", t or "")
        sets.append({tuple(w[i: i + length]) for i in range(len(w) - length + 1)} if len(w) >= length else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= threshold * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicates.group_near_duplicates(make(spark, texts), length, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_words_with_similar_fingerprints_are_not_shared(spark):
    """The last words' fingerprints have the same 40 upper and 6 lower bits, so 9 of 11 words look like 10 of 10."""
    docs = make(spark, [f"a b c d e f g h i {last}" for last in ("0c58672", "0aa9b69")]).coalesce(1)
    assert {r.component_id for r in near_duplicates.group_near_duplicates(docs, 1, 0.9).collect()} == {0, 1}
