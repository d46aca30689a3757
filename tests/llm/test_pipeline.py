"""Each stage of the pipeline on a few made-up documents with odd rows."""

import os
import shutil

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "ab"[i % 2] if i % 5 else None, None) for i, t in enumerate(texts)], COLUMNS)


def prose(n, seed):
    return " ".join(f"word{(i * seed + i * i) % 997}" for i in range(n))


def test_toxic_documents_go(spark, odd):
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    toxic, clean = ({r.doc_id for r in labels.where(f"toxic = {x}").collect()} for x in (1, 0))
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, odd).collect()}
    # a small table teaches few stems, so some toxic documents are missed
    assert len(kept & toxic) < 0.5 * len(toxic) and len(kept & clean) > 0.95 * len(clean)


def test_one_near_duplicate_stays(spark, odd):
    texts = [prose(300, 3), prose(300, 3) + " more", prose(300, 5), None, "", None]
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), odd).collect()}
    assert kept == {0, 2, 3, 4, 5}


def test_personal_data_is_masked(spark, odd):
    texts = ["write to a.b@x.org today", "nothing here", None]
    rows = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, documents(spark, texts), odd).collect()}
    assert (rows[0].text, rows[0].n_chars) == ("write to <email> today", 22) and rows[1].text == texts[1] and len(rows) == 3


def test_mixing_repeats_no_document_more_than_twice(spark, odd):
    rows = corpus_pipeline.mix_to_weights(spark, documents(spark, [prose(50, i) for i in range(60)]), odd).groupBy("doc_id").count().collect()
    assert rows and max(r["count"] for r in rows) <= 2


def test_tokens_decode_to_the_text(spark, odd):
    texts = [prose(40, 3), "é 日本 \n\n x ", None, ""]
    rows = {r.doc_id: r for r in corpus_pipeline.encode(spark, documents(spark, texts), odd).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], texts[1], "", ""]
    assert rows[2].token_ids == [] and rows[0].token_ids


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_no_documents(spark, odd, stage):
    assert stage(spark, documents(spark, ["x"]).limit(0), odd).count() == 0


def test_all_stages(spark, odd, tmp_path):
    for name in ("documents", "labels"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), tmp_path)
    rows = corpus_pipeline.run(spark, str(tmp_path))
    assert rows.count() > 0 and {"doc_id", "text", "token_ids"} <= {*rows.columns}
