"""Token counts against the library that the model file belongs to."""

import os
import random

import pytest
import sentencepiece

from tickerpulse.llm.token_counts import MergeCounter, count_document_tokens, count_tokens


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(model_file):
    r = random.Random(3)
    with open(model_file, "rb") as file:
        counter = MergeCounter(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    characters = [*map(chr, range(32, 127)), *"\t\n\0▁   éß日本語ﬁ\xa0🙂‍́", "<s>", "</s>", "<unk>", "<0x0A>"]
    for _ in range(5000):
        text = "".join(r.choice(characters) if r.random() < 0.4 else r.choice(" etaonirsh▁") for _ in range(r.randint(0, 60)))
        assert counter.count(text) == len(library.encode(text)), text
    text = "never a space " * 3 + "abcdefg" * 20_000
    assert counter.count(text) == len(library.encode(text))


def test_odd_rows(spark, model_file):
    rows = [(1, None, 5), (1, "", 5), (None, "Hello world", 5), (2, "é" * 9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = [tuple(r) for r in count_tokens(df, model_file, limit=2).collect()]
    assert got[:2] == [(1, 0, 0, False)] * 2 and got[2] == (None, 11, 2, False) and got[3][1] == 18 and got[3][3]
    assert count_tokens(df.limit(0), model_file).count() == 0


def test_documents(spark, odd, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted((r.doc_id or 0, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in texts)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_document_tokens(spark, odd).collect()) == expected
