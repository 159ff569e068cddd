"""The whole corpus pipeline on a small corpus with a known case for every stage.

All texts and keys here are made up for the tests.
"""

import random
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from meridian.llm import token_ids

WORDS = [a + b for a in ("ra", "to", "mel", "sin", "dor", "ka") for b in ("ne", "lu", "pat", "gor", "mi")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture()
def run(spark):
    def make(texts, items):
        folder = tempfile.mkdtemp(prefix="corpus-")
        rows = [(i, t, "en", "web", len(t or "")) for i, t in texts]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        return corpus_pipeline.run(spark, folder)
    return make


def test_each_stage_does_its_part(run):
    item, key = prose(50, 25), "q7Zp2Xv9Lk4Tn8Wb3Rd6"
    texts = [(1, prose(1)), (2, prose(1) + " end"), (3, "too short"), (4, None), (5, f"{prose(5)} {item} {prose(6)}"),
             (6, f"{prose(7)} {key} {prose(8)}"), (7, prose(9, 6000))]
    rows = run(texts, [(0, item)]).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(token_ids.default_tokenizer())
    expected = {1: prose(1), 6: f"{prose(7)} [token removed] {prose(8)}", 7: prose(9, 6000)}
    assert {r.doc_id for r in rows} == set(expected)
    for doc_id, text in expected.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [corpus_pipeline.END_OF_TEXT]
        assert all(len(r.ids) == 4 * r.length and r.offset + r.length <= 4096 for r in pieces)


def test_an_empty_corpus_gives_no_sequences(run):
    assert run([], []).count() == 0
