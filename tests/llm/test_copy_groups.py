"""Copy groups, near-threshold search and signatures against brute force.

All texts here are made up for the tests.
"""

import itertools
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from meridian.llm import close_pairs, copy_groups, minhash

WORDS = [a + b for a in ("ra", "to", "mel", "sin", "dor", "ka") for b in ("ne", "lu", "pat", "gor", "mi", "é")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(base, seed, most):
    rng, words = random.Random(seed), base.split()
    for _ in range(rng.randrange(most)):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(999)}"
    return " ".join(words)


def expected_groups(texts):
    """Size, component and choice of every text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split(" ")
        words = [w for w in words if w.strip()]
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in range(6):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_groups_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(close_pairs, "SLICE", 7)  # small blocks cut the large group
    base, passage = prose(7, 300), prose(8, 60)
    texts = {i: edited(base, i, 16) for i in range(70)}
    texts |= {100 + i: f"{passage} {prose(100 + i, 20 + i)}" for i in range(30)}
    texts |= {200: "Only Three words", 201: "only three words", 202: "", 203: None, 204: " \n"}
    rows = copy_groups.group_copies(documents(*texts.items(), (5, texts[5]))).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected_groups(texts)


def test_no_documents_and_no_ids(documents):
    assert copy_groups.group_copies(documents((1, "a")).limit(0)).count() == 0
    rows = copy_groups.group_copies(documents((None, "one two three four five"), (3, "One two three four five")))
    assert {(r.doc_id, r.component_id, r.kept) for r in rows.collect()} == {(None, 3, False), (3, 3, True)}


def test_signatures_estimate_similarity_without_bias():
    rng = np.random.default_rng(1)
    for size in (8, 200):
        shared = int(0.8 * size)
        pairs = [(v[:size], np.concatenate([v[:shared], v[size:]]))
                 for v in (rng.integers(0, 1 << 63, 2 * size - shared, dtype=np.uint64) for _ in range(300))]
        sets = [np.sort(s) for pair in pairs for s in pair]
        signed = minhash.signatures(np.concatenate(sets), np.arange(len(sets) + 1) * size)
        agree = (signed[::2] == signed[1::2]).mean(axis=1)
        truth = shared / (2 * size - shared)
        assert abs(agree.mean() - truth) < 0.01
        # Independent hash functions would scatter this much; dependent ranks scatter less.
        assert agree.std() < 1.05 * (truth * (1 - truth) / minhash.PLACES) ** 0.5


def test_a_signature_equals_the_plain_definition():
    shingles = np.sort(np.random.default_rng(2).integers(0, 1 << 63, 3, dtype=np.uint64))
    one = [minhash.signatures(s[None], np.array([0, 1]))[0] for s in shingles]
    # One shingle deals every rank out once, and a set keeps the least offer of its members.
    assert all(sorted(int(v) >> 32 for v in s) == list(range(minhash.PLACES)) for s in one)
    assert (minhash.signatures(shingles, np.array([0, 3]))[0] == np.minimum.reduce(one)).all()


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for size in (3, 90, 5000):
        values = rng.integers(0, 1 << 63, size + size // 3 + 1, dtype=np.uint64)
        one, two = (np.frombuffer(close_pairs.sketch(v, size), np.uint8) for v in (values[:size], values[-size:]))
        assert np.bitwise_count(one ^ two).sum() <= 2 * (len(values) - size)


def test_close_pairs_of_two_labels_only(spark):
    sets = {1: range(100), 2: range(5, 105), 3: range(3, 103), 4: range(60, 160)}
    rows = [(k, len(v), close_pairs.sketch(np.array(v, np.uint64), len(v)), 0) for k, v in sets.items()]
    sketched = spark.createDataFrame(pd.DataFrame(rows, columns=["key", "n", "sketch", "unsketched"]))
    entries = spark.createDataFrame([(9, k, label) for k, label in ((1, 1), (2, 1), (3, 3), (4, 4))],
                                    "bucket long, key long, label long")
    found = close_pairs.close_pairs(entries, sketched, 80).orderBy("a", "b").collect()
    assert [tuple(r) for r in found] == [(1, 3), (2, 3)]
    assert close_pairs.close_pairs(entries.where(F.lit(False)), sketched, 80).count() == 0
