"""Spelling variants against a comparison of all pairs.

All words here are made up for the tests.
"""

import itertools
import random
import re
from collections import Counter

import pytest

from meridian.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_forms(counts, ratio=10):
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: best[w] if w in best and counts[best[w]] >= ratio * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (counts[w], form[w], counts.get(form[w]), len(near[w]), root(w)) for w in counts}


@pytest.mark.parametrize("group", [8192, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP", group)  # small groups are split into slices
    rng, counts = random.Random(1), {}
    for stem in ("ababab", "abcdéfgh", "zzzzzzzz", "intern" * 12, "b", "ab"):
        for _ in range(60):
            w = list(stem)
            for _ in range(rng.randrange(3)):
                k = rng.randrange(len(w) + 1)
                w[k:k + rng.randrange(2)] = rng.choice(["", "a", "b", "é", "ÿ"])
            counts["".join(w)] = rng.choice([2, 3, 30, 400, 5000])
    counts.pop("", None)
    rows = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.n, r.form, r.form_n, r.n_near, r.root) for r in rows} == expected_forms(counts)


def test_words_are_counted_over_all_texts(documents):
    texts = ["Internet INTERNET's internet,naïveté ÀÉ×÷ÿÿÿ", None, "", "\n", "x" * 70000 + "1internet", "shorter日本語letters"]
    docs = documents(*enumerate(texts), (9, "Internet"))
    expected = Counter()
    for t in [*texts, "Internet"]:
        for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            w = re.sub("[A-Z]+", lambda m: m[0].lower(), w)
            expected[w] += len(w) >= 7
    counted = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert counted == {w: n for w, n in expected.items() if n}
    none = spelling.word_counts(docs.limit(0))
    assert none.count() == 0 and spelling.group_variants(none).count() == 0
