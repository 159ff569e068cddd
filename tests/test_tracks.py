import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from meridian.plans import tracks


def test_ridge_matches_closed_form(spark, sf001):
    f = tracks.feature_table(spark, sf001)
    train = f.where("split = 'train'").collect()
    X = np.array([r.features.toArray() for r in train])
    y = np.array([r.popularity for r in train])
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ yc)
    b = y.mean() - X.mean(0) @ w
    test = f.where("split = 'test'").orderBy(tracks.KEY).collect()
    want = np.array([r.features.toArray() @ w + b for r in test])
    got = {r.unnamed_0: r.prediction for r in tracks.regress_ridge(spark, sf001).collect()}
    have = np.array([got[r.unnamed_0] for r in test])
    assert np.allclose(have, want, rtol=0, atol=1e-6)


def test_ridge_is_exact_with_thousands_of_artists(spark):
    rng = np.random.default_rng(5)
    n, artists = 6000, 4200
    rows = [(i, "train" if i < 5500 else "test", f"g{i % 7}", f"a{i % artists if i < 5900 else i}",
             float(rng.integers(100)), *(rng.random(11) * 10.0 ** rng.integers(0, 5)).tolist(), 1.0) for i in range(n)]
    names = [tracks.KEY, "split", *tracks.CATEGORICAL, tracks.LABEL, *tracks.NUMERIC_FEATURES]
    table = spark.createDataFrame(rows, names)
    got = dict(tracks.ridge_regress(table.where("split = 'train'"), table.where("split = 'test'"), tracks.KEY,
                                    tracks.LABEL, tracks.NUMERIC_FEATURES, *tracks.CATEGORICAL).collect())
    X = np.zeros((n, 12 + 7 + artists))
    X[:, :12] = [r[5:] for r in rows]
    for i, r in enumerate(rows):
        X[i, 12 + i % 7] = 1
        if i < 5900:
            X[i, 19 + i % artists] = 1
    y = np.array([r[4] for r in rows[:5500]])
    Xc = X[:5500] - X[:5500].mean(0)
    w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ (y - y.mean()))
    want = (X[5500:] - X[:5500].mean(0)) @ w + y.mean()
    assert np.allclose([got[i] for i in range(5500, n)], want, rtol=0, atol=1e-6)


def test_assemble_layout(spark, sf0001):
    rows = tracks.assemble_features(spark, sf0001).collect()
    sizes = {r.size for r in rows}
    assert len(sizes) == 1
    for r in rows:
        assert list(r.idx) == sorted(r.idx) and len(r.idx) == len(r.val)
        assert all(v != 0 for v in r.val) and all(0 <= i < r.size for i in r.idx)


def test_genre_exclude_keeps_nulls(spark, sf001):
    out = tracks.genre_exclude(spark, sf001)
    assert out.where(F.col("genre").isin(*tracks.EXCLUDED_GENRES)).count() == 0
    raw = tracks.tracks(spark, sf001)
    assert out.where(F.col("genre").isNull()).count() == raw.where(F.col("genre").isNull()).count()
