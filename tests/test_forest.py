"""Per-series forest: determinism, sane predictions, agreement with brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandseries.functions.forest import fit_forest, fit_tree, predict_forest, predict_tree
from demandseries.operators import forecast, features
from demandseries.operators.series import DATE, KEY, VALUE


def brute_force_stump(X, y, min_leaf):
    """Best single split by trying every feature and threshold."""
    best = (-1, None, np.inf)
    for f in range(X.shape[1]):
        for t in np.unique(X[:, f])[:-1]:
            left = X[:, f] <= t
            if left.sum() < min_leaf or (~left).sum() < min_leaf:
                continue
            sse = ((y[left] - y[left].mean()) ** 2).sum() + ((y[~left] - y[~left].mean()) ** 2).sum()
            if sse < best[2] - 1e-9:
                best = (f, t, sse)
    return best


def test_root_split_matches_brute_force():
    rng = np.random.default_rng(3)
    X = rng.integers(0, 20, (60, 3)).astype(float)
    y = 3 * X[:, 1] + rng.normal(0, 1, 60)
    tree = fit_tree(X, y, rng, max_features=3, min_leaf=5)
    f, t, _ = brute_force_stump(X, y, 5)
    assert tree[0][0] == f
    # Split point lies between the brute-force threshold and the next value.
    nxt = np.unique(X[:, f])[np.unique(X[:, f]) > t][0]
    assert t < tree[1][0] < nxt


def test_leaves_respect_min_leaf_and_fit_training_mean():
    rng = np.random.default_rng(4)
    X = rng.normal(size=(200, 4))
    y = X[:, 0] * 10 + rng.normal(size=200)
    tree = fit_tree(X, y, rng, max_features=2, min_leaf=5)
    leaf_of = np.zeros(len(X), dtype=int)
    feat, thr, left, right, value = tree
    for i, row in enumerate(X):
        node = 0
        while feat[node] >= 0:
            node = left[node] if row[feat[node]] <= thr[node] else right[node]
        leaf_of[i] = node
    counts = np.bincount(leaf_of)
    assert counts[counts > 0].min() >= 5
    assert np.allclose(predict_tree(tree, X).mean(), y.mean())


def test_forest_is_deterministic_for_a_seed():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(120, 9))
    y = X.sum(axis=1)
    a = predict_forest(fit_forest(X, y, 10, 3, 5, seed=7), X[:5])
    b = predict_forest(fit_forest(X, y, 10, 3, 5, seed=7), X[:5])
    assert np.array_equal(a, b)


def test_per_key_forest_on_spark(spark):
    rng = np.random.default_rng(6)
    rows = []
    for key, level in (("a", 100.0), ("b", 5000.0)):
        for i in range(80):
            rows.append((key, pd.Timestamp("2012-01-01").date() + pd.Timedelta(days=i),
                         float(level + rng.integers(1, 20))))
    daily = spark.createDataFrame(rows, f"{KEY} string, {DATE} date, {VALUE} double")
    split = features.split_last(features.add_target(features.add_lags(daily)))
    out = forecast.forest_per_key(split, {"n_trees": 5})
    first = sorted(out.collect())
    assert len(first) == 20
    assert first == sorted(forecast.forest_per_key(split, {"n_trees": 5}).collect())
    for r in first:
        level = 100.0 if r[KEY] == "a" else 5000.0
        assert level < r["y_forest"] < level + 20


def test_pooled_importance_finds_the_planted_lag(spark):
    # Made-up series for the test: the target depends on lag_3 only.
    rng = np.random.default_rng(7)
    rows = []
    for key in ("a", "b"):
        for d in range(120):
            feats = rng.normal(size=len(features.FEATURES)).tolist()
            y = 10.0 * feats[features.FEATURES.index("lag_3")]
            rows.append((key, pd.Timestamp("2015-01-01").date() + pd.Timedelta(days=d),
                         *feats, y, d >= 110))
    cols = [KEY, DATE, *features.FEATURES, "y", "is_test"]
    split = spark.createDataFrame(rows, cols)
    got = forecast.pooled_feature_importance(split, num_trees=10, max_depth=4).collect()
    assert len(got) == len(features.FEATURES)
    assert abs(sum(r["importance"] for r in got) - 1.0) < 1e-9
    assert got[0]["feature"] == "lag_3" and got[0]["rank"] == 1
