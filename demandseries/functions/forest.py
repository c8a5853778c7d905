"""A small regression forest for fitting one model per series inside a task.

Per-series forests are trained by ``applyInPandas``: Spark groups the rows of
one series (at most one calendar of days) into one task and this helper fits
bagged regression trees on them with NumPy. Trees grow until leaves hold fewer
than ``2 * min_leaf`` rows or are pure; each split looks at ``max_features``
randomly drawn features (more if those are constant) and cuts halfway between
neighbouring values at the largest drop of squared error.
"""

from __future__ import annotations

import zlib

import numpy as np


def _best_split(X, y, features, max_features, min_leaf):
    """Best (feature, threshold) over the first ``max_features`` non-constant
    features in ``features`` order; (-1, 0) when no split is allowed."""
    n = len(y)
    order = np.argsort(X[:, features], axis=0, kind="mergesort")
    xs = np.take_along_axis(X[:, features], order, axis=0)
    varying = np.flatnonzero(xs[0] != xs[-1])[:max_features]
    if len(varying) == 0:
        return -1, 0.0
    xs = xs[:, varying]
    left = np.cumsum(y[order[:, varying]], axis=0)[:-1]
    nl = np.arange(1, n)[:, None]
    nr = n - nl
    valid = (nl >= min_leaf) & (nr >= min_leaf) & (xs[1:] > xs[:-1])
    if not valid.any():
        return -1, 0.0
    total = y.sum()
    score = np.where(valid, left * left / nl + (total - left) ** 2 / nr, -np.inf)
    flat = int(np.argmax(score))
    i, j = divmod(flat, score.shape[1])
    return int(features[varying[j]]), 0.5 * (xs[i, j] + xs[i + 1, j])


def fit_tree(X, y, rng, max_features: int, min_leaf: int, max_depth: float = float("inf")):
    """One regression tree as flat arrays (feature, threshold, left, right, value)."""
    feat, thr, left, right, value = [], [], [], [], []
    stack = [(np.arange(len(y)), -1, False, 0)]
    while stack:
        idx, parent, is_right, depth = stack.pop()
        node = len(feat)
        if parent >= 0:
            (right if is_right else left)[parent] = node
        ys = y[idx]
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(float(ys.mean()))
        if len(idx) < 2 * min_leaf or np.ptp(ys) == 0.0 or depth >= max_depth:
            continue
        order = rng.permutation(X.shape[1])
        f, t = _best_split(X[idx], ys, order, max_features, min_leaf)
        if f < 0:
            continue
        feat[node], thr[node] = f, t
        go_left = X[idx, f] <= t
        stack.append((idx[~go_left], node, True, depth + 1))
        stack.append((idx[go_left], node, False, depth + 1))
    return (np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(value))


def predict_tree(tree, X):
    feat, thr, left, right, value = tree
    node = np.zeros(len(X), dtype=np.int64)
    active = feat[node] >= 0
    while active.any():
        f = feat[node[active]]
        go_left = X[active, f] <= thr[node[active]]
        node[active] = np.where(go_left, left[node[active]], right[node[active]])
        active = feat[node] >= 0
    return value[node]


def series_seed(seed: int, *parts) -> int:
    """A stable seed per series (same key and seed give the same forest)."""
    text = "|".join(str(p) for p in parts)
    return (zlib.crc32(text.encode("utf-8")) ^ (seed * 2654435761)) & 0xFFFFFFFF


def fit_forest(X, y, n_trees: int = 50, max_features: int = 3, min_leaf: int = 5,
               seed: int = 2, bootstrap: bool = True):
    rng = np.random.default_rng(seed)
    n = len(y)
    trees = []
    for _ in range(n_trees):
        idx = rng.integers(0, n, n) if bootstrap else np.arange(n)
        trees.append(fit_tree(X[idx], y[idx], rng, max_features, min_leaf))
    return trees


def predict_forest(trees, X):
    return np.mean([predict_tree(t, X) for t in trees], axis=0)


def boosted_prediction(X, y, X_new, n_trees: int = 100, max_depth: int = 3, rate: float = 0.1):
    """Predictions of successive small trees, each fitted to what the ones before it leave over."""
    rng = np.random.default_rng(0)  # all features take part in each split, so nothing is left to chance
    fitted, predicted = np.full(len(y), y.mean()), np.full(len(X_new), y.mean())
    for _ in range(n_trees):
        tree = fit_tree(X, y - fitted, rng, X.shape[1], 1, max_depth)
        fitted += rate * predict_tree(tree, X)
        predicted += rate * predict_tree(tree, X_new)
    return predicted
