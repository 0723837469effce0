"""Path-dependent TreeSHAP against brute-force Shapley values on small made-up trees."""

from __future__ import annotations

import itertools
import math

import numpy as np

from churnkit.operators import shap
from churnkit.operators.shap import Tree, shap_matrix


def small_tree() -> Tree:
    # node: 0 split f0<=0.5 -> 1, 2; 1 split f1<=1.5 -> 3, 4; 2 split f0<=2.5 -> 5, 6; 4 split f2<=0 -> 7, 8
    left = np.array([1, 3, 5, -1, 7, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, 8, -1, -1, -1, -1])
    feature = np.array([0, 1, 0, -1, 2, -1, -1, -1, -1])
    threshold = np.array([0.5, 1.5, 2.5, 0, 0.0, 0, 0, 0, 0])
    value = np.array([0, 0, 0, 1.0, 0, -2.0, 3.0, 0.5, -1.5])
    cover = np.array([100, 60, 40, 35, 25, 10, 30, 15, 10], dtype=float)
    return Tree(left, right, feature, threshold, value, cover, 0.7)


def cond_expectation(tree: Tree, x, known: set, j=0) -> float:
    if tree.left[j] < 0:
        return tree.value[j]
    f = tree.feature[j]
    if f in known:
        nxt = tree.left[j] if x[f] <= tree.threshold[j] else tree.right[j]
        return cond_expectation(tree, x, known, nxt)
    lc, rc = tree.left[j], tree.right[j]
    return (tree.cover[lc] * cond_expectation(tree, x, known, lc)
            + tree.cover[rc] * cond_expectation(tree, x, known, rc)) / tree.cover[j]


def brute_shapley(tree: Tree, x, m: int) -> np.ndarray:
    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (cond_expectation(tree, x, set(s) | {i}) - cond_expectation(tree, x, set(s)))
    return phi


def test_tree_shap_equals_brute_force_and_sums_to_log_odds():
    tree = small_tree()
    X = np.array([[0.0, 1.0, -1.0, 5.0], [1.0, 3.0, 1.0, 0.0], [3.0, 0.0, 0.0, 0.0], [0.3, 2.0, 0.5, 1.0]])
    phi, base = shap_matrix(X, [tree], margin_scale=2.0)
    for r in range(len(X)):
        expected = 2.0 * tree.weight * brute_shapley(tree, X[r], X.shape[1])
        assert np.allclose(phi[r], expected, atol=1e-12)
        full = 2.0 * tree.weight * cond_expectation(tree, X[r], set(range(X.shape[1])))
        assert math.isclose(base + phi[r].sum(), full, abs_tol=1e-12)
    assert np.all(phi[:, 3] == 0)
    assert math.isclose(base, 2.0 * 0.7 * (35 * 1.0 + 10 * -2.0 + 30 * 3.0 + 15 * 0.5 + 10 * -1.5) / 100)


def test_a_tree_is_worked_out_once_for_all_batches(monkeypatch):
    tree, sizes = small_tree(), []
    direct = shap.tree_shap
    monkeypatch.setattr(shap, "tree_shap", lambda goes_left, t, rows: sizes.append(rows) or direct(goes_left, t, rows))
    batches = np.random.default_rng(1).uniform(-1, 4, (3, 500, 4))
    looked_up = [shap_matrix(X, [tree])[0] for X in batches]
    assert sizes == [2**4]
    monkeypatch.setattr(shap, "TABLE_SPLITS", 0)
    for X, found in zip(batches, looked_up):
        assert np.array_equal(found, shap_matrix(X, [tree])[0])
