"""Tests for the nearest-neighbour search within a single task."""

import tracemalloc

import numpy as np

from shoalkit.operators.neighbours import kdtree
from tests import brute_force as brute


def test_binary_features_do_not_cause_quadratic_memory_usage():
    rng = np.random.default_rng(0)
    x = np.hstack([rng.random((8000, 2)) < 0.45, rng.normal(0, 0.01, (8000, 2))])
    tracemalloc.start()
    try:
        kdtree.BlockIndex(x, 5).nearest(x)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * 2**20


def test_early_candidate_pruning_preserves_ties(monkeypatch):
    monkeypatch.setattr(kdtree, "CANDIDATE_PAIRS", 0)
    rng = np.random.default_rng(0)
    x = rng.permutation(
        np.unique(rng.integers([2, 14, 14, 14], size=(2000, 4)), axis=0)
    ) * [50.0, 1, 1, 1]
    np.testing.assert_equal(kdtree.BlockIndex(x, 9).nearest(x), brute.neighbours(x, 9))


def test_leaf_is_prepared_once_across_query_batches(monkeypatch):
    monkeypatch.setattr(kdtree, "SHORTLIST_PAIRS", 500)
    x = (8 * np.random.default_rng(0).normal(size=(2100, 8))).round()
    expected = brute.neighbours(x, 5)
    index = kdtree.BlockIndex(x, 5)
    row_counts = []
    column_stack = np.column_stack

    def column_stack_spy(columns):
        row_counts.append(len(columns[0]))
        return column_stack(columns)

    monkeypatch.setattr(np, "column_stack", column_stack_spy)
    np.testing.assert_equal(index.nearest(x), expected)
    assert sum(row_counts) <= len(x)
