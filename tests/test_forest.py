"""The forest's trees against a plain search, and its model after saving and loading."""

import numpy as np
from test_models import FEATURES

from turnstile.plans import forest


def test_a_tree_takes_the_best_split_and_ends_in_single_values():
    rng = np.random.default_rng(4)
    codes = np.array([rng.integers(0, k, 300) for k in (40, 9, 12, 200)]).astype(np.int32)
    y, times = 50.0 * codes[0] + 900 * (codes[2] == 5) + rng.integers(0, 99, 300), rng.integers(1, 4, 300)
    nodes = forest.grow(codes, y, times, 2, 30)
    _, at = np.unique(codes, axis=1, return_inverse=True)
    means = np.bincount(at, times * y) / np.bincount(at, times)
    assert np.allclose(forest.leaf_values(nodes, codes, 2), means[at], atol=1e-4)

    def left_over(k, cut):
        side = codes[k] <= cut if k < 2 else codes[k] == cut
        return sum((times[s] * (y[s] - np.average(y[s], weights=times[s])) ** 2).sum() for s in (side, ~side) if s.any())

    assert (nodes[0][0], nodes[1][0]) == min(((k, c) for k in range(4) for c in np.unique(codes[k])), key=lambda x: left_over(*x))
    assert len(forest.grow(codes, y, times, 2, 3)[0]) <= 15


def test_sums_per_code_are_the_same_for_few_and_for_many_possible_codes():
    rng = np.random.default_rng(5)
    key, times, total = rng.integers(0, 90, 200), rng.integers(1, 4, 200), rng.integers(-50, 50, 200).astype(float)
    few, many = (forest._tally(key, n, times, total) for n in (90, 10**6))
    assert all(np.array_equal(a, b) for a, b in zip(few, many))
    assert list(few[0]) == sorted(set(key)) and few[1].sum() == times.sum() and few[2].sum() == total.sum()
