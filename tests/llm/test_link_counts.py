"""Counts of similar sets against a comparison of all pairs, on made-up sets around a common one."""

from __future__ import annotations

import time

import numpy as np
import pytest

from quarry.llm.link_counts import count_similar


def near_sets(draw, count, most_changed):
    root = np.arange(400, dtype=np.uint64)
    sets = []
    for i in range(count):
        gone = draw.choice(400, draw.integers(0, most_changed + 1), replace=False)
        new = 1000 + draw.choice(60, draw.integers(0, min(most_changed, 60) + 1), replace=False)
        sets.append(np.concatenate([np.delete(root, gone), new, [10_000 + i]]).astype(np.uint64))
    return root, sets


@pytest.mark.parametrize("cut", [0, 1, 25])
@pytest.mark.parametrize("most_changed", [3, 40, 120])
def test_counts_equal_all_pairs(cut, most_changed):
    draw = np.random.default_rng(most_changed + cut)
    root, sets = near_sets(draw, 60, most_changed)
    size, copies = np.array([len(s) for s in sets]), draw.integers(1, 5, len(sets))
    for percent in (80, 85):
        want = np.zeros(len(sets), np.int64)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                shared = len(np.intersect1d(a, b))
                if i != j and (not cut or (i < cut) != (j < cut)) and 100 * shared >= percent * (len(a) + len(b) - shared):
                    want[i] += copies[j]
        got = count_similar([np.setxor1d(root, s) for s in sets], size, copies, percent, cut)
        assert got.tolist() == want.tolist()


def test_time_grows_with_the_number_of_near_copies():
    def seconds(count):
        root, sets = near_sets(np.random.default_rng(1), count, 3)
        differences, size = [np.setxor1d(root, s) for s in sets], np.array([len(s) for s in sets])
        start = time.process_time()
        assert count_similar(differences, size, np.ones(count, np.int64), 85).tolist() == [count - 1] * count
        return time.process_time() - start

    assert seconds(40_000) < 20 * seconds(5_000)
