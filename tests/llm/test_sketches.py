"""Sketches of shingle sets never rule out a pair that is similar enough."""

import numpy as np
import pytest

from leasebook.llm.near_duplicates import may_be_similar, sketch


@pytest.mark.parametrize("size", [1, 2, 5, 40, 300, 5000])
def test_sketches_keep_every_similar_pair_and_drop_unrelated_ones(size):
    random = np.random.default_rng(size)
    left = np.unique(random.integers(0, 2**63, size, dtype=np.uint64))
    for kept in np.linspace(0, 1, 11):
        for added in (0, size // 10, size, 3 * size):
            right = np.unique(np.append(left[:int(size * kept)], random.integers(0, 2**63, added, dtype=np.uint64)))
            if not len(right):
                continue
            both = len(np.intersect1d(left, right))
            percent = 100 * both // (len(left) + len(right) - both)
            for least in {percent, percent // 2, 0}:
                assert may_be_similar(sketch(left), sketch(right), least)
                assert may_be_similar(sketch(right), sketch(left), least)
    if size >= 40:
        other = np.unique(random.integers(0, 2**63, size, dtype=np.uint64))
        assert not may_be_similar(sketch(left), sketch(other), 40)
