"""Tests that similarity-weighted sums between panels, computed without the full similarity matrix, are exact."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.test_nearest_patients import jaccard, make_random_sets
from wardlab.operators import similarity_products


def panel(sets):
    return pa.table({"concepts": pa.array(map(sorted, sets), pa.list_(pa.int64()))})


@pytest.mark.parametrize(
    "common_share", [0, 0.03, 1], ids=["all common", "some common", "none common"]
)
@pytest.mark.parametrize("block_size", [3, 16, 100])
def test_weighted_sums_are_exact_for_overlap_counts_at_bit_width_limits(
    monkeypatch, common_share, block_size
):
    monkeypatch.setattr(similarity_products, "COMMON_SHARE", common_share)
    monkeypatch.setattr(similarity_products, "STRIP_CELLS", 100)
    nested_sets = [
        set(range(size))
        for size in (1, 1, 7, 7, 8, 63, 63, 63, 63, 64, 255, 256, 4095, 4096)
    ]
    random_sets = list(make_random_sets(50).values())
    rng = np.random.default_rng(0)
    left = nested_sets + random_sets[:20] + [{-(2**62)}]
    right = random_sets[20:] + nested_sets
    values = [rng.normal(size=(len(side), 5)) for side in (left, right)]
    cross_sim, self_sim = (
        np.array([[jaccard(a, b) for b in side] for a in left])
        for side in (right, left)
    )
    np.fill_diagonal(self_sim, 0)
    sums = similarity_products.compute_weighted_sums(
        [panel(left), panel(right)], values, block_size
    )
    sums += similarity_products.compute_weighted_sums(
        [panel(left)], values[:1], block_size
    )
    for actual, expected in zip(
        sums,
        [cross_sim @ values[1], cross_sim.T @ values[0], self_sim @ values[0]],
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
    assert not sums[0][-1].any() and not sums[2][-1].any()
