"""Sums over neighbours for many permutations at once."""

import numpy as np

from walkscape.operators import permutation


def test_summed_products_equal_plain_sums():
    random = np.random.default_rng(3)
    values, at = random.random((700, 5)), random.integers(0, 700, (8, 2500))
    plain = [(v[at[0]] * v[at[1:]].sum(axis=0)).sum() for v in values.T]
    assert np.allclose(permutation.summed_products(values, at), plain, rtol=1e-12)
