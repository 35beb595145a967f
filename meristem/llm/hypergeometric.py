"""Randomly allocate items to fixed-size bins using only per-category counts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class BinAllocation(NamedTuple):
    """Per-category item counts allocated to earlier bins (``before``) and this bin (``counts``)."""

    bin: int
    before: np.ndarray
    counts: np.ndarray


def sample_hypergeometric(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` items without replacement and return the count per category.

    NumPy's multivariate hypergeometric sampler is limited to a billion items, so this uses repeated
    Bernoulli sampling. A draw that is too large becomes the new pool; otherwise all its items are
    accepted. The selection probability is independent of category, so every subset remains equally
    likely.
    """
    pool = np.asarray(counts, np.int64)
    sample = np.zeros_like(pool)
    while size:
        draw = rng.binomial(pool, size / pool.sum())
        if draw.sum() > size:
            pool = draw
        else:
            sample = sample + draw
            pool = pool - draw
            size = size - draw.sum()
    return sample


def allocate_to_bins(
    counts: np.ndarray, edges: np.ndarray, bin_range: range, seed: int
) -> Iterator[BinAllocation]:
    """Allocate all items uniformly at random and yield the allocations for ``bin_range``.

    Bin ``i`` holds ``edges[i + 1] - edges[i]`` items. Each node of a binary tree over the bins
    splits its items between its children with one draw, seeded by its position in the tree. Tasks
    can therefore traverse to their own bins independently and get consistent results without
    holding the full allocation in memory.
    """

    def traverse(
        low: int, high: int, offsets: np.ndarray, pool: np.ndarray
    ) -> Iterator[BinAllocation]:
        if high <= bin_range.start or low >= bin_range.stop:
            return
        if high - low == 1:
            yield BinAllocation(low, offsets, pool)
            return
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        left_counts = sample_hypergeometric(pool, edges[middle] - edges[low], rng)
        yield from traverse(low, middle, offsets, left_counts)
        yield from traverse(middle, high, offsets + left_counts, pool - left_counts)

    pool = np.asarray(counts, np.int64)
    return traverse(0, len(edges) - 1, np.zeros_like(pool), pool)


def split_evenly(total: int, n_parts: int) -> np.ndarray:
    """Split ``total`` into ``n_parts`` sizes that differ by at most one, largest first."""
    return total // n_parts + (np.arange(n_parts) < total % n_parts)
