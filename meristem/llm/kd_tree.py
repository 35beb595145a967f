"""KD-tree for best-first maximum inner product search over one shard of integer vectors.

The tree is complete and array-backed: node ``n`` has children ``2n + 1`` and ``2n + 2``.
All arithmetic is on integers, so bounds and ties are exact.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit on dimensions times the largest squared component, so that bounds cannot overflow int64.
_MAX_MAGNITUDE = 2**60

# (score, -id), so that better hits compare greater and ties go to the smaller id.
Hit = tuple[int, int]


class KdTree(NamedTuple):
    """Stores ``ids`` and ``points`` in leaf order. The other arrays have one entry per node."""

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    largest_squares: np.ndarray
    smallest_ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Build a tree with tight bounding boxes, splitting at the median of the widest axis."""
        depth = ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.arange(len(ids))
        squared_norms = (points * points).sum(axis=1)
        spans, node_stats = [(0, len(ids))], []
        for node in range(2 ** (depth + 1) - 1):
            start, end = spans[node]
            indices = order[start:end]
            node_points = points[indices]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            node_stats.append(
                (low, high, squared_norms[indices].max(), ids[indices].min())
            )
            if node < 2**depth - 1:
                indices[:] = indices[
                    np.lexsort([ids[indices], node_points[:, (high - low).argmax()]])
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order], points[order], np.array(spans), *map(np.array, zip(*node_stats))
        )

    def search(
        self, query: np.ndarray, k: int, threshold: Hit, exclude_id: int | None
    ) -> list[Hit]:
        """Return the top ``k`` hits above ``threshold``, pruning with the k-th best hit so far."""
        upper_bounds = list(
            zip(self._bounds(query).tolist(), (-self.smallest_ids).tolist())
        )
        first_leaf = len(upper_bounds) // 2
        frontier = [(0, 0, 0)]
        top_hits = []
        while frontier:
            *_, node = heapq.heappop(frontier)
            if upper_bounds[node] <= threshold:
                break
            if node < first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(
                        frontier,
                        (-upper_bounds[child][0], -upper_bounds[child][1], child),
                    )
                continue
            leaf = slice(*self.spans[node])
            scores = self.points[leaf] @ query
            candidates = np.flatnonzero(scores >= threshold[0])
            if len(candidates):
                hits = zip(
                    scores[candidates].tolist(), (-self.ids[leaf][candidates]).tolist()
                )
                top_hits += [
                    hit for hit in hits if hit > threshold and -hit[1] != exclude_id
                ]
                top_hits = heapq.nlargest(k, top_hits)
                threshold = top_hits[-1] if len(top_hits) == k else threshold
        return top_hits

    def _bounds(self, query: np.ndarray) -> np.ndarray:
        """Compute an upper bound on the scores of each node's points.

        Takes the minimum of two bounds. One is the score of the bounding box's best corner. The
        other uses the distance to the box, since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, and is
        tighter for vectors of equal norm.
        """
        corner_bound = self.highs @ np.maximum(query, 0) + self.lows @ np.minimum(
            query, 0
        )
        deltas = np.clip(query, self.lows, self.highs) - query
        distance_bound = (
            query @ query + self.largest_squares - np.einsum("ij,ij->i", deltas, deltas)
        )
        return np.minimum(corner_bound, distance_bound // 2)


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack integer lists as rows, zero-padded or truncated to ``width`` (default: the longest)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_abs = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    if matrix.shape[1] * max_abs**2 > _MAX_MAGNITUDE:
        raise OverflowError(
            f"scores of vectors with a component of {max_abs} may exceed 64 bits"
        )
    return matrix[:, :width]
