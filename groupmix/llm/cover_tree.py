"""A cover tree over one block of vectors, and dual-tree maximum inner product search.

Every node has a centre, which is one of its points, and a radius that covers all of them. Its
children's centres cover it at a smaller scale and are separated by more than that scale. The first
child keeps its parent's centre (Beygelzimer, Kakade and Langford, 2006). The search traverses the
query and data trees together (Curtin and Ram, *Dual-tree fast exact max-kernel search*, 2014).
"""

import io
import math
from typing import NamedTuple

import numpy as np

from groupmix.llm.arrays import offsets, concat_ranges

# Distances concentrate in high dimensions, so halving the scale per level would give flat trees.
_SCALE_STEP = 1.1
_LEAF_POINTS = 128
_MATMUL_BATCH_POINTS = 2048

# Relative tolerance added to upper bounds, so that rounding error never prunes a tie.
BOUND_TOLERANCE = 1e-9

# Sentinel for a missing score, keyed by the Spark type name of the scores.
SCORE_SENTINELS = {"double": np.float64(-np.inf), "bigint": np.int64(1 - 2**63)}

# Integer scores are clipped to this magnitude.
MAX_SAFE_INTEGER = 2**63 - 2**32


class CoverTree(NamedTuple):
    """Points in tree order, with each node's centre, radius, point range and child range."""

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    first_point: np.ndarray
    n_points: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(content)))


def build_tree(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    order = np.argsort(ids)
    root = order[_euclidean_distances(points[order], points.mean(axis=0)).argmin()]
    nodes = [(root, 0, len(ids))]
    radii = []
    first_child = []
    n_children = []
    for centre, start, count in nodes:
        members = order[start : start + count]
        radii.append(_euclidean_distances(points[members], points[centre]).max())
        first_child.append(len(nodes))
        if count > _LEAF_POINTS and 0 < radii[-1] < np.inf:
            centre_index = int(np.argmax(members == centre))
            child_centres, assignments = farthest_first_traversal(
                points[members], centre_index, radii[-1] / _SCALE_STEP, count
            )
            sizes = np.bincount(assignments)
            nodes.extend(zip(members[child_centres], start + offsets(sizes), sizes))
            order[start : start + count] = members[
                np.argsort(assignments, kind="stable")
            ]
        n_children.append(len(nodes) - first_child[-1])
    centres, starts, counts = np.array(nodes).T
    node_arrays = map(np.array, (radii, starts, counts, first_child, n_children))
    return CoverTree(ids[order], points[order], points[centres], *node_arrays)


def farthest_first_traversal(
    points: np.ndarray, first_centre: int, scale: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Select up to ``max_centres`` centres, stopping once every point is within ``scale`` of one.

    Returns the centres' indices and each point's nearest-centre assignment.
    """
    centres = [first_centre]
    assignments = np.zeros(len(points), np.int64)
    min_distances = _euclidean_distances(points, points[first_centre])
    while len(centres) < max_centres and min_distances.max() > scale:
        centres.append(int(min_distances.argmax()))
        new_distances = _euclidean_distances(points, points[centres[-1]])
        assignments[new_distances < min_distances] = len(centres) - 1
        min_distances = np.minimum(min_distances, new_distances)
    return centres, assignments


class DualTreeSearch:
    """Find each query's top ``k`` inner products in one data tree, breaking ties by smaller id.

    ``floors`` holds, in tree order, a lower bound on each query's k-th best score, known from other
    data. Lower scores are not reported, and the search tightens the bounds as it runs. Scores have
    the same dtype as ``floors``.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        floors: np.ndarray,
        skip_self: bool,
    ):
        self.queries = queries
        self.data = data
        self.k = k
        self.skip_self = skip_self
        self.floors = floors.copy()
        is_integer = floors.dtype.kind == "i"
        self.no_score = SCORE_SENTINELS["bigint" if is_integer else "double"]
        self.scores = np.full((len(queries.ids), k), self.no_score)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.n_scored = 0
        self._norms = np.linalg.norm(data.centres, axis=1)
        norm_bounds = (
            np.linalg.norm(tree.centres[0]) + tree.radii[0] for tree in (queries, data)
        )
        self._doubles_would_round = is_integer and math.prod(norm_bounds) > 2**52
        # Duplicate points are sorted by id, so only the first k + 1 can ever be reported.
        capped_counts = np.minimum(data.n_points, k + 1)
        self._n_rivals = np.where(data.radii == 0, capped_counts, data.n_points)

    def run(self) -> "DualTreeSearch":
        """Traverse the query tree depth-first, tracking each node's candidate data nodes."""
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            node, candidates = stack.pop()
            candidates, bounds = self._descend(node, candidates)
            first_child, n_children = (
                self.queries.first_child[node],
                self.queries.n_children[node],
            )
            if not n_children:
                self._search_leaves(node, candidates, bounds)
            elif len(candidates):
                stack += [
                    (first_child + child, candidates) for child in range(n_children)
                ]
        return self

    def _descend(
        self, node: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune data nodes by a query node's minimum floor, and expand those at least as wide."""
        data = self.data
        centre = self.queries.centres[node]
        radius = self.queries.radii[node]
        norm = np.linalg.norm(centre)
        min_floor = self.floors[self._rows(node)].min()
        radius_threshold = radius if self.queries.n_children[node] else 0
        while True:
            max_norm_product = (norm + radius) * (
                self._norms[candidates] + data.radii[candidates]
            )
            bounds = data.centres[candidates] @ centre - norm * self._norms[candidates]
            bounds = np.maximum(
                bounds + max_norm_product * (1 + BOUND_TOLERANCE), -MAX_SAFE_INTEGER
            )
            candidates = candidates[bounds >= min_floor]
            bounds = bounds[bounds >= min_floor]
            should_expand = (data.n_children[candidates] > 0) & (
                data.radii[candidates] >= radius_threshold
            )
            if not should_expand.any():
                return candidates, bounds
            children = concat_ranges(
                data.first_child[candidates[should_expand]],
                data.n_children[candidates[should_expand]],
            )
            candidates = np.concatenate([candidates[~should_expand], children])

    def _search_leaves(self, node: int, leaves: np.ndarray, bounds: np.ndarray) -> None:
        """Score data leaves by descending upper bound until the floors prune the rest."""
        rows = self._rows(node)
        order = np.argsort(-bounds)
        while len(order := order[bounds[order] >= self.floors[rows].min()]):
            sizes = self._n_rivals[leaves[order]]
            n_leaves = np.searchsorted(np.cumsum(sizes), _MATMUL_BATCH_POINTS) + 1
            starts = self.data.first_point[leaves[order[:n_leaves]]]
            self._score(rows, concat_ranges(starts, sizes[:n_leaves]))
            order = order[n_leaves:]

    def _score(self, rows: slice, columns: np.ndarray) -> None:
        scores = self._products(self.queries.points[rows], self.data.points[columns].T)
        ids = self.data.ids[columns]
        self.n_scored += scores.size
        if self.skip_self:
            scores[self.queries.ids[rows, None] == ids] = self.no_score
        floors = self.floors[rows]
        if len(columns) > self.k and floors.min() == self.no_score:
            floors = np.maximum(
                floors, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        row, column = np.nonzero(scores >= floors[:, None])

        query_indices = np.concatenate([np.repeat(np.arange(len(scores)), self.k), row])
        all_scores = np.concatenate([self.scores[rows].ravel(), scores[row, column]])
        all_ids = np.concatenate([self.ids[rows].ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, query_indices))
        top_k = order[
            offsets(np.bincount(query_indices))[:-1, None] + np.arange(self.k)
        ]
        self.scores[rows], self.ids[rows] = all_scores[top_k], all_ids[top_k]
        self.floors[rows] = np.maximum(floors, self.scores[rows, -1])

    def _products(self, queries: np.ndarray, data: np.ndarray) -> np.ndarray:
        products = queries @ data
        if not self._doubles_would_round:
            return products.astype(self.scores.dtype, copy=False)
        clipped = np.clip(products, -MAX_SAFE_INTEGER, MAX_SAFE_INTEGER)
        exact = queries.astype(np.int64) @ data.astype(np.int64)
        return np.where(clipped == products, exact, clipped.astype(np.int64))

    def _rows(self, node: int) -> slice:
        start = self.queries.first_point[node]
        return slice(start, start + self.queries.n_points[node])


def _euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = points - centre
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
