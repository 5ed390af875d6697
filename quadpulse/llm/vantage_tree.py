"""A vantage-point tree for batched maximum inner product search (MIPS).

The tree is stored as a permutation of its vectors. A range longer than LEAF_SIZE is an internal
node: its vantage point, then the half within the node's radius, then the half outside it.

The inner product is not a metric. Adding one dimension gives all vectors in a tree the same norm,
so the largest product corresponds to the smallest distance (Bachrach et al., "Speeding Up the Xbox
Recommender System Using a Euclidean Transformation for Inner-Product Spaces", 2014).
"""

import numpy as np

from quadpulse.llm.arrays import iter_row_blocks
from quadpulse.llm.vectors import inner_products, l2_normalize

LEAF_SIZE = 128
# Tolerances for cosines and derived distances, so that rounding errors never affect the result.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-5
_MAX_PENDING_PAIRS = 1 << 20


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's row permutation and the node radii, indexed by vantage point position."""
    points = _project_to_sphere(vectors)
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    for start, end in _iter_nodes(0, len(vectors)):
        node_points = points[order[start:end]]
        # A point far from the centroid gives the widest spread of distances.
        vantage_idx = (node_points @ node_points.mean(axis=0)).argmin()
        distances = np.linalg.norm(node_points - node_points[vantage_idx], axis=1)
        distances[vantage_idx] = -1
        sort_idx = np.argsort(distances, kind="stable")
        order[start:end] = order[start:end][sort_idx]
        radii[start] = distances[sort_idx[_split_point(start, end) - start]]
    return order, radii


class TreeSearch:
    """Top-`k` tree search for a batch of queries, excluding each query's own id.

    The triangle inequality gives a lower bound on a subtree's distance, and thus an upper bound on
    its inner products. The subtree is pruned if neither bound can improve on the current k-th best
    by the factor `relax`, so a factor of 1 gives an exact search.
    """

    def __init__(self, ids, vectors, radii, query_ids, queries, k: int, relax: float):
        self._ids = ids
        self._vectors = vectors
        self._radii = radii
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._relax = relax
        self._points = _project_to_sphere(vectors)[:, :-1]
        self._directions = l2_normalize(queries)
        self._best_cosines = np.full((len(queries), k), -np.inf)
        self._pending: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.comparisons = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return query ids, vector ids and exact inner products."""
        all_query_idx = np.arange(len(self._queries))
        vantage_idx = np.array(
            [start for start, _ in _iter_nodes(0, len(self._ids))], np.int64
        )
        for block in iter_row_blocks(len(vantage_idx), len(all_query_idx)):
            self._compare(all_query_idx, vantage_idx[block])
        # Search each query's own leaf first to get a tight bound for pruning the others.
        for own_leaf in (True, False):
            self._visit(
                0, len(self._ids), all_query_idx, np.zeros(len(all_query_idx)), own_leaf
            )
        query_idx, vector_idx, scores = self._settle()
        return self._query_ids[query_idx], self._ids[vector_idx], scores

    def _visit(
        self,
        start: int,
        end: int,
        query_idx: np.ndarray,
        lower_bound: np.ndarray,
        own_leaf: bool,
    ):
        search_radius = 0 if own_leaf else self._reach(query_idx)
        in_range = lower_bound <= search_radius + _DISTANCE_SLACK
        query_idx = query_idx[in_range]
        lower_bound = lower_bound[in_range]
        if end - start <= LEAF_SIZE:
            self._compare(
                query_idx[(lower_bound <= _DISTANCE_SLACK) == own_leaf],
                np.arange(start, end),
            )
        elif len(query_idx):
            margin = (
                _cosine_to_distance(self._directions[query_idx] @ self._points[start])
                - self._radii[start]
            )
            middle = _split_point(start, end)
            self._visit(
                start + 1, middle, query_idx, np.maximum(lower_bound, margin), own_leaf
            )
            self._visit(
                middle, end, query_idx, np.maximum(lower_bound, -margin), own_leaf
            )

    def _reach(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's search radius, beyond which subtrees are pruned.

        If one vector has a very large norm, the rest are nearly equidistant from a query regardless
        of their inner products, so relaxing only the distance would prune the best of them too.
        """
        cosines = self._best_cosines[query_idx, 0]
        target_cosines = np.maximum(cosines * self._relax, cosines / self._relax)
        return np.maximum(
            _cosine_to_distance(cosines) / self._relax,
            _cosine_to_distance(target_cosines),
        )

    def _compare(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        """Update the top-k cosines (k-th best in column 0) and buffer the pairs that qualify."""
        cosines = self._directions[query_idx] @ self._points[vector_idx].T
        self.comparisons += cosines.size
        cosines[self._query_ids[query_idx, None] == self._ids[vector_idx]] = -np.inf
        merged = np.hstack([self._best_cosines[query_idx], cosines])
        merged.partition(len(vector_idx), axis=1)
        self._best_cosines[query_idx] = merged[:, len(vector_idx) :]
        rows, columns = np.nonzero(
            cosines > merged[:, [len(vector_idx)]] - _COSINE_SLACK
        )
        self._pending.append(
            (query_idx[rows], vector_idx[columns], cosines[rows, columns])
        )
        n_pending = sum(len(pending_idx) for pending_idx, _, _ in self._pending)
        if n_pending > self._best_cosines.size + _MAX_PENDING_PAIRS:
            self._settle()

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the top k buffered pairs per query by exact product, breaking ties by lowest id."""
        query_idx, vector_idx, cosines = map(np.concatenate, zip(*self._pending))
        candidates = np.flatnonzero(
            cosines > self._best_cosines[query_idx, 0] - _COSINE_SLACK
        )
        scores = inner_products(
            self._queries, self._vectors, query_idx[candidates], vector_idx[candidates]
        )
        sort_idx = np.lexsort(
            (self._ids[vector_idx[candidates]], -scores, query_idx[candidates])
        )
        sorted_query_idx = query_idx[candidates[sort_idx]]
        ranks = np.arange(len(sort_idx)) - np.searchsorted(
            sorted_query_idx, sorted_query_idx
        )
        top_k_idx = sort_idx[ranks < self._k]
        selected = candidates[top_k_idx]
        self._pending = [(query_idx[selected], vector_idx[selected], cosines[selected])]
        return query_idx[selected], vector_idx[selected], scores[top_k_idx]


def _iter_nodes(start: int, end: int):
    """Yield the (start, end) range of every internal node in preorder."""
    if end - start > LEAF_SIZE:
        middle = _split_point(start, end)
        yield start, end
        yield from _iter_nodes(start + 1, middle)
        yield from _iter_nodes(middle, end)


def _split_point(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
