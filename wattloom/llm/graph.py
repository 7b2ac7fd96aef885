"""Per-shard directed nearest-neighbour graph with robust pruning (Subramanya et al., NeurIPS 2019).

Points are inserted in batches of increasing size. A greedy search finds each point's candidate
neighbours, and pruning keeps the nearest ones not already covered by a selected neighbour. Search
and pruning are vectorised over the whole batch.

The graph is built on Euclidean distances after a sphere inversion, which makes the high-norm
vectors that dominate inner products neighbours of each other (Zhou et al., NeurIPS 2019). Vectors
of equal norm keep their relative distances. Queries then traverse the graph by inner product.
"""

from dataclasses import dataclass

import numpy as np

from wattloom.llm.arrays import concat_ranges

_BATCH_SIZE = 256
_ENTRY_POINTS = 64
_EXPANDED_PER_STEP = 4
_TRIAL_QUERIES = 32


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction and search parameters.

    An edge to ``p`` is pruned if a selected neighbour is ``relaxation`` times closer to ``p``.
    The beam width starts at ``search_beam`` and is increased if it misses the target ``recall``.
    """

    degree: int = 32
    relaxation: float = 1.2
    build_beam: int = 48
    search_beam: int = 96
    recall: float = 0.96


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build each vector's adjacency list, padded with -1. The vectors must be in random order."""
    scaled = vectors / np.abs(vectors).max()
    points = (scaled / (_squared_norms(scaled) + 1e-24)[:, None]).astype(np.float32)
    # Add a coordinate so that maximising the inner product minimises the Euclidean distance.
    index_points = np.column_stack((points, -_squared_norms(points) / 2))
    query_points = np.pad(points, ((0, 0), (0, 1)), constant_values=1)
    # Reserve extra slots for reverse edges so that nodes rarely need to be pruned again.
    edges = np.full((len(points), settings.degree * 3 // 2), -1, np.int32)
    num_nodes = 1
    while num_nodes < len(points):
        new_nodes = np.arange(
            num_nodes,
            min(num_nodes + min(num_nodes // 4 + 1, _BATCH_SIZE), len(points)),
        )
        entry_points = np.arange(min(num_nodes, _ENTRY_POINTS))
        candidates = _beam_search(
            index_points,
            edges,
            entry_points,
            query_points[new_nodes],
            settings.build_beam,
        )
        # Long-range edges to entry points let searches escape dense clusters.
        long_range = np.broadcast_to(
            entry_points[:8], (len(new_nodes), min(num_nodes, 8))
        )
        neighbours = robust_prune(
            points, new_nodes, np.hstack((candidates, long_range)), settings
        )
        edges[new_nodes, : settings.degree] = neighbours
        _add_reverse_edges(points, edges, new_nodes, settings)
        num_nodes += len(new_nodes)
    return edges


def search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's approximate top ``beam_width`` nodes by inner product, padded with -1."""
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    max_abs = np.abs(queries).max(axis=1, keepdims=True)
    scaled_queries = (queries / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
    top_norm_nodes = np.argsort(-_squared_norms(points), kind="stable")[:_ENTRY_POINTS]
    entry_points = np.union1d(np.arange(len(top_norm_nodes)), top_norm_nodes)
    batches = (
        scaled_queries[i : i + _BATCH_SIZE]
        for i in range(0, len(scaled_queries), _BATCH_SIZE)
    )
    return np.vstack(
        [
            _beam_search(points, edges, entry_points, batch, beam_width)
            for batch in batches
        ]
    )


def tune_beam_width(
    vectors: np.ndarray, edges: np.ndarray, k: int, settings: GraphSettings
) -> int:
    """Double the beam width until recall@k against an exact search reaches the target.

    The last vectors serve as queries and are held out of the graph so their edges cannot
    inflate recall.
    """
    beam_width = max(settings.search_beam, 2 * k)
    num_indexed = len(vectors) - _TRIAL_QUERIES
    if beam_width >= num_indexed:
        return beam_width
    indexed, queries = np.split(vectors, [num_indexed])
    edges = np.where(edges < num_indexed, edges, -1)[:num_indexed]
    exact_top_k = np.argpartition(-queries @ indexed.T, k)[:, :k]
    while beam_width < num_indexed:
        if (
            np.mean(
                [
                    *map(
                        np.isin,
                        exact_top_k,
                        search(indexed, edges, queries, beam_width),
                    )
                ]
            )
            >= settings.recall
        ):
            break
        beam_width *= 2
    return beam_width


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours from its row of candidates, where -1 is padding.

    A strict pass selects edges in diverse directions; a relaxed pass fills the remaining slots.
    """
    offsets = points[candidates] - points[nodes, None]
    gram = offsets @ offsets.mT
    sq_dists = np.einsum("bcc->bc", gram)
    rows = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.intp)
    pending_dists = np.where(
        (candidates >= 0) & (candidates != nodes[:, None]), sq_dists, np.inf
    )
    dists_to_selected = np.full_like(pending_dists, np.inf)
    neighbours = np.full((len(nodes), settings.degree), -1, np.int32)
    for factor in (1, settings.relaxation**2):
        while True:
            eligible_dists = np.where(
                factor * dists_to_selected >= pending_dists, pending_dists, np.inf
            )
            nearest = eligible_dists.argmin(axis=1)
            active = np.flatnonzero(
                np.isfinite(eligible_dists[rows, nearest]) & (degrees < settings.degree)
            )
            if not len(active):
                break
            nearest = nearest[active]
            neighbours[active, degrees[active]] = selected = candidates[active, nearest]
            degrees[active] += 1
            pending_dists[active] = np.where(
                candidates[active] == selected[:, None], np.inf, pending_dists[active]
            )
            pair_dists = (
                sq_dists[active]
                + sq_dists[active, nearest, None]
                - 2 * gram[active, nearest]
            )
            dists_to_selected[active] = np.minimum(
                dists_to_selected[active], pair_dists
            )
    return neighbours


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", vectors, vectors)


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add the reverse of every new edge, and prune nodes whose adjacency lists overflow."""
    neighbours = edges[new_nodes]
    rows, slots = np.nonzero(neighbours >= 0)
    order = np.argsort(neighbours[rows, slots], kind="stable")
    targets, counts = np.unique(neighbours[rows, slots], return_counts=True)
    capacity = edges.shape[1]
    degrees = (edges[targets] >= 0).sum(axis=1)
    merged = np.pad(edges[targets], ((0, 0), (0, counts.max())), constant_values=-1)
    merged[
        np.repeat(np.arange(len(targets)), counts), concat_ranges(degrees, counts)
    ] = new_nodes[rows[order]]
    edges[targets] = merged[:, :capacity]

    overflow_idx = np.flatnonzero(degrees + counts > capacity)
    overflow_idx = overflow_idx[np.argsort((degrees + counts)[overflow_idx])]
    for start in range(0, len(overflow_idx), _BATCH_SIZE):
        batch = overflow_idx[start : start + _BATCH_SIZE]
        candidates = merged[batch, : (degrees + counts)[batch].max()]
        edges[targets[batch]] = -1
        pruned = robust_prune(points, targets[batch], candidates, settings)
        edges[targets[batch], : settings.degree] = pruned


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Expand each query's best open nodes until its top ``beam_width`` nodes are all expanded."""
    num_queries = len(queries)
    stride = len(points) + 1
    # Each row ends in an always-visited sentinel, which the next row's -1 padding indexes into.
    visited = np.zeros((num_queries, stride), bool)
    visited[:, entry_points] = visited[:, -1] = True
    visited = visited.ravel()
    nodes = np.pad(
        np.tile(entry_points, (num_queries, 1)),
        ((0, 0), (0, beam_width)),
        constant_values=-1,
    )
    scores = np.pad(
        queries @ points[entry_points].T,
        ((0, 0), (0, beam_width)),
        constant_values=-np.inf,
    )
    is_open, active, results = (
        nodes >= 0,
        np.arange(num_queries),
        np.empty((num_queries, beam_width), np.int32),
    )
    while True:
        top_idx = np.argsort(-scores, axis=1)[:, :beam_width]
        nodes, scores, is_open = (
            np.take_along_axis(a, top_idx, 1) for a in (nodes, scores, is_open)
        )
        has_open = is_open.any(axis=1)
        results[active[~has_open]] = nodes[~has_open]
        if not has_open.any():
            return results
        active, nodes, scores, is_open = (
            a[has_open] for a in (active, nodes, scores, is_open)
        )

        rows, discovered = np.arange(len(active)), []
        # Expand more nodes per step for wider beams to avoid extra sorts.
        for _ in range(max(_EXPANDED_PER_STEP, beam_width // 24)):
            first_open = is_open.argmax(axis=1)
            neighbours = edges[nodes[rows, first_open]]
            flat_idx = active[:, None] * stride + neighbours
            discovered.append(np.where(visited[flat_idx], -1, neighbours))
            visited[flat_idx], is_open[rows, first_open] = True, False
        new_nodes = np.hstack(discovered)
        row_idx, col_idx = np.nonzero(new_nodes >= 0)
        new_scores = np.full(new_nodes.shape, -np.inf, np.float32)
        new_scores[row_idx, col_idx] = np.einsum(
            "nd,nd->n",
            points.take(new_nodes[row_idx, col_idx], 0),
            queries.take(active[row_idx], 0),
        )
        nodes, scores = np.hstack((nodes, new_nodes)), np.hstack((scores, new_scores))
        is_open = np.hstack((is_open, new_nodes >= 0))
