"""Cover trees over the unit vectors in a single task, and dual-tree range search on them."""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.llm.batches import sizes_to_offsets, segment_indices

# Exceeds the rounding error of any distance. Bounds are only trusted beyond this margin.
DISTANCE_TOLERANCE = 1e-6

# Node pairs with at least this many child pairs get a dedicated matrix multiplication.
_LARGE_PAIR_THRESHOLD = 256
_VALUES_PER_STEP = 1 << 20


def chord_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """Cover tree with level radii 1, 1/2, 1/4 and so on, skipping levels that split nothing.

    Node ``n`` holds ``points[starts[n]:stops[n]]``. The first is its centre, and all lie within
    ``radii[n]`` of it. Child centres include the parent's centre, are separated by more than
    their level's radius, and cover the parent's points within that radius. Node 0 is the root.
    A leaf holds one point and is its own only child. ``ids`` and ``copies`` are aligned with
    ``points``.
    """

    points: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, ids: np.ndarray, copies: np.ndarray
    ) -> "CoverTree":
        """Build the tree top-down. Requires at least one point."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        node_info = []
        for node, (start, stop) in enumerate(spans):
            if stop - start == 1:
                node_info.append((0.0, node, 1))
                continue
            radius, child_order, child_sizes = _split_node(points[order[start:stop]])
            order[start:stop] = order[start:stop][child_order]
            node_info.append((radius, len(spans), len(child_sizes)))
            offsets = (start + sizes_to_offsets(child_sizes)).tolist()
            spans.extend(zip(offsets, offsets[1:]))
        node_arrays = map(np.array, (*zip(*spans), *zip(*node_info)))
        return cls(points[order], ids[order], copies[order], *node_arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree produced by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree so it can be built once and shuffled to every task that needs it."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centre of each node."""
        return self.points[self.starts[nodes]]

    def children(self, node: int) -> np.ndarray:
        """Return the indices of a node's children."""
        return self.first_children[node] + np.arange(self.child_counts[node])


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple]:
    """Yield aligned arrays of left and right nodes whose point pairs all meet the threshold.

    Each point pair with cosine similarity of at least ``threshold`` is in exactly one node pair.
    A node pair is pruned if its centre distance exceeds the threshold distance plus both radii,
    accepted if it is below the threshold distance minus both radii, and otherwise expanded into
    its child pairs. Two leaves are compared directly by cosine similarity.
    """
    max_distance = chord_distance(threshold)

    def visit(left_nodes: np.ndarray, right_nodes: np.ndarray) -> Iterator[tuple]:
        for left_idx, right_idx, cosines in _child_pairs(
            left, right, left_nodes, right_nodes
        ):
            gap, margin = (
                chord_distance(cosines) - max_distance,
                left.radii[left_idx] + right.radii[right_idx] + DISTANCE_TOLERANCE,
            )
            candidates = np.nonzero(gap <= margin)
            left_idx, right_idx = (
                np.broadcast_to(nodes, gap.shape)[candidates]
                for nodes in (left_idx, right_idx)
            )
            is_leaf_pair = (left.child_counts[left_idx] == 1) & (
                right.child_counts[right_idx] == 1
            )
            is_match = np.where(
                is_leaf_pair,
                cosines[candidates] >= threshold,
                gap[candidates] <= -margin[candidates],
            )
            yield left_idx[is_match], right_idx[is_match]
            yield from visit(
                left_idx[~is_match & ~is_leaf_pair],
                right_idx[~is_match & ~is_leaf_pair],
            )

    return visit(np.zeros(1, int), np.zeros(1, int))


def _split_node(points: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a node's radius, its point indices sorted by child (centre first), and child sizes."""
    max_cosines = points @ points[0]
    radius = float(chord_distance(max_cosines[1:].min()))
    if radius < DISTANCE_TOLERANCE:
        return radius, np.arange(len(points)), np.ones(len(points), int)
    level_radius = 2.0 ** (math.ceil(math.log2(radius)) - 1)
    assignments = np.zeros(len(points), int)
    num_children = 1
    max_cosines[0] = np.inf
    while num_children == 1 or chord_distance(max_cosines.min()) > level_radius:
        furthest = max_cosines.argmin()
        cosines = points @ points[furthest]
        cosines[furthest] = np.inf
        assignments[cosines > max_cosines] = num_children
        max_cosines = np.maximum(max_cosines, cosines)
        num_children = num_children + 1
    return radius, np.lexsort((-max_cosines, assignments)), np.bincount(assignments)


def _child_pairs(
    left: CoverTree, right: CoverTree, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> Iterator[tuple]:
    """Yield child pairs and the cosine similarities of their centres, in bounded batches."""
    is_large = (
        left.child_counts[left_nodes] * right.child_counts[right_nodes]
        >= _LARGE_PAIR_THRESHOLD
    )
    for left_node, right_node in zip(left_nodes[is_large], right_nodes[is_large]):
        left_idx = left.children(left_node)
        right_idx = right.children(right_node)
        right_centres = right.centres(right_idx).T
        for chunk in np.array_split(
            left_idx, math.ceil(len(left_idx) * len(right_idx) / _VALUES_PER_STEP)
        ):
            yield chunk[:, None], right_idx, left.centres(chunk) @ right_centres

    left_nodes = left_nodes[~is_large]
    right_nodes = right_nodes[~is_large]
    pair_counts = left.child_counts[left_nodes] * right.child_counts[right_nodes]
    steps = (
        sizes_to_offsets(pair_counts)[:-1] * left.points.shape[1] // _VALUES_PER_STEP
    )
    for step in np.unique(steps):
        chunk = slice(*np.searchsorted(steps, [step, step + 1]))
        pair_idx, positions = segment_indices(pair_counts[chunk])
        rows, columns = np.divmod(
            positions, right.child_counts[right_nodes[chunk]][pair_idx]
        )
        left_idx = left.first_children[left_nodes[chunk]][pair_idx] + rows
        right_idx = right.first_children[right_nodes[chunk]][pair_idx] + columns
        yield left_idx, right_idx, np.einsum(
            "ij,ij->i", left.centres(left_idx), right.centres(right_idx)
        )
