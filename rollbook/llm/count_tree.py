"""An R-tree over count vectors that generates candidate pairs for set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group.
Two sets cannot share more tokens in a group than the smaller of their counts, so the sum of the
element-wise minima is an upper bound on their overlap. Applied to the upper corner of a node's
bounding box, the same sum bounds the overlap with every set in that subtree (Zhang, Li, Wang,
Zhang, Xing and Yuan, "An efficient framework for exact set similarity search using tree structure
indexes", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rollbook.llm.arrays import lengths_to_segment_ids

LEAF_POINTS = 16
FANOUT = 8

# Using few tokens per group keeps unrelated sets of equal size far enough apart to be pruned.
TOKENS_PER_GROUP = 4
MAX_GROUPS = 1024


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one count vector for each segment of hashed tokens delimited by ``offsets``."""
    lengths = np.diff(offsets)
    n_groups = int(np.clip(lengths.mean() // TOKENS_PER_GROUP, 1, MAX_GROUPS))
    bins = lengths_to_segment_ids(lengths) * n_groups + tokens % n_groups
    return (
        np.bincount(bins, minlength=len(lengths) * n_groups)
        .astype("i4")
        .reshape(-1, n_groups)
    )


def is_similar(
    overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray, percent: int
) -> np.ndarray:
    """Return whether the set sizes and overlap give a Jaccard similarity of ``percent`` or more."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


class CountTree:
    """An R-tree node, bulk-loaded by splitting its points along the widest dimension."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        self.points = points
        self.sizes = sizes
        self.members = members
        member_points = points[members]
        self.corner = member_points.max(axis=0)
        self.least_size = sizes[members].min()
        self.children: list[CountTree] = []
        if len(members) > LEAF_POINTS:
            coordinates = np.column_stack([sizes[members], member_points])
            order = np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()])
            splits = np.array_split(
                members[order], min(FANOUT, -(-len(members) // LEAF_POINTS))
            )
            self.children = [CountTree(points, sizes, split) for split in splits]

    def search(
        self, queries: np.ndarray, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each leaf, the candidate (query, member) index pairs left after pruning."""
        max_overlap = np.minimum(self.points[queries], self.corner).sum(axis=1)
        best_case_size = np.maximum(self.least_size, max_overlap)
        queries = queries[
            is_similar(max_overlap, self.sizes[queries], best_case_size, percent)
        ]
        if not len(queries):
            return
        for child in self.children:
            yield from child.search(queries, percent)
        if not self.children:
            max_overlap = np.minimum(
                self.points[queries, None], self.points[self.members]
            ).sum(axis=2)
            is_candidate = is_similar(
                max_overlap,
                self.sizes[queries, None],
                self.sizes[self.members],
                percent,
            )
            rows, columns = np.nonzero(is_candidate)
            yield queries[rows], self.members[columns]
