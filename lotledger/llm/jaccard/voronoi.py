"""Task-local similarity join using pivot distances and overlapping Voronoi cells."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lotledger.llm.jaccard.shingles import SimilarityConfig
from lotledger.llm.texts import flatten_lists

# Sets at least this far from every pivot belong to the outer cell.
_CELL_RADIUS = 0.5


@dataclass(frozen=True)
class Sets:
    """Non-empty sets stored contiguously in `items`, with shingles encoded as integers in [0, `universe`)."""

    items: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    universe: int

    @classmethod
    def of(cls, shingles: pa.ChunkedArray) -> "Sets":
        """Build sets from an Arrow column of shingle hash lists."""
        hashes, sizes = flatten_lists(shingles)
        unique_hashes, items = np.unique(hashes, return_inverse=True)
        return cls(items, sizes, sizes.cumsum() - sizes, len(unique_hashes))

    def subset(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        starts = sizes.cumsum() - sizes
        item_indices = (self.starts[indices] - starts).repeat(sizes) + np.arange(
            sizes.sum()
        )
        return Sets(self.items[item_indices], sizes, starts, self.universe)

    def compare(self, pivot: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's Jaccard distance to the pivot, and a match mask computed in exact integer arithmetic."""
        in_pivot = np.zeros(self.universe, np.int32)
        in_pivot[
            self.items[self.starts[pivot] : self.starts[pivot] + self.sizes[pivot]]
        ] = 1
        intersection_sizes = np.add.reduceat(
            in_pivot.take(self.items), self.starts, dtype=np.int32
        ).astype(np.int64)
        union_sizes = self.sizes + self.sizes[pivot] - intersection_sizes
        return (
            1 - intersection_sizes / union_sizes,
            100 * intersection_sizes >= percent * union_sizes,
        )


def assign_voronoi_cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Convert a (pivots, sets) distance matrix to a (cells, sets) membership mask.

    Cell 0 is the outer cell, and cell i + 1 belongs to pivot i. A set's home cell is that of its nearest pivot.
    By the triangle inequality, it can only have a match in another pivot's cell if that pivot is at most twice the
    radius further away, or in the outer cell if the set is within the radius of that cell. Sets in these boundary
    windows are replicated to the lower-numbered of the two cells.
    """
    min_distances = distances.min(axis=0)
    home_cells = np.where(min_distances < _CELL_RADIUS, distances.argmin(axis=0) + 1, 0)
    in_window = np.vstack(
        [
            min_distances >= _CELL_RADIUS - radius,
            distances - min_distances <= 2 * radius,
        ]
    )
    return in_window & (np.arange(len(in_window))[:, None] <= home_cells)


def merge(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the components containing `members` in place, keeping the smallest label."""
    should_merge = np.zeros(len(labels), bool)
    should_merge[labels[members]] = True
    labels[should_merge[labels]] = labels[members].min()


def label_components(sets: Sets, similarity: SimilarityConfig) -> np.ndarray:
    """Label each set with the smallest index in its connected component."""
    labels = np.arange(len(sets.sizes))
    for _, matches in _iter_pivot_edges(sets, similarity, labels):
        merge(labels, matches)
    return labels


def find_all_edges(sets: Sets, similarity: SimilarityConfig) -> np.ndarray:
    """Return a (2, n) array of set indices containing every matching pair at least once."""
    pivot_edges = _iter_pivot_edges(sets, similarity, np.arange(len(sets.sizes)))
    return np.hstack(
        [
            np.empty((2, 0), int),
            *(np.broadcast_arrays(pivot, matches) for pivot, matches in pivot_edges),
        ]
    )


def _iter_pivot_edges(
    sets: Sets, similarity: SimilarityConfig, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each pivot and the indices of its matches. Only edges between sets with the same label may be skipped.

    Each pivot is compared with its entire region and then removed from it. The remaining sets are partitioned into
    cells, or kept together if the cells overlap too much to save work. Pivots are chosen from outside the region's
    most frequent label, so a caller that merges labels as edges are yielded avoids pairwise comparisons within a
    cluster of near-duplicates.
    """
    regions = [np.arange(len(labels))]
    while regions:
        members = regions.pop()
        region, is_pending, distances = (
            sets.subset(members),
            np.ones(len(members), bool),
            [],
        )
        while (
            len(
                candidates := _pending_outside_largest_component(
                    labels[members], is_pending
                )
            )
            and len(distances) < similarity.pivots
        ):
            pivot_distances, is_match = region.compare(
                candidates[0], similarity.percent
            )
            yield members[candidates[0]], members[is_match]
            distances.append(pivot_distances)
            is_pending[candidates[0]] = False
        if len(candidates):
            remaining = members[is_pending]
            cells = [
                remaining[cell]
                for cell in assign_voronoi_cells(
                    np.array(distances)[:, is_pending], similarity.radius
                )
            ]
            should_split = sum(len(cell) ** 2 for cell in cells) < len(remaining) ** 2
            regions += (
                [cell for cell in cells if len(cell) > 1]
                if should_split
                else [remaining]
            )


def _pending_outside_largest_component(
    labels: np.ndarray, is_pending: np.ndarray
) -> np.ndarray:
    return np.flatnonzero(
        is_pending & (labels != np.bincount(labels[is_pending]).argmax())
    )
