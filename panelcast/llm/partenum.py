"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are grouped into bands by size. Within a band, a Jaccard threshold implies a Hamming distance of at most ``k``
features. The feature domain is hashed into partitions, and each partition into a few cells. A signature is the
projection of a set onto a subset of a partition's cells, and all subsets of a given size are enumerated. By the
pigeonhole principle some partition has few differences, and a subset avoiding them gives both sets the same signature.

This implementation uses more partitions than that guarantee requires. Similar sets then share several signatures, so
each can drop its most frequent ones, such as those of empty cells or boilerplate, and they still share at least one.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)

SIGNATURE_SCHEMA = (
    "item bigint, size bigint, band bigint, n_spare bigint, signatures array<bigint>"
)


@dataclass(frozen=True)
class PartEnum:
    """PartEnum signature scheme for a given Jaccard threshold.

    Each partition has ``cells`` cells, and each signature omits ``tolerated`` of them. ``surplus`` is the ratio
    of the partition count to the minimum required.
    """

    threshold: Fraction
    cells: int = 3
    tolerated: int = 1
    surplus: float = 1.5

    def __post_init__(self):
        if not 0 <= self.tolerated < self.cells or self.surplus < 1:
            raise ValueError(
                "a signature must cover a cell, and the surplus must be at least 1"
            )

    def signatures(
        self, items: np.ndarray, features: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Return two rows of signatures per non-empty set: one for its own size band and one for the next.

        Two similar sets share more than ``n_spare`` signatures in the larger set's band. A signature is odd
        if all of its cells are empty, and even otherwise.
        """
        sizes = np.diff(offsets)
        upper_bounds = self._band_tops(int(sizes.max()))
        size_band = np.searchsorted(upper_bounds, sizes)
        band = np.concatenate([size_band, size_band + 1])
        row = np.tile(np.arange(len(sizes)), 2)

        distance_ratio = 2 * (1 - self.threshold) / (1 + self.threshold)
        max_distance = (
            upper_bounds[band] * distance_ratio.numerator // distance_ratio.denominator
        )
        n_partitions = np.ceil(
            self.surplus * (max_distance + 1) / (self.tolerated + 1)
        ).astype(np.int64)
        # A partition with d differences yields at least ``tolerated + 1 - d`` shared signatures.
        n_spare = (self.tolerated + 1) * n_partitions - max_distance - 1

        cell_sums = self._cell_contents(
            mix64(features)[concat_ranges(offsets[row], sizes[row])],
            sizes[row],
            n_partitions,
        )
        subsets = list(combinations(range(self.cells), self.cells - self.tolerated))
        projections = cell_sums[:, subsets].sum(axis=2)
        projection_ids = concat_ranges(band << 40, n_partitions * len(subsets)).view(
            np.uint64
        )
        signatures = mix64(projections.ravel() + projection_ids * GOLDEN_GAMMA) << 1 | (
            projections.ravel() == 0
        )
        signature_lists = to_list_array(
            signatures, lengths_to_offsets(n_partitions * len(subsets))
        )
        return pa.record_batch(
            {
                "item": items[row],
                "size": sizes[row],
                "band": band,
                "n_spare": n_spare,
                "signatures": signature_lists,
            }
        )

    def _band_tops(self, max_size: int) -> np.ndarray:
        """Return each band's maximum set size, chosen so that a set's larger matches are in its own band or the next."""
        upper_bounds = [0]
        while len(upper_bounds) < 2 or upper_bounds[-2] < max_size:
            upper_bounds.append(math.floor((upper_bounds[-1] + 1) / self.threshold))
        return np.array(upper_bounds)

    def _cell_contents(
        self, features: np.ndarray, sizes: np.ndarray, n_partitions: np.ndarray
    ) -> np.ndarray:
        """Sum the features in each cell, returning one row per partition of each set."""
        n_cells = n_partitions * self.cells
        cell_indices = (mix64(features) >> 1).view(np.int64) % np.repeat(n_cells, sizes)
        cell_sums = np.zeros(n_cells.sum(), np.uint64)
        np.add.at(
            cell_sums,
            np.repeat(lengths_to_offsets(n_cells)[:-1], sizes) + cell_indices,
            features,
        )
        return cell_sums.reshape(-1, self.cells)
