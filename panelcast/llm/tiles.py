"""Exact pairwise set comparison in tiles of bounded size.

Each group of sets is hash-partitioned into blocks of bounded size. A task compares all sets in a *tile* (one or two
blocks) by matrix multiplication. ``sets`` is always a DataFrame of ``item`` and its distinct ``shingles``.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
)

BLOCK_SETS = 512
BLOCK_SHINGLES = 500_000
_MATRIX_COLUMNS = 4096

# Per-tile callback: (leader, items, pivot count, intersection sizes) -> output columns.
TileReporter = Callable[[int, np.ndarray, int, np.ndarray], list[np.ndarray]]


def count_blocks() -> Column:
    """Return an aggregate expression for the number of blocks a group needs, based on item count and ``size``."""
    return ceil(
        greatest(
            count("*") / BLOCK_SETS, least(F.sum("size") / BLOCK_SHINGLES, count("*"))
        )
    )


def assign_block(n_blocks_col: str) -> Column:
    """Return a column expression that hashes each item to a block id."""
    return pmod(xxhash64("item"), col(n_blocks_col))


def all_block_ids(n_blocks_col: str) -> Column:
    """Return an array column of all block ids."""
    return sequence(lit(0), col(n_blocks_col) - 1)


def compare(
    tiles: DataFrame, sets: DataFrame, report: TileReporter, schema: str
) -> DataFrame:
    """Call ``report`` for each tile. ``tiles`` assigns each ``item`` to tiles keyed by ``leader``, ``row``, ``column``.

    Items are passed in ascending order, except that those flagged ``is_pivot`` in ``tiles`` come first.
    """
    column_names = [field.split()[0] for field in schema.split(",")]

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            items, (shingles, offsets) = members.field(
                "item"
            ).to_numpy(), from_list_array(members.field("shingles"))
            tile_offsets = lengths_to_offsets(
                batch["members"].value_lengths().to_numpy()
            ).tolist()
            tile_metadata = zip(
                batch["leader"].to_pylist(),
                batch["n_pivots"].to_pylist(),
                tile_offsets,
                tile_offsets[1:],
            )
            results = [
                report(
                    leader,
                    items[start:stop],
                    n_pivots,
                    _intersection_sizes(shingles, offsets[start : stop + 1]),
                )
                for leader, n_pivots, start, stop in tile_metadata
            ]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)], column_names
            )

    is_pivot = col("is_pivot") if "is_pivot" in tiles.columns else lit(False)
    partitioned_df = tiles.join(sets.select("item", "shingles"), "item").repartition(
        "leader", "row", "column"
    )
    members = sort_array(
        collect_list(struct((~is_pivot).alias("follows"), "item", "shingles"))
    ).alias("members")
    grouped_df = partitioned_df.groupBy("leader", "row", "column").agg(
        members, count_if(is_pivot).alias("n_pivots")
    )
    return grouped_df.mapInArrow(compare_batches, schema)


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose."""
    sizes = np.diff(offsets)
    shingles = shingles[offsets[0] : offsets[-1]]
    order = shingles.argsort()
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~is_run_start
    is_shared[:-1] |= ~is_run_start[1:]
    rows = lengths_to_row_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, (start, start + _MATRIX_COLUMNS)))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def meets_jaccard_threshold(
    intersections: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity is at least ``threshold``."""
    sizes = intersections.diagonal()
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest node index in its connected component."""
    labels = adjacency.argmax(axis=1)
    while True:
        new_labels = labels[np.where(adjacency, labels, len(labels)).min(axis=1)]
        if (new_labels == labels).all():
            return labels
        labels = new_labels
