"""Compute exact percentile buckets or median splits for many columns in one vectorized scan.

1. Each task writes sorted runs of a column's values, plus a quantile *sketch* of each run: values at evenly spaced ranks
   and the counts between them. Merged sketches have a bounded rank error, so they give a *bracket* (a value interval)
   that is guaranteed to contain a band boundary.
2. The runs are read back. All values between two brackets share a band, so they are only counted. The few values inside
   a bracket are shuffled and ranked exactly.

Sketch accuracy affects only the shuffle size, never the result.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from panelcast.columns import POOLED, SEGMENT
from panelcast.functions.normal import TOP_BUCKET, percentile_bucket
from panelcast.functions.text import quoted
from panelcast.operators.computed import Batch, Computed, group_row_indices, map_batches
from panelcast.operators.lookup import Lookup, collect_parameters
from panelcast.operators.order_statistics import VALUE, BandFunction, compute_rank_bands
from panelcast.operators.panel import with_pooled_segment
from panelcast.operators.wide import split_column_blocks, stack_by_position
from panelcast.workspace import SMALL_ROW_GROUP_OPTIONS, materialize, temporary_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows a task sorts at a time. A merged sketch is compacted when it reaches this many points.
RUN_ROWS = 1 << 18
# Runs are stored in chunks of this many distinct values, because Spark reads thousands of rows per batch.
PIECE_POINTS = 2048
# Points per sketch. Ignoring ties, a bracket contains about 1 / OUTLINE_POINTS of the values.
OUTLINE_POINTS = 2048
# A column's brackets are range-partitioned into parts that each cover about this many of its values.
VALUES_PER_PART = 1 << 24
# Above this many series (group-column pairs), runs are too short to be efficient, so fall back to ``compute_rank_bands``.
MAX_SERIES = 4096
# Up to this many columns share one scan, because per-row overhead outweighs the per-value cost.
ONE_SCAN_COLUMNS = 18

_SERIES = ("_group", "position")


def compute_percentile_bands(
    rows: DataFrame,
    columns: Sequence[str] | Computed,
    keys: Sequence[str] = (),
    pooled: bool = False,
) -> DataFrame:
    """Compute rank bands per group and column ``position``, using ``percentile_bucket`` as the band function.

    Missing values and rows with a null key are excluded. ``rows`` must be deterministic across reads.
    With ``pooled``, the only key is ``segment``, and every row also counts in the pooled segment, even if its segment is null.
    Computed columns do not support ``keys``.
    """

    def numpy_band(rank: np.ndarray, total: int) -> np.ndarray:
        return np.floor(TOP_BUCKET * (rank / total))

    return _compute_column_bands(
        rows, columns, keys, TOP_BUCKET, percentile_bucket, numpy_band, pooled
    )


def compute_half_bands(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Like ``compute_percentile_bands``, but with a boolean band that is true for values ranked above the middle."""

    def is_upper(rank, total):
        return 2 * rank > total + 1

    return _compute_column_bands(rows, columns, keys, 2, is_upper, is_upper).withColumn(
        "band", col("band").cast("boolean")
    )


def _compute_column_bands(
    rows: DataFrame,
    columns: Sequence[str] | Computed,
    keys: Sequence[str],
    n_shares: int,
    band: BandFunction,
    numpy_band: Callable,
    pooled: bool = False,
) -> DataFrame:
    """Compute bands that change only between ``n_shares`` equal rank ranges. ``numpy_band`` is ``band`` for NumPy arrays."""
    indexed_df = rows
    group_lookup = None
    pooled_group_id = 0
    if keys:
        quoted_keys = [quoted(key) for key in keys]
        keyed_df = with_pooled_segment(rows, col(SEGMENT)) if pooled else rows
        distinct_keys = (
            keyed_df.select(*quoted_keys)
            .where(" AND ".join(f"{name} IS NOT NULL" for name in quoted_keys))
            .distinct()
        )
        group_table = distinct_keys.limit(MAX_SERIES + 1).toArrow()
        if len(group_table) * len(columns) > MAX_SERIES:
            return compute_rank_bands(
                stack_by_position(keyed_df, columns, keys).dropna(subset=VALUE),
                [*keys, "position"],
                band,
            )
        group_table = group_table.append_column(
            "_group", pa.array(range(len(group_table)), pa.int32())
        )
        schema = StructType(
            [*distinct_keys.schema, StructField("_group", IntegerType())]
        )
        group_lookup = Lookup(
            rows.sparkSession.createDataFrame(group_table, schema), group_table
        )
        indexed_df = group_lookup.attach(rows, keys, "left" if pooled else "inner")
        pooled_group_id = group_table[SEGMENT].index(POOLED).as_py() if pooled else None

    with temporary_tables():
        runs = materialize(
            _build_sorted_runs(indexed_df, columns, bool(keys), pooled_group_id),
            "sorted-runs",
            SMALL_ROW_GROUP_OPTIONS,
        )
        bands = _compute_bands_from_runs(runs, n_shares, numpy_band)
        # Safe to collect: each series has at most ``n_shares + 1`` bands.
        bands = rows.sparkSession.createDataFrame(bands.toArrow(), bands.schema)
    keyed_bands = (
        group_lookup.attach(bands, ["_group"], "inner") if group_lookup else bands
    )
    return keyed_bands.select(*map(quoted, keys), "position", "band", "n", "lo", "hi")


def _build_sorted_runs(
    rows: DataFrame,
    columns: Sequence[str] | Computed,
    is_grouped: bool,
    pooled_group_id: int | None,
) -> DataFrame:
    """Return a sketch row (non-null ``error``) and data chunks (null ``error``) for each sorted run of a series.

    Each input row counts in its own ``_group``, if any, and in ``pooled_group_id``, if given.
    """
    schema = "_group int, position int, error bigint, points binary, weights binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_block_runs(start: int, block: Computed) -> DataFrame:
        def process_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                group_indices = _indices_by_group(batch["_group"]) if is_grouped else {}
                if pooled_group_id is not None:
                    group_indices[pooled_group_id] = slice(None)
                for series_key, run in _iter_sorted_runs(
                    group_indices, block.compute(batch), start
                ):
                    records = [
                        dict(zip(_SERIES, series_key)) | row
                        for row in (_sketch_run(run), *_chunk_run(run))
                    ]
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

        sources = ["_group", *block.sources] if is_grouped else block.sources
        return map_batches(rows, sources, process_partition, schema, RUN_ROWS)

    use_single_scan = isinstance(columns, Computed) or len(columns) <= ONE_SCAN_COLUMNS
    blocks = {0: columns} if use_single_scan else split_column_blocks(columns)
    return reduce(
        DataFrame.union,
        (
            build_block_runs(start, Computed.of(block))
            for start, block in blocks.items()
        ),
    )


def _compute_bands_from_runs(
    runs: DataFrame, n_shares: int, band: Callable
) -> DataFrame:
    sketches = runs.where("error IS NOT NULL")
    chunks = runs.where("error IS NULL")
    brackets_df = _reduce_groups(
        sketches,
        _SERIES,
        partial(_bracket_quantiles, n_shares),
        "total bigint, bounds binary",
    )
    brackets = {
        (row["_group"], row["position"]): (row["total"], row["bounds"])
        for row in collect_parameters(
            brackets_df, "the table of rank brackets"
        ).to_pylist()
    }
    schema = "_group int, position int, part int, below bigint, total bigint, points binary, weights binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compress_chunk(chunk: dict) -> Iterator[dict]:
        series_key = {name: chunk[name] for name in _SERIES}
        run = np.frombuffer(chunk["points"]).repeat(
            np.frombuffer(chunk["weights"], np.int64)
        )
        return (
            series_key | row
            for row in _compress_run(run, *brackets[tuple(series_key.values())])
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                row for chunk in batch.to_pylist() for row in compress_chunk(chunk)
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    fields = "band int, n bigint, lo double, hi double"
    partial_bands = _reduce_groups(
        chunks.mapInArrow(compress_partition, schema),
        [*_SERIES, "part"],
        partial(_iter_band_rows, band),
        fields,
    )
    return partial_bands.groupBy(*_SERIES, "band").agg(
        *map(expr, ("sum(n) AS n", "min(lo) AS lo", "max(hi) AS hi"))
    )


def _reduce_groups(
    rows: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[Iterator[dict]], Iterable[dict]],
    fields: str,
) -> DataFrame:
    """Apply ``reducer`` to an iterator over each group's rows and return the rows it produces."""
    schema = StructType.fromDDL(f"_group int, position int, {fields}")
    arrow_schema = to_arrow_schema(schema)

    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        series_key = {name: value.as_py() for name, value in zip(_SERIES, key)}
        records = reducer(row for batch in batches for row in batch.to_pylist())
        yield pa.RecordBatch.from_pylist(
            [series_key | row for row in records], arrow_schema
        )

    return rows.groupBy(*keys).applyInArrow(reduce_group, schema)


def _indices_by_group(groups: pa.Array) -> dict[int, np.ndarray]:
    """Map each non-null group ID to its row indices."""
    order, group_starts = group_row_indices([groups])
    group_ids = groups.take(order[group_starts]).to_pylist()
    return {
        group: indices
        for group, indices in zip(group_ids, np.split(order, group_starts[1:]))
        if group is not None
    }


def _iter_sorted_runs(
    group_indices: dict, block: np.ndarray, start: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield the sorted non-NaN values of each group and column. ``start`` is the position of the block's first column."""
    for position, column in enumerate(block, start):
        for group, indices in group_indices.items():
            values = column[indices]
            # Adding zero normalizes -0.0 to 0.0.
            run = values[~np.isnan(values)] + 0.0
            if len(run):
                run.sort()
                yield (group, position), run


def _packed(points: np.ndarray, weights: np.ndarray) -> dict[str, bytes]:
    """Deduplicate sorted values, sum their weights and serialize both to bytes."""
    first_indices = np.flatnonzero(np.append(True, points[1:] != points[:-1]))
    return {
        "points": points[first_indices].tobytes(),
        "weights": np.add.reduceat(weights, first_indices, dtype=np.int64).tobytes(),
    }


def _merge_value_counts(rows: Sequence[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed rows into sorted distinct values and their inclusive cumulative counts."""
    points = np.frombuffer(b"".join(row["points"] for row in rows))
    weights = np.frombuffer(b"".join(row["weights"] for row in rows), np.int64)
    order = np.argsort(points)
    points = points[order]
    is_last = np.append(points[1:] != points[:-1], True)
    return points[is_last], weights[order].cumsum()[is_last]


def _evenly_spaced_ranks(total: int, n_points: int) -> tuple[np.ndarray, int]:
    """Return evenly spaced ranks ending at ``total``, and the maximum number of ranks skipped between two of them."""
    step = -(-total // n_points)
    return np.append(np.arange(step, total, step), total), step - 1


def _sketch_run(run: np.ndarray) -> dict:
    """Sketch a sorted run. Dropped values count towards the next sampled one, so ranks are low by at most ``error``."""
    ranks, error = _evenly_spaced_ranks(len(run), OUTLINE_POINTS)
    return {"error": error} | _packed(run[ranks - 1], np.diff(ranks, prepend=0))


def _chunk_run(run: np.ndarray) -> Iterator[dict]:
    packed_run = _packed(run, np.ones(len(run), np.int64))
    chunk_bytes = PIECE_POINTS * 8
    for start in range(0, len(packed_run["points"]), chunk_bytes):
        yield {
            name: buffer[start : start + chunk_bytes]
            for name, buffer in packed_run.items()
        }


def _bracket_quantiles(n_shares: int, outlines: Iterator[dict]) -> Iterator[dict]:
    """Merge the sketches and yield lower and upper bounds on the values ranked next to each quantile boundary."""
    buffered, n_points, error = [], 0, 0
    for sketch in outlines:
        buffered.append(sketch)
        n_points = n_points + len(sketch["points"]) // 8
        error = error + sketch["error"]
        if n_points >= RUN_ROWS:
            points, cum_counts = _merge_value_counts(buffered)
            ranks, compaction_error = _evenly_spaced_ranks(
                int(cum_counts[-1]), RUN_ROWS
            )
            buffered = [
                _packed(
                    points[np.searchsorted(cum_counts, ranks)],
                    np.diff(ranks, prepend=0),
                )
            ]
            n_points, error = 0, error + compaction_error

    points, cum_counts = _merge_value_counts(buffered)
    total = int(cum_counts[-1])
    boundary_ranks = np.arange(1, n_shares + 1) * total // n_shares
    # Pad by one rank on each side to allow for rounding in the band function.
    min_ranks = boundary_ranks - 1 - error
    max_ranks = np.minimum(boundary_ranks + 2, total)
    lower = np.where(
        min_ranks > 0, points[np.searchsorted(cum_counts, min_ranks)], -np.inf
    )
    yield {
        "total": total,
        "bounds": np.array(
            [lower, points[np.searchsorted(cum_counts, max_ranks)]]
        ).tobytes(),
    }


def _compress_run(run: np.ndarray, total: int, bounds: bytes) -> Iterator[dict]:
    """Keep the values inside brackets, and reduce each range between brackets to its weighted minimum and maximum."""
    lower, upper = np.frombuffer(bounds).reshape(2, -1)
    starts = np.searchsorted(run, lower)
    ends = np.searchsorted(run, upper, side="right")
    keep_mask = np.zeros(len(run), bool)
    overlaps_run = (ends > 0) & (starts < len(run))
    keep_mask[[0, -1]] = True
    for start, end in zip(starts[overlaps_run].tolist(), ends[overlaps_run].tolist()):
        keep_mask[max(start - 1, 0) : end + 1] = True

    stride = max(len(starts) * VALUES_PER_PART // total, 1)
    part_offsets = [0, *starts[stride::stride].tolist(), len(run)]
    for part, (offset, end) in enumerate(zip(part_offsets, part_offsets[1:])):
        keep_indices = offset + np.flatnonzero(keep_mask[offset:end])
        values = (
            _packed(run[keep_indices], np.diff(keep_indices, append=end))
            if len(keep_indices)
            else {"points": b"", "weights": b""}
        )
        yield {"part": part, "below": offset, "total": len(run)} | values


def _iter_band_rows(band: Callable, condensed: Iterator[dict]) -> Iterator[dict]:
    rows = list(condensed)
    if not any(row["points"] for row in rows):
        return
    rank_offset, total = (
        sum(row[field] for row in rows) for field in ("below", "total")
    )
    points, cum_counts = _merge_value_counts(rows)
    counts = np.diff(cum_counts, prepend=0)
    bands, band_starts = np.unique(
        band(rank_offset + cum_counts - (counts - 1) / 2, total).astype(int),
        return_index=True,
    )
    band_stats = (
        bands,
        np.add.reduceat(counts, band_starts),
        points[band_starts],
        np.maximum.reduceat(points, band_starts),
    )
    for row in zip(*(stat.tolist() for stat in band_stats)):
        yield dict(zip(("band", "n", "lo", "hi"), row))
