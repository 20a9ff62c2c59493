"""Hierarchical packing of documents into training sequences of several lengths.

1. Each document is split into full windows of the longest tier. The remainder goes to the shortest tier that fits it.
2. Tiers are packed from longest to shortest, longest piece first.
3. A window's remaining capacity is filled with the longest queued pieces that fit, from its own tier or a shorter one.
   If none fits, the shortest piece is split to fill the window.
4. Sequences are grouped into training steps with equal token counts. Sequences in a step have similar tier and
   attention cost, which avoids straggling workers.

Documents are hash-partitioned into pools of bounded size, and each pool is packed by one task. The result is
deterministic and independent of input order and partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from panelcast.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from panelcast.llm.tables import stored, column_type
from panelcast.llm.tokenization import ID_TYPE, tokenize
from panelcast.operators.lookup import Lookup

POOL_BYTES = 4 << 20

# Documents longer than this many windows are split across pools.
_WINDOWS_PER_RUN = 64
# Fixed per-document cost on top of the text size, which bounds the row count in a pool of very short documents.
_DOCUMENT_OVERHEAD_BYTES = 64
# Pools packed sequentially by each task. Tasks get more if the shuffle would otherwise have too many partitions.
_POOLS_PER_TASK = 4
_MAX_TASKS = 1 << 18
_COPIES_PER_CHUNK = 1024


@dataclass(frozen=True)
class PackingLayout:
    """Context sizes in ascending order and the token count per training step. Each must divide the next.

    A window of the longest tier may have up to ``max_padding`` padding tokens, which avoids splitting a tiny fragment
    off another document. Shorter windows are filled exactly, or padded to the longest tier if that is not possible.
    """

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    step_tokens: int = 32768
    max_padding: int = 4

    def __post_init__(self):
        sizes = (*self.tiers, self.step_tokens)
        if (
            not self.tiers
            or min(sizes) < 1
            or any(larger % smaller for smaller, larger in zip(sizes, sizes[1:]))
        ):
            raise ValueError(
                "each tier must divide the next one, and the longest must divide step_tokens"
            )


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    layout: PackingLayout = PackingLayout(),
    end_id: int = 0,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents with the ``vocabulary`` file, append ``end_id`` to each, and pack them into sequences.

    Returns one row per sequence: ``sequence_id``, ``step_id``, ``tier`` (padded length), ``ids`` (little-endian
    unsigned 32-bit, unpadded) and ``pieces``, which map the ids back to their source documents. Every token belongs to
    exactly one piece. Only the last sequence and the last step of a pool can be significantly underfilled.

    A null or empty text yields only ``end_id``. Duplicate rows are packed once per occurrence.
    """
    run_tokens = _WINDOWS_PER_RUN * layout.tiers[-1]
    runs = _assign_runs_to_pools(
        documents, lambda df: tokenize(df, vocabulary, end_id, run_tokens), pool_bytes
    )
    pools = runs.groupBy("pool")
    piece_schema = f"doc_id {column_type(documents, 'doc_id')}, doc_tokens bigint, start bigint, length bigint, offset bigint"
    schema = f"sequence_id bigint, step_id bigint, tier bigint, ids binary, pieces array<struct<{piece_schema}>>"
    return pools.applyInArrow(
        lambda key, pool: _pack_pool(key[0].as_py(), pool, layout), schema
    )


def _assign_runs_to_pools(
    documents: DataFrame, tokenize_fn: Callable[[DataFrame], DataFrame], pool_bytes: int
) -> DataFrame:
    """Hash-partition token runs into pools, salting duplicates with a copy number if one id's rows exceed a pool."""
    texts = documents.select("doc_id", "text", xxhash64("doc_id").alias("key"))
    row_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("bigint") + _DOCUMENT_OVERHEAD_BYTES
    )
    sizes_df = stored(
        texts.groupBy("key").agg(
            count("*").alias("n"), F.sum(row_bytes).alias("bytes")
        ),
        "document-sizes",
    )
    n_pools = (sizes_df.agg(F.sum("bytes")).first()[0] or 0) // pool_bytes + 1
    n_tasks = min(-(-n_pools // _POOLS_PER_TASK), _MAX_TASKS)

    skewed_keys = Lookup.of(
        sizes_df.filter((col("n") > 1) & (col("bytes") > pool_bytes))
    )
    runs = tokenize_fn(skewed_keys.attach(texts, ["key"], "left_anti")).withColumn(
        "copy", lit(0).cast("bigint")
    )
    if skewed_keys.count("key"):
        runs = runs.union(
            _with_copy_number(
                tokenize_fn(skewed_keys.attach(texts, ["key"], "left_semi")), n_tasks
            )
        )
    pool_id = pmod(xxhash64("doc_id", "start", "ids", "copy"), lit(n_pools)).cast("int")
    return (
        runs.withColumn("pool", pool_id).drop("copy").repartitionById(n_tasks, "pool")
    )


def _with_copy_number(df: DataFrame, n_tasks: int) -> DataFrame:
    """Add a zero-based ``copy`` index to duplicate rows by counting them and then re-expanding them in parallel."""
    last_index = col("count") - 1
    chunks = df.groupBy(*df.columns).count()
    chunks = chunks.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
    )
    copy_number = explode(
        sequence("first", least(col("first") + _COPIES_PER_CHUNK - 1, last_index))
    ).alias("copy")
    return chunks.repartition(n_tasks, "ids", "first").select(*df.columns, copy_number)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its ``ids`` and its position in the document (``start``) and sequence (``offset``)."""
    pieces = sequences.select("sequence_id", "step_id", "tier", "ids", inline("pieces"))
    id_bytes = ID_TYPE.itemsize
    return pieces.withColumn(
        "ids", substring("ids", col("offset") * id_bytes + 1, col("length") * id_bytes)
    )


class _Piece(NamedTuple):
    length: int
    run: int
    start: int


class _Window(NamedTuple):
    tier: int
    pieces: list[_Piece]

    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


class _TierQueues:
    """Per-tier queues of pending pieces, sorted by ascending length."""

    def __init__(self, sizes: Sequence[int]):
        self._sizes = sizes
        self.waiting: dict[int, list[_Piece]] = {size: [] for size in sizes}

    def route(self, piece: _Piece) -> None:
        insort(self.waiting[self._sizes[bisect_left(self._sizes, piece.length)]], piece)

    def take_fitting(self, capacity: int) -> _Piece | None:
        """Pop the longest piece that fits in ``capacity`` without splitting."""
        for queue in reversed(self.waiting.values()):
            if n_fitting := bisect_right(
                queue, capacity, key=lambda piece: piece.length
            ):
                return queue.pop(n_fitting - 1)
        return None

    def take_cut(self, capacity: int) -> _Piece | None:
        """Split the shortest piece, returning its last ``capacity`` tokens and requeuing the rest."""
        for queue in self.waiting.values():
            if queue:
                length, run, start = queue.pop(0)
                self.route(_Piece(length - capacity, run, start))
                return _Piece(capacity, run, start + length - capacity)
        return None


def _fill_windows(lengths: Sequence[int], layout: PackingLayout) -> Iterator[_Window]:
    max_tier = layout.tiers[-1]
    queues = _TierQueues(layout.tiers)
    for run, length in enumerate(lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            yield _Window(max_tier, [_Piece(max_tier, run, start)])
        if remainder:
            queues.route(_Piece(remainder, run, length - remainder))
    for tier, queue in reversed(queues.waiting.items()):
        allowed_padding = layout.max_padding if tier == max_tier else 0
        while queue:
            pieces, capacity = [], tier
            while piece := queues.take_fitting(capacity) or (
                capacity > allowed_padding and queues.take_cut(capacity)
            ):
                pieces.append(piece)
                capacity -= piece.length
            yield _Window(max_tier if capacity else tier, pieces)


def _pack_pool(pool_id: int, pool: pa.Table, layout: PackingLayout) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids")])
    data, run_offsets = from_binary_array(pool["ids"].combine_chunks())
    ids, run_offsets = np.frombuffer(data, ID_TYPE), run_offsets // ID_TYPE.itemsize
    windows = _fill_windows(np.diff(run_offsets).tolist(), layout)
    windows = sorted(
        windows, key=lambda window: (window.tier, window.attention_cost()), reverse=True
    )

    tiers = np.array([window.tier for window in windows])
    n_pieces = np.array([len(window.pieces) for window in windows])
    lengths, run_indices, starts = np.array(
        [piece for window in windows for piece in window.pieces]
    ).T
    piece_offsets = lengths_to_offsets(n_pieces)
    token_offsets = lengths_to_offsets(lengths)
    packed_ids = np.concatenate(
        [
            ids[offset : offset + n]
            for offset, n in zip(run_offsets[run_indices] + starts, lengths)
        ]
    )
    pieces = {
        "doc_id": pool["doc_id"].combine_chunks().take(run_indices),
        "doc_tokens": pool["doc_tokens"].to_numpy()[run_indices],
        "start": pool["start"].to_numpy()[run_indices] + starts,
        "length": lengths,
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[piece_offsets[:-1]], n_pieces),
    }
    sequences = {
        "sequence_id": (pool_id << 32) + np.arange(len(windows)),
        # Longer tiers come first and are multiples of the shorter ones, so no sequence crosses a step boundary.
        "step_id": (pool_id << 32)
        + lengths_to_offsets(tiers)[:-1] // layout.step_tokens,
        "tier": tiers,
        "ids": to_binary_array(packed_ids, token_offsets[piece_offsets]),
        "pieces": pa.ListArray.from_arrays(
            piece_offsets, pa.record_batch(pieces).to_struct_array()
        ),
    }
    return pa.table(sequences)
