"""Numeric columns that exist only inside a task, as one matrix for each batch of rows.

Dozens of features make every join, shuffle and window carry wide rows, and their expressions fuse into a method too
long for the JVM to compile. Deriving them only where they are summed or multiplied keeps rows and stages narrow.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import BinaryType, DataType, DoubleType, StructField, StructType

from panelcast.functions.text import quoted
from panelcast.operators.blocks import (
    Blocks,
    RowsOrBlocks,
    deserialize_blocks,
    to_block,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The values of some SQL expressions for a batch of rows, by the text of the expression.
# Where the rows are ``Blocks``, an expression must be the name of a column.
Batch = dict[str, pa.Array]


@dataclass(frozen=True)
class DerivedColumn:
    """One column that ``compute`` makes of each batch of the SQL expressions ``sources``."""

    sources: Sequence[str]
    compute: Callable[[Batch], pa.Array]
    data_type: DataType = DoubleType()

    def column(self) -> Column:
        """As an expression over ordinary rows."""
        return batch_udf_column(self.sources, self.compute, self.data_type)

    def computed(self, name: str) -> "Computed":
        """As a matrix of one row."""
        return Computed(
            [name],
            self.sources,
            lambda batch: self.compute(batch).to_numpy(zero_copy_only=False)[None],
        )


@dataclass(frozen=True)
class Computed:
    """``compute`` turns a batch of the SQL expressions ``sources`` into a matrix with a row for each of ``names``.

    NaN stands for a missing value. Iterating gives the names.
    """

    names: Sequence[str]
    sources: Sequence[str]
    compute: Callable[[Batch], np.ndarray]

    @classmethod
    def of(cls, columns: "Sequence[str] | Computed") -> "Computed":
        """Ordinary columns, as doubles. They reach the task as one array, which costs less than one by one."""
        if isinstance(columns, Computed):
            return columns
        names = list(columns)
        source = f"CAST(array({', '.join(f'double({quoted(name)})' for name in names)}) AS array<double>)"

        def compute(batch: Batch) -> np.ndarray:
            cells = batch[source].flatten().to_numpy(zero_copy_only=False)
            return cells.reshape(len(batch[source]), len(names)).T.copy()

        return cls(names, [source], compute)

    @classmethod
    def column(cls, name: str) -> "Computed":
        """One column of doubles, which may be one of ``Blocks``."""
        source = quoted(name)
        return DerivedColumn([source], lambda batch: batch[source]).computed(name)

    @classmethod
    def place(cls, name: str, texts: Sequence[str]) -> "Computed":
        """The place of a text column's value among ``texts``. That of null or of any other value is after the last."""
        source = quoted(name)
        known = pa.array(texts, pa.string())

        def compute(batch: Batch) -> np.ndarray:
            return (
                pc.index_in(batch[source], known)
                .fill_null(len(known))
                .to_numpy()
                .astype(np.intp)[None]
            )

        return cls([name], [source], compute)

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def then(
        self,
        work: Callable[..., np.ndarray],
        *others: "Computed",
        names: Sequence[str] = (),
    ) -> "Computed":
        """What ``work`` makes of this matrix and those of ``others``. By default the names stay."""
        parts = (self, *others)
        sources = [source for part in parts for source in part.sources]
        return Computed(
            names or self.names,
            sources,
            lambda batch: work(*(part.compute(batch) for part in parts)),
        )

    def beside(self, *columns: str) -> "Computed":
        """These columns and then some ordinary ones, which hold doubles."""
        return self.then(
            lambda *parts: np.vstack(parts),
            *map(Computed.column, columns),
            names=[*self, *columns],
        )

    def or_zero(self) -> "Computed":
        """The same columns with 0 for a missing value."""
        return self.then(lambda values: np.where(np.isnan(values), 0.0, values))

    def shared(self) -> "Computed":
        """The same columns, computed once per batch however many steps read them. No step may change them in place."""
        key = object()

        def compute(batch: Batch) -> np.ndarray:
            if key not in batch:
                batch[key] = self.compute(batch)
            return batch[key]

        return Computed(self.names, self.sources, compute)

    def derived(self) -> DerivedColumn:
        """The only column, with null for a missing value."""
        return DerivedColumn(
            self.sources,
            lambda batch: pa.array(self.compute(batch)[0], from_pandas=True),
        )


def batch_udf_column(
    sources: Sequence[str], work: Callable[[Batch], pa.Array], data_type: DataType | str
) -> Column:
    """The column that ``work`` makes of each batch."""
    distinct = list(dict.fromkeys(sources))

    def of_batch(*arrays: pa.Array) -> pa.Array:
        return work(dict(zip(distinct, arrays)))

    return arrow_udf(of_batch, data_type)(*map(expr, distinct))


def map_batches(
    rows: RowsOrBlocks,
    sources: Sequence[str],
    work: Callable[[Iterator[Batch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    least_rows: int = 1,
) -> DataFrame:
    """The rows that ``work`` makes of each partition's batches. All but the last of those have ``least_rows``."""
    distinct = list(dict.fromkeys(sources))
    in_blocks = isinstance(rows, Blocks)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = _coalesce_batches(
            deserialize_blocks(batches) if in_blocks else batches, least_rows
        )
        yield from work(dict(zip(distinct, batch.columns)) for batch in gathered)

    named = (f"{source} AS _{i}" for i, source in enumerate(distinct))
    return (
        (rows.frame if in_blocks else rows)
        .selectExpr(*named)
        .mapInArrow(of_partition, schema)
    )


def map_to_blocks(
    rows: RowsOrBlocks,
    sources: Sequence[str],
    work: Callable[[Iterator[Batch]], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> Blocks:
    """Like ``map_batches``, with each batch that ``work`` gives as one block."""
    cells = StructType([StructField(name, BinaryType()) for name in schema.names])
    return Blocks(
        map_batches(rows, sources, lambda batches: map(to_block, work(batches)), cells),
        schema,
    )


def select_rows(
    rows: RowsOrBlocks, kept: Sequence[str], **added: DerivedColumn
) -> DataFrame:
    """The ``kept`` and the ``added`` columns as ordinary rows. All of them are made in one step."""
    return map_batches(rows, *_build_projection(rows, kept, added))


def select_blocks(
    rows: RowsOrBlocks, kept: Sequence[str], **added: DerivedColumn
) -> Blocks:
    """The rows of ``select_rows`` in blocks."""
    return map_to_blocks(rows, *_build_projection(rows, kept, added))


def as_rows(rows: RowsOrBlocks) -> DataFrame:
    """Ordinary rows with all columns."""
    return select_rows(rows, rows.schema.names) if isinstance(rows, Blocks) else rows


def _build_projection(
    rows: RowsOrBlocks, kept: Sequence[str], added: Mapping[str, DerivedColumn]
) -> tuple[list[str], Callable, StructType]:
    plain = [quoted(name) for name in kept]
    names = [*kept, *added]

    def work(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [
                    *map(batch.get, plain),
                    *(own.compute(batch) for own in added.values()),
                ],
                names,
            )

    fields = [
        *(rows.schema[name] for name in kept),
        *(StructField(name, own.data_type) for name, own in added.items()),
    ]
    sources = [*plain, *(source for own in added.values() for source in own.sources)]
    return sources, work, StructType(fields).toNullable()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], least_rows: int
) -> Iterator[pa.RecordBatch]:
    held, n_rows = [], 0
    for batch in batches:
        held.append(batch)
        n_rows += len(batch)
        if n_rows >= least_rows:
            whole = pa.concat_batches(held)
            held = []
            n_rows = 0
            yield whole
    if n_rows:
        yield pa.concat_batches(held)


def group_row_indices(keys: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """An order of a batch's rows that puts equal keys together, and where each group starts in it."""
    codes = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        own = key.dictionary_encode(null_encoding="encode")
        combined = pa.array(codes * len(own.dictionary) + own.indices.to_numpy())
        codes = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    sizes = np.bincount(codes)
    return (
        np.argsort(codes.astype(np.min_scalar_type(len(sizes))), kind="stable"),
        sizes.cumsum() - sizes,
    )
