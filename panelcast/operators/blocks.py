"""Intermediate tables of serialized Arrow batches, for data that tasks read repeatedly as arrays.

Transferring a row from Spark to Python costs more than all the arithmetic a model performs on it. Packing thousands
of rows into each binary cell incurs that per-row overhead only once, when the table is created.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cells are large and already compressed. Small row groups let Spark split the table evenly and keep each read small.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


@dataclass(frozen=True)
class Blocks:
    """Batched rows of ``schema``. ``frame`` has one row per batch, with each column a serialized Arrow array."""

    frame: DataFrame
    schema: StructType

    def stored(self, purpose: str) -> "Blocks":
        """Return a materialized copy of these blocks."""
        return Blocks(materialize(self.frame, purpose, _WRITER_OPTIONS), self.schema)


RowsOrBlocks = DataFrame | Blocks


def to_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a record batch into a single row with one binary cell per column."""
    return pa.record_batch(
        [pa.array([_serialize_array(values)], pa.binary()) for values in batch.columns],
        batch.schema.names,
    )


def deserialize_blocks(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the original record batches from rows produced by ``to_block``."""
    for block_batch in blocks:
        for cells in zip(*block_batch.columns):
            yield pa.record_batch(
                [_deserialize_array(cell.as_buffer()) for cell in cells],
                block_batch.schema.names,
            )


def _serialize_array(values: pa.Array) -> bytes:
    batch = pa.record_batch([values], ["values"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_array(buffer: pa.Buffer) -> pa.Array:
    return pa.ipc.open_stream(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()[0]
