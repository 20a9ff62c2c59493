"""Join per-group aggregates back to their source rows without moving a whole group to one task.

A single period, regime or forecaster may account for a large share of all rows, so the library avoids
window functions over these skewed groups. It aggregates instead and joins the result back through a ``Lookup``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from panelcast.functions.text import quoted
from panelcast.operators.blocks import RowsOrBlocks
from panelcast.operators.computed import Batch, Computed, as_rows
from panelcast.workspace import materialize

MAX_ROWS_SETTING = "spark.panelcast.lookup.maxRows"
DEFAULT_MAX_ROWS = 200_000
MAX_BYTES = 64 << 20

# Number of salt buckets per join key when a lookup is too large to broadcast.
N_SALTS = 32


def _get_max_rows(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))


def _collect_if_small(table: DataFrame, max_rows: int) -> pa.Table | None:
    head = table.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows and head.nbytes <= MAX_BYTES else None


def collect_parameters(table: DataFrame, description: str) -> pa.Table:
    """Collect fitted parameters to the driver. Their count must not depend on the number of panel rows."""
    max_rows = max(_get_max_rows(table), DEFAULT_MAX_ROWS)
    parameters = _collect_if_small(table, max_rows)
    if parameters is None:
        raise ValueError(
            f"{description} exceeds {MAX_BYTES} bytes, or {max_rows} rows ({MAX_ROWS_SETTING})"
        )
    return parameters


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose join strategy depends on its size.

    A small table is held in driver memory (``local``) and broadcast. A large one is written to shared
    storage and uses a salted shuffle join. In both cases the values are fixed, so later passes
    and retried tasks all see the same floating-point sums.
    """

    frame: DataFrame
    local: pa.Table | None = None

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize a table that is expected to be small. The size check collects only up to the row limit."""
        spark = table.sparkSession
        local = _collect_if_small(table, _get_max_rows(table))
        if local is None:
            return cls.stored(table)
        return cls(spark.createDataFrame(local, table.schema), local)

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Materialize a table to shared storage. Use this for tables that grow with the input."""
        return cls(materialize(table, "lookup"))

    def count(self, column: str) -> int:
        """Count the non-null values in a column."""
        if self.local is None:
            return self.frame.filter(col(column).isNotNull()).count()
        return self.local.num_rows - self.local[column].null_count

    def part(self, key: str, value: str) -> "Lookup":
        """Filter to the rows where ``key`` equals ``value`` and drop the key column."""
        frame = self.frame.filter(col(key) == value).drop(key)
        return Lookup(
            frame,
            (
                None
                if self.local is None
                else self.local.filter(pc.field(key) == value).drop(key)
            ),
        )

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Join the lookup table to ``rows`` on ``keys``. Null keys never match.

        ``narrow`` optionally filters or projects the table first. With no keys, the table must have exactly one row.
        """
        table = narrow(self.frame) if narrow else self.frame
        if not keys:
            (single_row,) = table.take(2)
            return rows.withColumns(
                {f.name: lit(single_row[f.name]).cast(f.dataType) for f in table.schema}
            )
        if self.local is not None:
            return rows.join(broadcast(table), list(keys), how)
        salt = "_salt"
        while salt in (name.lower() for name in (*rows.columns, *table.columns)):
            salt += "_"
        salted = table.withColumn(salt, explode(sequence(lit(0), lit(N_SALTS - 1))))
        return (
            rows.withColumn(salt, spark_partition_id() % N_SALTS)
            .join(salted, [*keys, salt], how)
            .drop(salt)
        )

    def computed(
        self, rows: RowsOrBlocks, keys: Sequence[str], columns: Sequence[str]
    ) -> tuple[RowsOrBlocks, Computed]:
        """Return the input rows and a ``Computed`` that looks up numeric ``columns``. ``keys`` must be unique in the table.

        A small table is looked up inside each task, which keeps the rows narrow. A large one is joined to the rows.
        """
        if self.local is not None and (len(self.local) + 1) ** len(keys) < 1 << 63:
            return rows, _lookup_columns(self.local, list(keys), columns)
        # Use temporary aliases to avoid name collisions with columns from an earlier lookup.
        aliases = [
            f"_figure_{index}" for index, _ in enumerate(columns, len(rows.schema))
        ]
        table = Lookup(
            self.frame.select(*map(quoted, (*keys, *columns))).toDF(*keys, *aliases),
            self.local,
        )
        return table.attach(as_rows(rows), keys), replace(
            Computed.of(aliases), names=list(columns)
        )

    def extend(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> "Lookup":
        """Add aggregates in another pass over ``rows``. They may reference the lookup's existing columns."""
        grouped = self.attach(rows, keys, "inner").groupBy(*self.frame.columns)
        return Lookup.of(
            grouped.agg(*(value.alias(name) for name, value in aggregates.items()))
        )


def _lookup_columns(
    table: pa.Table, keys: list[str], columns: Sequence[str]
) -> Computed:
    def normalize_key(key: pa.Array) -> pa.Array:
        # Adding zero normalizes -0.0 to 0.0.
        return pc.add(key, 0.0) if pa.types.is_floating(key.type) else key

    for key in keys:
        table = table.filter(table[key].is_valid())
    key_levels = [normalize_key(table[key]).unique() for key in keys]

    def encode_keys(arrays: Sequence[pa.Array]) -> np.ndarray:
        """Encode each composite key as one integer, reserving an extra index per column for null or unknown values."""
        indices = [
            pc.index_in(normalize_key(array), levels).fill_null(len(levels)).to_numpy()
            for array, levels in zip(arrays, key_levels)
        ]
        return np.ravel_multi_index(indices, [len(levels) + 1 for levels in key_levels])

    key_codes = pa.array(encode_keys([table[key] for key in keys]))
    sources = [quoted(key) for key in keys]
    values = np.array(
        [
            np.append(table[name].cast(pa.float64()).to_numpy(), np.nan)
            for name in columns
        ]
    )
    values = values.reshape(len(columns), len(key_codes) + 1)

    def compute(batch: Batch) -> np.ndarray:
        row_indices = pc.index_in(
            encode_keys([batch[source] for source in sources]), key_codes
        )
        return values.take(row_indices.fill_null(len(key_codes)).to_numpy(), axis=1)

    return Computed(list(columns), sources, compute)


def materialize_summary(table: DataFrame) -> DataFrame:
    """Materialize a summary table so that it can be reused without recomputation."""
    return Lookup.of(table).frame
