"""Panel storage bucketed by entity, so that per-entity time series operations need no shuffle.

The store is a Parquet table, bucketed by entity and sorted by entity and period, with one partition per load. Rows are
shuffled once, at load time. Spark only gets bucketing metadata from its catalog, so the manifest records the layout
and each session registers an external table from it. No shared metastore is needed.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from panelcast.columns import ENTITY, PERIOD
from panelcast.functions.text import quoted, string_literal
from panelcast.operators.decomposition import with_market
from panelcast.operators.panel import validate_keys
from panelcast.sources.files import Location
from panelcast.sources.manifest import Manifest
from panelcast.sources.tables import table_path
from panelcast.stores.loads import filter_new_periods
from panelcast.workspace import temporary_tables

DEFAULT_BUCKETS = 64
# Target in-memory size of a bucket during the sort, where each value takes eight bytes regardless of file compression.
BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 100_000

_AUTO_BUCKETED_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


def estimate_bucket_count(panel: DataFrame) -> int:
    """Estimate the bucket count that keeps each bucket within ``BUCKET_BYTES``, with at least one bucket per core."""
    min_buckets = math.ceil(panel.count() * len(panel.columns) * 8 / BUCKET_BYTES)
    return min(
        max(min_buckets, panel.sparkSession.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )


class EntityStore:
    """The ``entity_history`` table under ``base_dir``: all loaded rows and columns, plus a ``market`` column.

    The first load fixes the schema and ``n_buckets``, which determines the parallelism of a bucketed scan.
    Each load adds one file per bucket; use ``compact`` to merge them.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        self._spark = spark
        self._folder = base_dir
        self._n_buckets = n_buckets
        self._uri = self._table_uri({})
        self._manifest = Manifest(spark, self._uri)

    def add(self, load_df: DataFrame) -> None:
        """Append complete periods in ``load_panel`` format, in any order. Already loaded periods are skipped."""
        if conflicting_cols := [
            name
            for name in load_df.columns
            if name.lower() in ("market", "load_number")
        ]:
            raise ValueError(
                f"rename the column(s) {', '.join(conflicting_cols)}: the store uses these names itself"
            )
        if not self._manifest.read():
            schema_ddl = f"{load_df.schema.toNullable().toDDL()}, market double"
            self._manifest.commit(
                {
                    "columns": schema_ddl,
                    "n_buckets": self._n_buckets,
                    "n_loads": 0,
                    "periods": {},
                }
            )
        state = self._manifest.read()
        schema = StructType.fromDDL(state["columns"])
        if dict(load_df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema[:-1]
        }:
            raise ValueError(f"the load's columns differ from those of {self._uri}")
        new_df, period_counts = filter_new_periods(load_df, state["periods"])
        if not period_counts:
            return
        new_state = state | {
            "n_loads": state["n_loads"] + 1,
            "periods": state["periods"] | period_counts,
        }
        with temporary_tables():
            self._commit_load(
                with_market(validate_keys(new_df)).select(*map(quoted, schema.names)),
                new_state,
            )

    def compact(self, n_buckets: int | None = None) -> list[str]:
        """Compact all loads into one, so that each bucket is a single sorted file.

        No shuffle is needed unless ``n_buckets`` changes the bucket count.

        Rows are written to a new table next to the old one, and readers switch to it atomically. Returns the
        obsolete directories, which are left in place for in-flight readers and can be deleted once those finish.
        """
        df, state = self.read(), self._manifest.read()
        layout = {"n_loads": 1, "n_buckets": n_buckets or state["n_buckets"]}
        if layout.items() <= state.items():
            return []
        with _force_bucketed_scan(self._spark):
            self._commit_load(
                df, state | layout | {"n_rewrites": state.get("n_rewrites", 0) + 1}
            )
        old_uri = self._table_uri(state)
        return [
            f"{old_uri}/{name}"
            for name in Location(self._spark, old_uri).names("/load_number=*")
        ]

    def read(self) -> DataFrame:
        """Read all committed loads. Aggregations, windows and joins by entity need no shuffle on the result."""
        if not (state := self._manifest.read()):
            raise FileNotFoundError(f"nothing has been loaded into {self._uri}")
        table = self._declare(state)
        self._spark.catalog.recoverPartitions(table)
        return (
            self._spark.table(table)
            .filter(col("load_number") <= state["n_loads"])
            .drop("load_number")
        )

    def _commit_load(self, df: DataFrame, state: dict) -> None:
        """Write the latest load in ``state``, then commit the manifest to make it visible to readers."""
        target = f"{self._declare(state)} PARTITION (load_number = {state['n_loads']})"
        # Repartitioning uses the same hash as bucketing, so each task writes exactly one file.
        self._spark.sql(
            f"INSERT OVERWRITE {target} TABLE {{rows}}",
            rows=df.repartition(state["n_buckets"], ENTITY),
        )
        self._manifest.commit(state)

    def _table_uri(self, state: dict) -> str:
        suffix = f"_{state['n_rewrites']}" if "n_rewrites" in state else ""
        return Location(
            self._spark, table_path(self._folder, f"entity_history{suffix}")
        ).uri()

    def _declare(self, state: dict) -> str:
        """Register the table in the session catalog and return its name.

        The name is derived from a hash of the layout, so the catalog entry is never stale.
        """
        uri = self._table_uri(state)
        layout = json.dumps([uri, state["columns"], state["n_buckets"]])
        table = f"panelcast_entities_{hashlib.sha256(layout.encode()).hexdigest()[:24]}"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({state['columns']}, load_number int) USING parquet "
            f"PARTITIONED BY (load_number) CLUSTERED BY ({ENTITY}) SORTED BY ({ENTITY}, {PERIOD}) "
            f"INTO {state['n_buckets']} BUCKETS LOCATION {string_literal(uri)}"
        )
        return table


@contextmanager
def _force_bucketed_scan(spark: SparkSession) -> Iterator[None]:
    """Force one scan task per bucket. By default Spark does this for joins and aggregations, but not for writes."""
    previous_value = spark.conf.get(_AUTO_BUCKETED_SCAN)
    spark.conf.set(_AUTO_BUCKETED_SCAN, "false")
    try:
        yield
    finally:
        spark.conf.set(_AUTO_BUCKETED_SCAN, previous_value)
