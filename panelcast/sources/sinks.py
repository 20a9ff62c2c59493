"""Table writers. All overwrites are idempotent, so an interrupted job can safely be rerun."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelcast.columns import PERIOD
from panelcast.concurrency import run_concurrently
from panelcast.sources.files import Location
from panelcast.sources.tables import table_path


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` with ``rows`` and return the written table."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(write_table, df, folder, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_by_period(
    rows: DataFrame, path: str, subpartition_columns: Sequence[str] = ()
) -> None:
    """Write ``rows`` partitioned by period, then by ``subpartition_columns``.

    Partitions present in ``rows`` are overwritten; all others are left unchanged.
    """
    overwrite_partitions(rows, path, [PERIOD, *subpartition_columns])


def overwrite_partitions(
    rows: DataFrame, path: str, partition_columns: Sequence[str]
) -> None:
    """Write ``rows`` with dynamic partition overwrite, replacing only the partitions present in ``rows``."""
    _partitioned_writer(rows, partition_columns, "dynamic").parquet(path)


def append_by_period(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to their period partitions. Not idempotent: a rerun writes duplicates."""
    rows.hint("rebalance", PERIOD).write.partitionBy(PERIOD).mode("append").parquet(
        path
    )


def overwrite_all_periods(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Fully overwrite table ``name`` with ``rows``, partitioned by period, and return the written table."""
    path = table_path(folder, name)
    _partitioned_writer(rows, [PERIOD], "static").parquet(path)
    return read_stored(rows.sparkSession, path, rows.schema)


def _partitioned_writer(
    rows: DataFrame, partition_columns: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    """Build a writer that rebalances so small partitions get one file and large ones are split across tasks."""
    writer = rows.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)


def write_empty_periods(
    spark: SparkSession, path: str, schema: StructType, periods: Iterable[int]
) -> None:
    """Truncate the partitions of periods that no longer have rows, which ``write_by_period`` skips."""
    for partition_path in _list_partition_paths(spark, path, periods):
        _empty_dataframe(spark, schema).drop(PERIOD).write.mode("overwrite").parquet(
            partition_path
        )


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType,
    periods: Iterable[int] | None = None,
) -> DataFrame:
    """Read a table written by this library, or return an empty DataFrame if it does not exist yet.

    For a table partitioned by period, ``periods`` limits which partitions are listed and read.
    """
    return read_folders(
        spark, path, schema, _list_partition_paths(spark, path, periods)
    )


def read_folders(
    spark: SparkSession, path: str, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read the given partition directories of the table at ``path`` without listing the others."""
    if not folders:
        return _empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*folders)
        .select(*schema.names)
    )


def _list_partition_paths(
    spark: SparkSession, path: str, periods: Iterable[int] | None
) -> list[str]:
    table = Location(spark, path)
    suffixes = (
        [""] if periods is None else [f"/{PERIOD}={period}" for period in periods]
    )
    return [path + suffix for suffix in suffixes if table.exists(suffix)]


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
