"""Intermediate tables in the cluster's shared directory.

They are stored as plain Parquet tables under ``spark.checkpoint.dir``, so they survive executor
loss and downstream reads benefit from column pruning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Writer options for rows with large arrays. Each task buffers a full row group, so small groups limit heap usage.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}

_tracked_locations: ContextVar[list[Location]] = ContextVar("made_in_block")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"panelcast-{spark.sparkContext.applicationId}"
    return f"{get_shared_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_path: str | None) -> str:
    """Return the job's output path, defaulting to a new scratch path."""
    return output_path or new_scratch_path(spark, "output")


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage so it can be reused without recomputation."""
    return materialize_and_cleanup(lambda: df, prefix, options)


def materialize_and_cleanup(
    build_fn: Callable[[], DataFrame],
    prefix: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    with temporary_tables():
        df = build_fn()
        spark = df.sparkSession
        path = new_scratch_path(spark, prefix)
        df.write.options(**(options or {})).parquet(path)
    if (locations := _tracked_locations.get(None)) is not None:
        locations.append(Location(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables that ``materialize`` creates inside the block and delete only those on exit.

    DataFrames that read these tables must not be used after the block.
    """
    locations = []
    token = _tracked_locations.set(locations)
    try:
        yield
    finally:
        _tracked_locations.reset(token)
        for location in locations:
            location.remove()
