"""A versioned store of trained forecasters in which readers never see a partial write.

A forecaster consists of several tables, which file systems cannot replace atomically. Each training
run therefore writes a new directory under ``versions`` and only then points the manifest at it. Earlier
versions are retained for active readers. Small live tables that are rewritten in full are published
the same way, but rotate through a fixed number of directories.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.sources.manifest import Manifest
from panelcast.sources.sinks import read_folders, write_tables
from panelcast.sources.tables import table_path

# Number of versions retained per live table. A reader must finish within LIVE_VERSIONS - 1 batches.
LIVE_VERSIONS = 16


def publish(
    spark: SparkSession,
    store: str,
    tables: Mapping[str, DataFrame],
    keep: int | None = None,
) -> str:
    """Publish small tables as the store's current version and return the version's path.

    If ``keep`` is set, they overwrite the version published ``keep`` releases earlier.
    """
    if keep is not None and keep < 2:
        raise ValueError(
            "at least two versions must be kept, so that the current one is never written over"
        )
    manifest = Manifest(spark, store)
    release = manifest.read().get("release", 0) + 1
    version = f"turn-{release % keep}" if keep else uuid.uuid4().hex
    version_path = f"{store}/versions/{version}"
    write_tables({name: df.coalesce(1) for name, df in tables.items()}, version_path)
    manifest.commit({"release": release, "version": version})
    return version_path


def get_current_version_path(spark: SparkSession, store: str) -> str:
    """Return the path of the latest committed version."""
    if (version := Manifest(spark, store).read().get("version")) is None:
        raise FileNotFoundError(f"nothing has been published in {store}")
    return f"{store}/versions/{version}"


def read_published(
    spark: SparkSession, store: str, name: str, schema: StructType
) -> DataFrame:
    """Read table ``name`` from the current version, or return an empty DataFrame if nothing is published yet."""
    if not Manifest(spark, store).read():
        return read_folders(spark, store, schema, [])
    path = table_path(get_current_version_path(spark, store), name)
    return read_folders(spark, path, schema, [path])
