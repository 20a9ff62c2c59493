"""The deduplicated ``winners`` table, which stores the latest messages and is the source for live results.

The table is partitioned by period and bucket. A batch reads and rewrites only the partitions that it affects.
Duplicates and superseded messages are dropped during the merge, so only the latest records are ever stored or reread.

Each partition is double-buffered across two ``side`` directories: a merge reads the active side and writes the other.
A manifest records each partition's active side, and replacing it commits the batch, so a failure at any point leaves
the table consistent. Merges are idempotent and do not depend on arrival order or batch boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from panelcast.columns import ENTITY, KEYS, PERIOD
from panelcast.functions.text import string_literal
from panelcast.sources.manifest import Manifest
from panelcast.sources.sinks import read_folders, write_by_period
from panelcast.sources.tables import table_path
from panelcast.workspace import temporary_tables

BUCKET = "bucket"

_SIDE = "side"


@dataclass(frozen=True)
class ChangeSet:
    """A message batch, its affected periods, and the deduplicated rows of the affected partitions, with ``bucket``."""

    batch: DataFrame
    periods: list[int]
    winners: DataFrame


@dataclass(frozen=True)
class DeduplicatedTable:
    """The ``winners`` table under ``output``, deduplicated by the ``choose`` function.

    Messages are hashed into ``n_buckets`` on the ``bucket_by`` column, which must put messages that can supersede
    each other in the same bucket. With a single bucket, a change set contains complete periods.
    """

    output: str
    choose: Callable[[DataFrame], DataFrame]
    n_buckets: int = 1
    bucket_by: str = ENTITY

    def bucket(self) -> Column:
        """Return the hash bucket expression for a message or a row derived from it."""
        return pmod(xxhash64(self.bucket_by), lit(self.n_buckets))

    def follow(
        self, stream: DataFrame, refresh: Callable[[ChangeSet], None]
    ) -> DataStreamWriter:
        """Return a writer that merges each micro-batch. Restarting on the same ``output`` resumes from the checkpoint."""
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: self.merge(batch_df, refresh)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint")

    def merge(self, batch_df: DataFrame, refresh: Callable[[ChangeSet], None]) -> None:
        """Upsert a batch, then call ``refresh`` to update downstream tables. Messages with a null key are ignored."""
        spark = batch_df.sparkSession
        path = table_path(self.output, "winners")
        manifest = Manifest(spark, path, "sides")
        messages = batch_df.dropna(subset=KEYS).withColumn(BUCKET, self.bucket())
        partition_expr = f"concat('/{PERIOD}=', {PERIOD}, '/{BUCKET}=', {BUCKET})"
        period_by_partition = dict(
            messages.select(PERIOD, BUCKET)
            .distinct()
            .selectExpr(partition_expr, PERIOD)
            .collect()
        )
        if not period_by_partition:
            return

        def read_partitions(sides: dict[str, int]) -> DataFrame:
            partition_paths = [
                f"{path}{partition}/{_SIDE}={sides[partition]}"
                for partition in period_by_partition
                if partition in sides
            ]
            return read_folders(spark, path, messages.schema, partition_paths)

        old_sides = manifest.read()
        new_sides = old_sides | {
            partition: 1 - old_sides.get(partition, 1)
            for partition in period_by_partition
        }
        side_one_partitions_sql = (
            ", ".join(
                string_literal(partition)
                for partition in period_by_partition
                if new_sides[partition]
            )
            or "''"
        )
        with temporary_tables():
            deduplicated_df = self.choose(
                read_partitions(old_sides).union(messages).drop(BUCKET)
            ).withColumn(BUCKET, self.bucket())
            write_by_period(
                deduplicated_df.withColumn(
                    _SIDE, expr(f"int({partition_expr} IN ({side_one_partitions_sql}))")
                ),
                path,
                (BUCKET, _SIDE),
            )
            manifest.commit(new_sides)
            refresh(
                ChangeSet(
                    messages,
                    sorted(set(period_by_partition.values())),
                    read_partitions(new_sides),
                )
            )
