"""Streaming file source readers for message feeds."""

import hashlib
import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from panelcast.columns import TARGET
from panelcast.operators.lookup import materialize_summary
from panelcast.sources import schemas
from panelcast.sources.files import Location
from panelcast.sources.tables import null_if_not_finite, read_with_schema, table_path

# Maximum number of files read from a feed per micro-batch.
DEFAULT_FILES_PER_BATCH = 64
# Minimum number of micro-batches used to replay a single-file feed.
REPLAY_BATCHES = 3
# Watermark column of a timed backlog: every message sent before this time is guaranteed to have been read.
COMPLETE_BEFORE = "complete_before"

_SPLIT_BYTES = 256 << 20
_FILE_MODIFICATION_TIME = "_metadata.file_modification_time"


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    timed: bool = False,
) -> DataFrame:
    """Stream messages from a directory of Parquet files, replacing non-finite values with null.

    ``sent_at`` is dropped unless ``timed`` is set.
    """
    # By default Spark skips files more than a week older than the newest one. Raise maxFileAge so no message is lost.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    messages = null_if_not_finite(reader.parquet(path))
    return messages if timed else messages.drop("sent_at")


def _with_completeness_watermark(
    stream_df: DataFrame, static_df: DataFrame
) -> DataFrame:
    """Add ``COMPLETE_BEFORE``: the minimum ``sent_at`` of the message itself and of any file that may be unread.

    The file source reads files in modification time order, which may differ from event time order.
    """
    file_path = col("_metadata.file_path")
    stored_at = col(_FILE_MODIFICATION_TIME).alias("stored_at")
    file_stats = static_df.groupBy(stored_at).agg(
        F.min("sent_at").alias("first"),
        (F.min(file_path) < F.max(file_path)).alias("tied"),
    )
    newer_files_window = Window.orderBy(desc("stored_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earliest_unread = least(
        F.min("first").over(newer_files_window), when(col("tied"), col("first"))
    ).alias("unread")
    joined_df = stream_df.select("*", stored_at).join(
        materialize_summary(file_stats.select("stored_at", earliest_unread)),
        "stored_at",
        "left",
    )
    return joined_df.withColumn(COMPLETE_BEFORE, least("sent_at", "unread")).drop(
        "stored_at", "unread"
    )


class FeedBacklog:
    """Exposes the feeds stored in ``source`` as streams for a job that checkpoints under ``output``.

    A directory feed is streamed in place, regardless of its file count. The file source cannot stream a
    single file, so a single-file feed is range-partitioned by ``sent_at`` into files under ``output``. This
    happens once, and again only if the file is replaced.

    A checkpoint tracks files by name, so it is only valid for the feeds it was created with. These are
    recorded next to the checkpoint, and any other feed is rejected.

    If ``timed`` is set, the streams also include ``sent_at`` and ``COMPLETE_BEFORE``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        timed: bool = False,
    ):
        self._spark = spark
        self._source = source
        self._output = output
        self._files_per_batch = files_per_batch
        self._timed = timed

    def features(self, factors: Sequence[str]) -> DataFrame:
        """Stream the given factors from ``feature_feed``, for rows whose return is not yet known."""
        return self._open("feature_feed", schemas.feed_schema(factors))

    def returns(self) -> DataFrame:
        """Stream realised returns from ``return_feed``."""
        return self._open("return_feed", schemas.feed_schema([TARGET]))

    def submissions(self) -> DataFrame:
        """Stream forecasts by external forecasters from ``submissions``."""
        return self._open("submissions", schemas.SUBMISSIONS)

    def _open(self, feed_name: str, schema: StructType) -> DataFrame:
        path = table_path(self._source, feed_name)
        static_df = read_with_schema(self._spark, path, schema)
        location = Location(self._spark, path)
        self._claim(feed_name, location)
        if not location.is_file():
            return self._follow(path, static_df.schema, self._files_per_batch)

        staging_path = table_path(f"{self._output}/deliveries", feed_name)
        n_splits = math.ceil(location.size() / _SPLIT_BYTES)
        success_marker = Location(
            self._spark, f"{staging_path}/_cut-{location.version()}"
        )
        if not success_marker.exists():
            # Break ties by row position, so large numbers of identical messages do not skew the partitions.
            range_keys = ("sent_at", monotonically_increasing_id())
            staging_dir = Location(self._spark, staging_path)
            existing_files = set(staging_dir.names("/part-*"))
            static_df.repartitionByRange(
                REPLAY_BATCHES * n_splits, *range_keys
            ).write.mode("append").parquet(staging_path)
            # The files were written in parallel, so set increasing modification times to have them read in order.
            for mtime_ms, file_name in enumerate(
                sorted(set(staging_dir.names("/part-*")) - existing_files),
                int(1000 * time.time()),
            ):
                staging_dir.set_time(f"/{file_name}", mtime_ms)
            success_marker.touch()
        return self._follow(
            staging_path, static_df.schema, min(n_splits, self._files_per_batch)
        )

    def _follow(self, path: str, schema: StructType, files_per_batch: int) -> DataFrame:
        stream_df = read_feed(self._spark, path, schema, files_per_batch, self._timed)
        return (
            _with_completeness_watermark(
                stream_df, self._spark.read.schema(schema).parquet(path)
            )
            if self._timed
            else stream_df
        )

    def _claim(self, feed_name: str, location: Location) -> None:
        marker_name = f"{feed_name}-{'file' if location.is_file() else 'folder'}-{hashlib.sha256(location.uri().encode()).hexdigest()}"
        marker_dir = Location(self._spark, f"{self._output}/feeds")
        if set(marker_dir.names(f"/{feed_name}-*")) - {marker_name}:
            raise ValueError(
                f"{self._output} follows another {feed_name} than {location.uri()}; give this one its own output"
            )
        marker_dir.touch(f"/{marker_name}")
