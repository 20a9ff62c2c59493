"""Spark settings tuned for wide panels. They affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These can only be set at session startup.
STARTUP_SETTINGS = {
    # Jobs make several passes with the same generated code. Caching the compiled classes, and sharing them across
    # stages and streaming query sessions, saves more time than the passes themselves take on small inputs.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python stack frame for every operator slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark skips Arrow batch size checks when the byte limit is exactly this value.
_UNLIMITED_BATCH_BYTES = str(2**31 - 1)
# A quarter of Spark's default limit, which leaves headroom for keys and null masks.
_SAFE_BATCH_BYTES = 16 << 20


def start_session(
    app_name: str = "panelcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session, with ``settings`` as overrides. Other sessions work too, just slightly slower."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default runtime settings without overriding any already set on the session.

    Readers and jobs never call this on a caller-provided session.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # The JVM does not JIT-compile methods over 8000 bytes, which whole-stage codegen exceeds with a few
        # dozen factors. With this limit Spark falls back to smaller compiled methods for such stages.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # Tables partitioned by period have many directories; list them in one wave of tasks.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # A time filter leaves many input splits empty, so one split per core would leave most cores idle.
        "spark.sql.files.minPartitionNum": 3 * cores,
        # Per-file overhead dominates small partitioned writes, so they also benefit from several tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


@contextmanager
def fixed_width_batches(spark: SparkSession, n_numbers: int) -> Iterator[None]:
    """Skip Arrow batch size checks for jobs that send Python only ``n_numbers`` numeric columns plus numeric keys.

    Spark recomputes the batch size after every row, which costs more than reading the row. If the row limit already
    keeps batches small, this thread's jobs skip the check. The session is unchanged, and an explicit limit still applies.
    """
    context = spark.sparkContext
    previous_limit = context.getLocalProperty(BATCH_BYTES_SETTING)
    is_default = (
        previous_limit is None and spark.conf.get(BATCH_BYTES_SETTING, None) is None
    )
    if (
        is_default
        and 0
        < int(spark.conf.get(BATCH_ROWS_SETTING)) * n_numbers * 8
        <= _SAFE_BATCH_BYTES
    ):
        context.setLocalProperty(BATCH_BYTES_SETTING, _UNLIMITED_BATCH_BYTES)
    try:
        yield
    finally:
        context.setLocalProperty(BATCH_BYTES_SETTING, previous_limit)
