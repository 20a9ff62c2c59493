"""Helpers for reading a corpus, building document join keys and materializing intermediate tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from panelcast.sources.tables import table_path
from panelcast.workspace import materialize_and_cleanup, materialize

# Applied while writing an intermediate table, unless already set on the session. These never affect results.
STEP_SPARK_CONF = {
    # By default Spark keeps shuffle files until a later garbage collection, so a multi-step pipeline
    # over a corpus would hold every step's shuffle files on local disk at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and Python hold several off-heap copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}
# Maximum number of 64-bit words in a broadcast Bloom filter: 64 MB including their indices.
MAX_FILTER_WORDS = 1 << 22

_KEYS_PER_WORD = 4


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a source directory."""
    return spark.read.parquet(table_path(source_dir, name))


def document_key() -> Column:
    """Return a non-null join key that matches only rows with the same id and text.

    Keys sort by id, with null ids last.
    """
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.select(name).schema[0].dataType.simpleString()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def selective_join(
    corpus_df: DataFrame, keys_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join a corpus with a materialized table that matches a small fraction of its documents."""
    return bloom_prefilter(corpus_df, keys_df, join_key).join(keys_df, join_key)


def bloom_prefilter(
    corpus_df: DataFrame,
    keys_df: DataFrame,
    join_key: str,
    max_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, with a false positive rate of about 0.5%, without shuffling the corpus.

    Uses a blocked Bloom filter, sized from the key count, that sets four bits in one word per key. Its size is capped
    at ``max_words``, beyond which the false positive rate rises. Filtering is skipped if the rate would exceed 1/6.
    """
    n_words = keys_df.count() // _KEYS_PER_WORD + 1
    if n_words > 4 * max_words:
        return corpus_df
    key_hash = xxhash64(join_key)
    word_index = shiftrightunsigned(key_hash, 24) % min(n_words, max_words)
    bit_positions = (
        pmod(shiftright(key_hash, shift), lit(64)) for shift in range(0, 24, 6)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(call_function("shiftleft", expr("1L"), bit)),
        bit_positions,
        lit(0),
    )
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(bit_or(bitmask).alias("bits"))
    )
    return corpus_df.join(
        bloom_df,
        (word_index == col("word")) & (col("bits").bitwiseAND(bitmask) == bitmask),
        "left_semi",
    )


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray | int]
) -> None:
    """Write a fitted model's arrays to a new Parquet table, one row per array."""
    rows = [
        {
            "name": name,
            "type": array.dtype.name,
            "shape": array.shape,
            "entries": array.ravel().astype(float),
        }
        for name, array in zip(arrays, map(np.asarray, arrays.values()))
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    table = spark.read.parquet(path).toArrow()
    rows = zip(table.drop_columns("entries").to_pylist(), table["entries"])
    return {
        row["name"]: np.array(entries.values, row["type"]).reshape(row["shape"])
        for row, entries in rows
    }


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` by writing it to the shared directory and reading it back."""
    with _step_spark_conf(df.sparkSession):
        return materialize(df, label)


def materialize_result(build_fn: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``build_fn`` like ``stored``, then delete the intermediate tables it created."""
    with _step_spark_conf(SparkSession.active()):
        return materialize_and_cleanup(build_fn, label)


@contextmanager
def _step_spark_conf(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in STEP_SPARK_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STEP_SPARK_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
