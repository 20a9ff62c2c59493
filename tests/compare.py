"""Helpers for comparing Spark results with expected tables."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Column name patterns for each expected Spark type. The first match applies.
COLUMN_TYPES = {
    "bigint": r"n(_\w+)?|(\w+_)?timestamp|(\w+_)?id|frame_end|longest_gap",
    "int": r"(\w+_)?bucket|band|fold|grid_step|ordinal|revision|load_number",
    "boolean": r"is_\w+|rejected|scored|selected",
    "string": r"assigned_by|bundle|(\w+_)?name|factor|forecaster|(\w+_)?regime|model|segment|source|split(_by)?"
    r"|feed|population|stage|term|text|variant",
    "double": r".*",
}


def run_sql(source: Path, query: str) -> pd.DataFrame:
    """Run a DuckDB query with each table in ``source`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(source).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(query).to_arrow_table().to_pandas()


def read_output(spark: SparkSession, output_dir: Path | str, name: str) -> DataFrame:
    """Read a job's output table, casting a ``timestamp`` partition column back to ``bigint``.

    Partition directory names are untyped, so Spark infers ``int`` for small period values.
    """
    df = spark.read.parquet(f"{output_dir}/{name}.parquet")
    is_partitioned_by_period = any("/timestamp=" in file for file in df.inputFiles())
    return (
        df.withColumn("timestamp", df["timestamp"].cast("bigint"))
        if is_partitioned_by_period
        else df
    )


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Collect a result to pandas, first asserting that it has no NaNs because pandas also represents null as NaN."""
    if isinstance(df, pd.DataFrame):
        return df
    table = df.toArrow()
    for name, data_type in df.dtypes:
        assert (
            data_type != "double" or not pc.any(pc.is_nan(table[name])).as_py()
        ), f"NaN in {name}"
    return table.to_pandas()


def assert_same_rows(actual, expected, keys=None, atol=1e-10, rtol=1e-9) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order.

    If ``actual`` is a Spark DataFrame, its schema must also match ``COLUMN_TYPES``.
    ``keys`` defaults to the shortest prefix of the columns that uniquely identifies each row.
    """
    for name, data_type in actual.dtypes if isinstance(actual, DataFrame) else ():
        assert data_type == next(
            dtype
            for dtype, pattern in COLUMN_TYPES.items()
            if re.fullmatch(pattern, name)
        ), name
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if keys is None:
        prefixes = (
            list(expected.columns[:n]) for n in range(1, len(expected.columns) + 1)
        )
        keys = next(
            prefix for prefix in prefixes if not expected.duplicated(prefix).any()
        )
    actual, expected = (
        table.sort_values(keys, ignore_index=True) for table in (actual, expected)
    )
    for name in expected.columns:
        if expected[name].dtype.kind == "f" or actual[name].dtype.kind == "f":
            actual_values = actual[name].astype(float)
            expected_values = expected[name].astype(float)
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=rtol, atol=atol, err_msg=name
            )
        else:
            assert _to_nullable_list(actual[name]) == _to_nullable_list(
                expected[name]
            ), name


def _to_nullable_list(column: pd.Series) -> list:
    return [None if pd.isna(value) else value for value in column]


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column as a list, optionally sorted by the ``order_by`` columns."""
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]
