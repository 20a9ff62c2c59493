"""Batch readers. A *source* is a directory that stores each table as ``NAME.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NullType, StructType

from panelcast.columns import ENTITY, PERIOD, TARGET
from panelcast.functions.missing import finite_or_null
from panelcast.functions.text import quoted
from panelcast.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema``, raising on a missing column instead of letting Spark fill it with nulls.

    The entity key keeps its stored type, such as string.
    """
    stored_schema = spark.read.parquet(path).schema
    _require_columns(schema.names, stored_schema.names, path)
    return spark.read.schema(
        schemas.with_stored_key_type(schema, stored_schema)
    ).parquet(path)


def _require_columns(
    required_cols: Sequence[str], available_cols: Sequence[str], path: str
) -> None:
    if missing_cols := [name for name in required_cols if name not in available_cols]:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_cols)}")


def null_if_not_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, data_type in df.dtypes
            if data_type == "double"
        }
    )


def load_panel(
    spark: SparkSession,
    path: str,
    factors: Sequence[str] | None = None,
    *,
    period: str = PERIOD,
    entity: str = ENTITY,
    target: str = TARGET,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a panel's keys, the given factors and its target, replacing non-finite values with null.

    ``period``, ``entity`` and ``target`` are the source column names, which are renamed to the library's
    standard names. If ``factors`` is omitted, all remaining columns are factors. The factors and target may
    have any numeric type and are read as doubles; the entity key may have any type. ``file_format`` is any format
    that stores column names, such as Parquet, ORC or JSON, as a single file or a partitioned directory.
    """
    stored_schema = spark.read.load(path, file_format).schema
    if factors is None:
        factors = [
            name for name in stored_schema.names if name not in (period, entity, target)
        ]
    if conflicting_cols := [
        name for name in factors if name.lower() in (PERIOD, ENTITY, TARGET)
    ]:
        raise ValueError(
            f"the factor(s) {', '.join(conflicting_cols)} would have the name of a key or of the target"
        )
    schema = schemas.panel_schema(stored_schema, [*factors, target], period, entity)
    _require_columns(schema.names, stored_schema.names, path)
    non_numeric_cols = [
        name
        for name in (*factors, target)
        if stored_schema[name].dataType not in (schema[name].dataType, NullType())
    ]
    if non_numeric_cols and file_format != "json":
        raise ValueError(
            f"the panel column(s) {', '.join(non_numeric_cols)} must be numeric"
        )
    # Spark puts partition columns last regardless of the schema order, so select columns by name.
    return spark.read.load(path, file_format, schema).select(
        col(quoted(period)).alias(PERIOD),
        col(quoted(entity)).alias(ENTITY),
        *(finite_or_null(name).alias(name) for name in factors),
        finite_or_null(target).alias(TARGET),
    )


def read_panel(
    spark: SparkSession, source: str, factors: Sequence[str] = ()
) -> DataFrame:
    """Read the keys, the given factors and the return from a source's ``factor_panel`` table."""
    return load_panel(spark, table_path(source, "factor_panel"), factors)


def read_full_panel(
    spark: SparkSession, source: str, required_factors: Sequence[str] = ()
) -> DataFrame:
    """Read a source's ``factor_panel`` table with all its factors, raising if any ``required_factors`` are missing."""
    path = table_path(source, "factor_panel")
    panel = load_panel(spark, path)
    _require_columns(required_factors, panel.columns, path)
    return panel


def read_submissions(spark: SparkSession, source: str) -> DataFrame:
    """Read a source's ``submissions`` table: raw submitted forecasts, including revisions and duplicates."""
    return null_if_not_finite(
        read_with_schema(spark, table_path(source, "submissions"), schemas.SUBMISSIONS)
    )


def read_entity_weights(spark: SparkSession, source: str) -> DataFrame:
    """Read a source's ``entity_weights`` table: the weight of each entity in weighted scores."""
    return null_if_not_finite(
        read_with_schema(
            spark, table_path(source, "entity_weights"), schemas.ENTITY_WEIGHTS
        )
    )
