"""Explicit schemas for every table that the library reads."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from panelcast.columns import ENTITY, FORECAST, MODEL, PERIOD, SEGMENT


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _resolve_key_type(stored_schema: StructType, entity: str = ENTITY) -> DataType:
    key_type = (
        stored_schema[entity].dataType if entity in stored_schema.names else LongType()
    )
    return LongType() if isinstance(key_type, IntegralType) else key_type


def with_stored_key_type(schema: StructType, stored_schema: StructType) -> StructType:
    """Return ``schema`` with the entity key type of ``stored_schema``. Integral types are widened to bigint."""
    return StructType(
        [
            (
                StructField(ENTITY, _resolve_key_type(stored_schema))
                if field.name == ENTITY
                else field
            )
            for field in schema
        ]
    )


def panel_schema(
    stored_schema: StructType,
    numeric_columns: Sequence[str],
    period: str = PERIOD,
    entity: str = ENTITY,
) -> StructType:
    """Build the panel schema: a bigint period, an entity key of any type, and the factor and return columns.

    The key and ``numeric_columns`` take their types from ``stored_schema``. Those of ``numeric_columns`` stored
    with a non-numeric type, as happens with NaN in JSON, are declared as doubles.
    """
    numeric_types = {
        field.name: field.dataType
        for field in stored_schema
        if isinstance(field.dataType, NumericType)
    }
    key_fields = _fields(LongType(), period) + _fields(
        _resolve_key_type(stored_schema, entity), entity
    )
    return StructType(
        key_fields
        + [
            StructField(name, numeric_types.get(name, DoubleType()))
            for name in numeric_columns
        ]
    )


def feed_schema(
    value_columns: Sequence[str], key_type: DataType = LongType()
) -> StructType:
    """Build the schema of feed messages, each with ``value_columns`` (factors or return) for one entity and period."""
    return StructType(
        _fields(LongType(), "message_id", PERIOD)
        + _fields(key_type, ENTITY)
        + _fields(TimestampType(), "sent_at")
        + _fields(DoubleType(), *value_columns)
    )


def imputation_schema(regime_columns: Sequence[str]) -> StructType:
    """Build the schema of a saved imputation lookup table keyed by ``regime_columns``."""
    return StructType(
        _fields(StringType(), "factor")
        + _fields(DoubleType(), *regime_columns, "fill_value")
    )


SUBMISSIONS = StructType(
    _fields(StringType(), MODEL)
    + _fields(LongType(), PERIOD, ENTITY)
    + _fields(IntegerType(), "revision")
    + _fields(DoubleType(), FORECAST)
    + _fields(TimestampType(), "sent_at")
)
FORECASTS = StructType(
    _fields(LongType(), PERIOD, ENTITY) + _fields(DoubleType(), FORECAST)
)
ENTITY_WEIGHTS = StructType(
    _fields(LongType(), ENTITY) + _fields(DoubleType(), "weight")
)
TERMS = StructType(
    _fields(StringType(), "bundle", SEGMENT, "stage", "term")
    + _fields(DoubleType(), "coef")
)
BINS = StructType(
    _fields(StringType(), "bundle", SEGMENT, "factor")
    + _fields(DoubleType(), "lo", "z")
)
INPUTS = StructType(
    _fields(StringType(), "bundle")
    + _fields(ArrayType(StringType()), "factors", "regimes")
)
