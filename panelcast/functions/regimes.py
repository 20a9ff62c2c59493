"""Column expressions that assign regime labels to rows."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, concat_ws, lit, when

from panelcast.columns import REGIME_VALUES

# Enough optional decimal places to format any double without scientific notation.
_DECIMAL_FORMAT = "0." + "#" * 340


def regime_by_sign(column: str) -> Column:
    """Return 'neg', 'zero' or 'pos' based on the sign of the value, or null if the value is null."""
    value = col(column)
    return when(value < 0, "neg").when(value == 0, "zero").when(value > 0, "pos")


def regime_by_value(column: str) -> Column:
    """Return 'neg', 'zero' or 'pos' for an exact match in ``REGIME_VALUES``, or null for any other value."""
    return coalesce(
        *(when(col(column) == value, name) for name, value in REGIME_VALUES.items())
    )


def regime_label(*columns: str, separator: str = " & ") -> Column:
    """Format one or more regime values as a readable label, such as '-0.5 & 0'. Nulls are shown as 'NA'."""
    # Adding zero normalizes -0.0 to 0.0.
    formatted = (
        call_function("format_number", col(c) + 0.0, lit(_DECIMAL_FORMAT))
        for c in columns
    )
    return concat_ws(separator, *(coalesce(value, lit("NA")) for value in formatted))
