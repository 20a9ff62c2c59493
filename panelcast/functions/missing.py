"""Missing-value handling. Missing numbers are always null; NaN and infinities are converted on ingestion."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from panelcast.functions.text import quoted


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing non-finite values with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return expr(
        f"if(abs({quoted(column)}) < double('inf'), double({quoted(column)}), null)"
    )
