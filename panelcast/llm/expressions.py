"""Column expressions that avoid quadratic-time array operations on very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark re-evaluates any expression referenced in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    highest_bit = length(F.bin(size(sorted_array))) - 1
    return aggregate(sequence(highest_bit, lit(0)), lit(0), advance)


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Return whether an ascending array contains the non-null ``value``. A null array is treated as empty."""
    return let(
        value,
        lambda target: get(
            sorted_array, bisect_right(sorted_array, target) - 1
        ).eqNullSafe(target),
    )
