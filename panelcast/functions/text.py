"""Quoting and escaping helpers for SQL expression strings.

Expressions that are repeated for every factor are built as SQL strings, because Spark parses a string in one
call, whereas the ``Column`` API makes several JVM calls per operator.
"""

import json
import sys
from collections.abc import Iterable

from pyspark import cloudpickle

# Pickle by value because classes that are serialized to executors use these functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def quoted(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_expr(names: Iterable[str]) -> str:
    """Build a SQL array expression from column names."""
    return f"array({', '.join(map(quoted, names))})"


def string_literal(value: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: Iterable, element_type: str = "double") -> str:
    """Build a constant SQL array, mapping ``None`` to null. The optimizer folds it into a single literal."""
    return f"from_json({string_literal(json.dumps(list(values)))}, 'array<{element_type}>')"
