"""Spark SQL fragments for per-column expressions.

Operators build an expression for each column of a wide table. A SQL string needs one JVM call,
whereas the same expression built from ``Column`` operators needs dozens. Only column names and
numbers are interpolated here; strings that come from the data are always passed as literals.

Throughout the library, null, NaN and infinite values are all treated as missing.
"""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StructField


def quote(name: str) -> str:
    """Quote a column name as a single identifier, even if it has dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a value as a full-precision double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(items: Iterable[str]) -> str:
    """Build an array expression from SQL fragments."""
    return f"array({', '.join(items)})"


def as_double(name: str) -> str:
    """Cast the column to double."""
    return f"double({quote(name)})"


def is_finite(name: str) -> str:
    """Build a predicate: true for finite values, false for NaN or infinity, null for null."""
    return f"abs({as_double(name)}) < double('inf')"


def finite(name: str) -> str:
    """Cast the column to double, converting missing values to null."""
    return f"IF({is_finite(name)}, {as_double(name)}, NULL)"


def present(field: StructField) -> str:
    """Normalize a column of any type, converting missing values to null and -0.0 to 0.0."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"IF({is_finite(field.name)}, {quote(field.name)} + float(0), NULL)"
    return quote(field.name)


def label(field: StructField) -> str:
    """Cast the normalized column to string for use as a category label."""
    return f"string({present(field)})"


def clip(name: str, lower: float | None, upper: float | None) -> str:
    """Clip the column to the bounds, where ``None`` means unbounded. Missing values become null."""
    clipped = f"least(greatest({as_double(name)}, {number(lower)}), {number(upper)})"
    return f"IF({is_finite(name)}, {clipped}, NULL)"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true. The result is null if any condition is null."""
    return " + ".join(f"int({condition})" for condition in conditions) or "0"


def mean(value: str) -> str:
    """Build a mean aggregate, clipped so that centring a constant column gives exact zeros."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def varies(value: str) -> str:
    """Build an aggregate that tests for non-constant values without variance's rounding error."""
    return f"min({value}) < max({value})"
