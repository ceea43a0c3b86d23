"""Column expressions for numbers that may be null, NaN or infinite."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, try_divide, when


def is_finite(col_name: str) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(col(col_name).cast("double")) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name).cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def tie_key(value: Column, decimals: int = 6) -> Column:
    """Build a sort key that treats values as tied when they are equal to ``decimals`` places.

    Floating-point sums depend on summation order, so rankings sort by this key and then by id.
    It orders like ``round`` but avoids that function's decimal arithmetic.
    """
    return rint(value * 10.0**decimals)


def double_array(values: Iterable[float | None]) -> Column:
    """An ``array<double>`` literal that keeps every bit of its values."""
    items = ("NULL" if value is None else f"'{float(value)!r}'" for value in values)
    return expr(f"CAST(array({', '.join(items)}) AS array<double>)")
