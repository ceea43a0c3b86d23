"""Column expressions for validating vectors."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, col, size, when


def _all_finite(vector: Column) -> Column:
    # Unlike forall(), these two functions support codegen. array_max() detects NaN and +inf, and
    # array_contains() returns null instead of false when the array contains a null.
    return (array_max(vector) < math.inf) & array_contains(
        vector, -math.inf
    ).eqNullSafe(False)


def is_valid_vector(col_name: str, width: int) -> Column:
    """Return whether the array has exactly ``width`` elements, all finite. The result is never null."""
    vector = col(col_name)
    return vector.isNotNull() & (size(vector) == width) & _all_finite(vector)


def is_nonzero_vector(col_name: str) -> Column:
    """Return whether any element is non-zero, as required for cosine similarity."""
    return (array_max(col_name) > 0) | (array_min(col_name) < 0)


def vector_status(col_name: str, width: int) -> Column:
    """Return ``'ok'`` or the first failed check: ``'missing'``, ``'bad_length'`` or ``'bad_value'``."""
    vector = col(col_name)
    return (
        when(vector.isNull(), "missing")
        .when(size(vector) != width, "bad_length")
        .when(_all_finite(vector), "ok")
        .otherwise("bad_value")
    )
