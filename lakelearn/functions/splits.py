"""Deterministic evaluation splits based only on row id, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when

FOLDS = 5


def assign_fold(key: Column | str, num_folds: int = FOLDS) -> Column:
    """Map an integer key, including a negative one, to a fold from 0 to ``num_folds - 1``."""
    return pmod(key, lit(num_folds)).cast("int")


def is_held_out(key: Column | str) -> Column:
    """Return whether the key is in the holdout (test) fold."""
    return assign_fold(key) == 0


def assign_split(key: Column | str, has_label: Column | None = None) -> Column:
    """Assign labelled rows to ``'train'`` or ``'test'``, and all other rows to ``'score'``."""
    split = when(is_held_out(key), "test").otherwise("train")
    return split if has_label is None else when(has_label, split).otherwise("score")
