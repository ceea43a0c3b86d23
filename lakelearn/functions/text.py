"""Tokenizer shared by all text jobs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

TOKEN_PATTERN = r"\p{L}+"

# Sentinel for the aggregate row in tables keyed by token. Real tokens are never empty.
NO_TOKEN = ""


def tokens(text: Column | str) -> Column:
    """Lowercase the text and extract maximal runs of Unicode letters, in order. Null text yields no tokens."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def token_counts(text: Column | str) -> Column:
    """Return term frequencies as an array of ``(token, tf)`` in ascending token order.

    Run-length encoding the sorted tokens within each row avoids a shuffle.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        boundaries = F.filter(
            sequence(lit(0), size(sorted_tokens)),
            lambda i: ~get(sorted_tokens, i).eqNullSafe(get(sorted_tokens, i - 1)),
        )
        return evaluate_once(
            boundaries,
            lambda starts: transform(
                F.slice(starts, 2, size(starts)),
                lambda end, run_index: struct(
                    sorted_tokens[end - 1].alias("token"),
                    (end - starts[run_index]).cast("long").alias("tf"),
                ),
            ),
        )

    return evaluate_once(sort_array(tokens(text)), run_length_encode)


def token_fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of the token sequence, for grouping without shuffling the text."""
    return unhex(sha2(array_join(tokens(text), " "), 256))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable so Spark does not recompute it for every array element."""
    return transform(array(value), func)[0]
