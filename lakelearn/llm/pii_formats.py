"""Regexes and validators for well-formed PII and for other candidate identifiers.

The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and
prevent stack overflows on very long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    substring,
    when,
)


class PiiFormat(NamedTuple):
    """A regex ``pattern``, a cheaper prefilter ``hint`` with no false negatives, and a validator for matches."""

    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    digits = _digits(value)

    def luhn_term(position: Column) -> Column:
        term = substring(digits, -position, 1).cast("int") * (2 - position % 2)
        return when(term > 9, term - 9).otherwise(term)

    checksum = aggregate(
        sequence(lit(1), length(digits)), lit(0), lambda acc, pos: acc + luhn_term(pos)
    )
    return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


SEED_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    "ip": PiiFormat(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\.[0-9]", _is_ip_address
    ),
    "card": PiiFormat(r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+",
        lambda value: length(_digits(value)).between(10, 15),
    ),
}

# Candidate identifiers: digit groups, or words containing a digit or an at sign (including the obfuscated "[at]").
IDENTIFIER_HINT = r"[0-9@]|\[at\]"
_WORD = r"[\p{L}\p{N}_]"
CANDIDATE_FORMAT = PiiFormat(
    rf"(?<!{_WORD})(?<!{_WORD}[./-])(?:[+(]?[0-9](?:[\x20().-]{{0,2}}[0-9]){{5,}}+{_WORD}*+"
    rf"|(?=[\p{{L}}_./-]*+(?:{IDENTIFIER_HINT})){_WORD}++(?:(?:[@./-]|\[at\]|\[dot\]){_WORD}++)*+)",
    IDENTIFIER_HINT,
    lambda value: length(value).between(6, 254),
)
