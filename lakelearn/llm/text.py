"""Text column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    sha2,
    translate,
    unhex,
    when,
)

from lakelearn.operators.sizing import repartition_small_input

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_texts(df: DataFrame, key: str, text: str, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Null text becomes empty, and rows with a null id are dropped."""
    texts = df.select(
        df[key].cast("long").alias("doc_id"),
        null_to_empty(df[text]).alias("text"),
        *extra_cols
    )
    return repartition_small_input(texts.filter("doc_id IS NOT NULL"), "doc_id")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def sha256_bytes(value: Column | str) -> Column:
    return unhex(sha2(value, 256))
