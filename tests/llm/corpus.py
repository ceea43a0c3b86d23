"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "salt version bucket block name width position rank level keep_id kept label load pivot digest root first path "
    "tokens epoch offset group size rows shard slot lane kind value start end email words score count scope copies "
    "findings ids row domain _key _n _salt _range"
).split()

SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ro", "su", "ta", "ve", "да"]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randrange(1, 5))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, blanks, very long texts and words, ties, a duplicate row and a null id."""
    long_text = generate_text(random.Random(1), 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "Ka",
        "ka",
        "É ka",
        "é ka",
        "ka lo 📦\0",
        "z" * 70_000,
        long_text,
        long_text + " lo",
    ]
    return [*enumerate(texts, -len(texts)), (-7, "ka"), (None, "ka lo mi")]


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, with extra columns to expose column name collisions."""
    rows, empty_df = list(rows), spark.createDataFrame([], schema)
    table = pa.Table.from_pylist(
        [dict(zip(empty_df.columns, row)) for row in rows],
        empty_df.limit(0).toArrow().schema,
    )
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in empty_df.columns
    )
    return (
        spark.createDataFrame(table, empty_df.schema)
        .repartition(3, empty_df.columns[0])
        .select("*", *extra_columns)
    )


def index_texts_by_id(documents: Iterable[tuple]) -> dict[int, str]:
    return {doc_id: text or "" for doc_id, text, *_ in documents if doc_id is not None}


def shingles(text: str, width: int) -> set[bytes]:
    words = text.encode().lower().split()
    return {
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {b""}


def find_jaccard_edges(
    texts: Mapping[int, str], width: int, threshold: str
) -> list[tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    min_similarity = Fraction(threshold)
    pairs = combinations((doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2)
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    return [
        (b, a)
        for a, b, overlap in overlaps
        if overlap
        and overlap
        >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def find_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
