"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and sequence packing.

Each stage takes the session, the previous stage's output and the input table directory. Every stage
except the last returns a subset of its input rows with the schema unchanged. Null text is treated as
empty, rows with a null id are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, max_by, struct

from lakelearn.llm import recipe
from lakelearn.llm.exact_dedup import find_copies
from lakelearn.llm.jaccard import near_duplicate_groups
from lakelearn.llm.mixing import mix
from lakelearn.llm.packing import pack
from lakelearn.llm.quality import fit_quality_model, score_quality
from lakelearn.llm.tables import DOCUMENTS, LABELS
from lakelearn.operators.sizing import fits_broadcast
from lakelearn.sources.workspace import materialize, releases_scratch

# Mixing samples without replacement, so it must drop some data to approach the target weights.
MIXED_SHARE = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows whose id the quality classifier rejects. Nothing is rejected if there are no labels."""
    model = fit_quality_model(
        docs, LABELS.read(spark, sf_dir).filter(~recipe.is_held_out())
    )
    return _exclude_ids(
        docs, score_quality(docs, model).filter(col("score") < recipe.MIN_QUALITY)
    )


@releases_scratch
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicate texts, ignoring ASCII case and keeping the largest id. Returns one row per id."""
    return _deduplicate_by_id(_exclude_ids(docs, find_copies(docs).filter("NOT kept")))


@releases_scratch
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group (5-word shingles, Jaccard >= 0.8). Returns one row per id."""
    groups = near_duplicate_groups(docs, width=5, threshold=0.8)
    return _deduplicate_by_id(
        _exclude_ids(docs, groups.filter("doc_id <> component_id"))
    )


@releases_scratch
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole, non-empty documents by the recipe's weights, keeping all rows of each sampled id."""
    sample = mix(recipe.with_domain(docs), recipe.MIX_WEIGHTS, budget_share=MIXED_SHARE)
    return _exclude_ids(
        docs,
        docs.select("doc_id").join(
            sample.select("doc_id").distinct(), "doc_id", "left_anti"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the segments with their token ids and a CRC32 of those ids."""
    segments = pack(
        docs, recipe.tokenizer_path(), recipe.SEQUENCE_TOKENS, recipe.SEPARATOR_ID
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop null and excluded ids. Excluded ids are the smaller set, so a broadcast can often avoid shuffling text."""
    return _join_on_doc_id(
        docs.filter("doc_id IS NOT NULL"),
        materialize(excluded.select("doc_id").distinct()),
        "left_anti",
    )


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(
        broadcast(ids) if fits_broadcast(ids) else ids,
        docs["doc_id"] == ids["doc_id"],
        how,
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each id. Only rows with duplicate ids are shuffled."""
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    max_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = (
        _join_on_doc_id(docs, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )
    return _join_on_doc_id(docs, duplicate_ids, "left_anti").union(deduplicated)
