"""Corpus processing jobs. Each applies one operator, with its production settings, to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    collect_list,
    concat_ws,
    crc32,
    lit,
    nullif,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lakelearn.llm import recipe
from lakelearn.llm.embedding_dedup import near_duplicate_vectors
from lakelearn.llm.exact_dedup import find_copies
from lakelearn.llm.jaccard import near_duplicate_groups
from lakelearn.llm.licenses import fit_license_model, scan_licenses
from lakelearn.llm.mixing import mix
from lakelearn.llm.packing import pack
from lakelearn.llm.pii import find_personal_data
from lakelearn.llm.pii_formats import SEED_FORMATS
from lakelearn.llm.quality import fit_quality_model, score_quality
from lakelearn.llm.sharding import assign_shards
from lakelearn.llm.tables import DOCUMENTS, LABELS, PAGES, TEXTS
from lakelearn.llm.text import lower_ascii, null_to_empty
from lakelearn.llm.warc import parse_page_id, read_archives, write_archives
from lakelearn.sources.tables import EMBEDDINGS
from lakelearn.sources.workspace import resolve_output_folder


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets are linked by a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(TEXTS.read(spark, data_dir), width=4, threshold=0.85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus's total token count using the recipe's weights, with at most three epochs per document."""
    sampled = mix(
        recipe.with_domain(DOCUMENTS.read(spark, data_dir)),
        recipe.MIX_WEIGHTS,
        max_epochs=3,
    )
    levels = (
        F.col("path")[depth].alias(level)
        for depth, level in enumerate(recipe.MIX_WEIGHTS)
    )
    return sampled.select(
        "doc_id", *levels, "leaf_budget", "epoch", "tokens", "offset", "taken"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical documents, ignoring ASCII case, and mark the largest id in each group as kept."""
    documents = TEXTS.read(spark, data_dir)
    text = null_to_empty("text")
    join_keys = ["doc_id", "version"]
    digests = documents.select(
        "doc_id", xxhash64(text), sha2(lower_ascii(text), 256)
    ).toDF(*join_keys, "digest")
    digests = digests.groupBy(join_keys).agg(F.max("digest").alias("text_sha256"))
    return find_copies(documents).join(digests, join_keys).drop("version")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment with a checksum of its token ids."""
    documents = TEXTS.read(spark, data_dir)
    segments = pack(
        documents,
        recipe.tokenizer_path(tokenizer_dir),
        recipe.SEQUENCE_TOKENS,
        recipe.SEPARATOR_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families, or ``unknown``, along with the matched paragraphs."""
    documents = TEXTS.read(spark, data_dir)
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    families = nullif(
        array_join(sort_array(array_distinct(confirmed["family"])), ","), lit("")
    )
    return scan_licenses(documents, fit_license_model(documents)).select(
        "doc_id",
        coalesce(families, lit("unknown")).alias("licenses"),
        size(confirmed).alias("n_confirmed"),
        "findings",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's well-formed PII matches by kind, and list all its PII spans as ``kind:start:end``."""
    documents = TEXTS.read(spark, data_dir)
    kinds = list(SEED_FORMATS)
    span = struct(
        "start", array_position(lit(kinds), F.col("kind")), "end", "kind", "is_seed"
    )
    matches = (
        find_personal_data(documents)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    spans = coalesce("found", array())
    seeds = F.filter(spans, lambda span: span.is_seed)

    def count_seeds(kind: str) -> Column:
        return (
            size(F.filter(seeds, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(col: Column) -> Column:
        return array_join(
            transform(
                col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    report = (
        *map(count_seeds, kinds),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
    return (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(matches, "doc_id", "left")
        .select("doc_id", *report)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, with a checksum for verifying each text."""
    assignments = assign_shards(TEXTS.read(spark, data_dir), shards=24)
    # Shards are balanced by size, so a row's assignment after adding a shard cannot be predicted.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings linked by cosine similarity >= 0.98, and mark each group's smallest id as kept."""
    return near_duplicate_vectors(
        EMBEDDINGS.read(spark, data_dir), threshold=0.98, within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a neural network trained without labels from the 20% holdout set."""
    documents = TEXTS.read(spark, data_dir)
    model = fit_quality_model(
        documents, LABELS.read(spark, data_dir).filter(~recipe.is_held_out())
    )
    predicted = (F.col("score") >= recipe.MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", predicted
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, deduplicating large payloads, and return the records read back."""
    folder = resolve_output_folder(spark, output_dir, "warc_round_trip").path
    write_archives(PAGES.read(spark, data_dir), folder)
    return read_archives(spark, folder).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )
