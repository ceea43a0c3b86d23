"""PII detection by bootstrapped pattern extraction (based on Brin, 1998, and Agichtein and Gravano, 2000).

Well-formed email addresses, IP addresses, card numbers and phone numbers serve as seeds. The words
around an identifier form its context patterns, such as ``card number _``. Confidence propagates over a
bipartite graph of patterns and identifiers: patterns are scored by the identifiers they match across
the corpus, and identifiers by the patterns that match them. This detects PII that the seed formats miss,
such as a phone number without a country code. All steps run as DataFrame operations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    product,
    regexp_extract_all,
    reverse,
    right,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from lakelearn.llm.pii_formats import CANDIDATE_FORMAT, IDENTIFIER_HINT, SEED_FORMATS
from lakelearn.llm.text import select_texts
from lakelearn.operators.joins import lookup
from lakelearn.sources.workspace import materialize, releases_scratch

UNKNOWN = "unknown"

# Number of characters on each side of an identifier from which context patterns are extracted.
CONTEXT_CHARACTERS = 48


@releases_scratch
def find_personal_data(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_support: int = 3,
    min_confidence: float = 0.5,
    iterations: int = 4,
) -> DataFrame:
    """Detect PII and return one row per span.

    Output columns: ``doc_id``, ``kind``, ``start``, ``end``, ``value``, ``confidence`` and ``is_seed``.

    Offsets are in code points, and ``end`` is exclusive. Seeds are each kind's leftmost regex matches that
    pass validation, and may overlap seeds of other kinds. Discovered spans never overlap another span. A
    pattern is accepted once it matches ``min_support`` distinct labeled identifiers of one kind and reaches
    ``min_confidence``. Labels propagate at most ``iterations`` pattern hops from the seeds.

    Null and empty texts have no spans, and spans from duplicate rows are deduplicated. Ties between kinds
    resolve to the last in alphabetical order. Rows with a null ID are dropped.
    """
    texts = select_texts(rows, key, text)
    mentions = materialize(_extract_mentions(texts))
    seeds = mentions.filter(col("kind") != UNKNOWN)
    candidates = mentions.filter(col("kind") == UNKNOWN)
    graph = _build_pattern_graph(mentions, texts, min_support, min_confidence)
    discovered = _propagate_labels(graph, min_support, min_confidence, iterations)

    span_cols = ["doc_id", "kind", "start", "end", "value"]
    discovered_spans = lookup(
        candidates.select("doc_id", "start", "end", "value"), discovered, ["value"]
    )
    seed_spans = seeds.select(
        *span_cols, lit(1.0).alias("confidence"), lit(True).alias("is_seed")
    )
    return seed_spans.union(
        discovered_spans.select(*span_cols, "confidence", lit(False))
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return all seeds and the candidates that overlap no seed, with their offsets and context ``patterns``."""
    matches = (
        _find_matches(texts)
        .repartition("doc_id")
        .dropDuplicates(["doc_id", "version", "kind", "number"])
    )
    doc_window = Window.partitionBy("doc_id", "version")
    match_window = Window.partitionBy("doc_id", "version", "kind").orderBy("number")
    spans = matches.withColumn("end", F.sum("advance").over(match_window)).filter(
        "value IS NOT NULL"
    )
    spans = spans.withColumn("start", col("end") - length("value"))

    is_seed = col("kind") != UNKNOWN
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (prev_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    spans = spans.withColumn("stays", is_seed | ~overlaps_seed).filter("stays")

    words_before = reverse(_words("before"))
    words_after = _words("after")
    patterns = array(
        concat(get(words_before, 0), lit(" _")),
        concat(get(words_before, 1), lit(" "), get(words_before, 0), lit(" _")),
        concat(lit("_ "), get(words_after, 0), lit(" "), get(words_after, 1)),
    )
    return spans.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "value",
        array_compact(patterns).alias("patterns"),
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return all regex matches for each format, with each end offset relative to the previous match's end.

    Spark does not return match positions, so they are derived by summing match and gap lengths.
    Invalid matches are kept only for that sum and have a null ``value``.
    """
    formats = {**SEED_FORMATS, UNKNOWN: CANDIDATE_FORMAT}
    text = col("text")
    extracted = texts.filter(text.rlike(IDENTIFIER_HINT)).withColumns(
        {
            kind: when(
                text.rlike(fmt.hint), regexp_extract_all(text, lit(fmt.pattern), 0)
            )
            for kind, fmt in formats.items()
        }
    )
    kind_structs = (
        struct(
            lit(kind).alias("kind"),
            col(kind).alias("values"),
            when(array_size(kind) > 0, split(text, fmt.pattern)).alias("gaps"),
        )
        for kind, fmt in formats.items()
    )
    matches = extracted.select(
        "doc_id", xxhash64(text).alias("version"), inline(array(*kind_structs))
    )
    # Zip before exploding to avoid copying the full gaps array into every match row.
    zipped = arrays_zip(
        "values", "gaps", F.slice("gaps", 2, array_size("gaps")).alias("next_gaps")
    )
    matches = matches.select(
        "doc_id", "version", "kind", posexplode(zipped).alias("number", "match")
    )

    value = col("match.values")
    gap = col("match.gaps")
    next_gap = col("match.next_gaps")
    is_valid = coalesce(
        *(
            when(col("kind") == kind, fmt.is_valid(value))
            for kind, fmt in formats.items()
        )
    )
    validated = matches.filter(value.isNotNull()).withColumn("is_valid", is_valid)
    return validated.select(
        "doc_id",
        "version",
        "kind",
        "number",
        (length(gap) + length(value)).alias("advance"),
        when(col("is_valid"), value).alias("value"),
        when(col("is_valid"), right(gap, lit(CONTEXT_CHARACTERS))).alias("before"),
        when(col("is_valid"), left(next_gap, lit(CONTEXT_CHARACTERS))).alias("after"),
    )


def _words(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Build ``(pattern, value, kind)`` edges, pruning patterns that cannot reach the thresholds.

    A pattern's ``trials`` is its distinct identifier count, plus the occurrences of its phrase without an
    identifier, plus one for smoothing. This keeps common words and duplicate documents from inflating scores.
    """
    edges = mentions.select(explode("patterns").alias("pattern"), "value", "kind")
    edges = materialize(
        edges.groupBy("pattern", "value").agg(
            F.min("kind").alias("kind"), F.count("*").alias("hits")
        )
    )
    patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("values"), F.sum("hits").alias("hits")
    )
    patterns = patterns.filter(col("values") >= min_support).withColumn(
        "phrase", btrim("pattern", lit("_ "))
    )
    patterns = materialize(patterns)

    pattern_counts = patterns.join(
        _count_phrases(texts, patterns.select("phrase")), "phrase", "left"
    )
    misses = greatest(col("uses") - col("hits"), lit(0))
    eligible = pattern_counts.withColumn("trials", col("values") + misses + 1)
    eligible = eligible.filter(col("values") >= min_confidence * col("trials")).select(
        "pattern", "trials"
    )
    return materialize(lookup(edges.drop("hits"), materialize(eligible), ["pattern"]))


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the occurrences of each one- or two-word ``phrase`` across all texts."""
    last_words = materialize(
        phrases.select(substring_index("phrase", " ", -1).alias("word")).distinct()
    )
    # Use posexplode_outer so Spark does not infer a filter that would tokenize every text twice.
    words = texts.select(_words("text").alias("words")).select(
        "words", posexplode_outer("words").alias("at", "word")
    )
    words = lookup(
        words.select("word", get("words", col("at") - 1).alias("previous")),
        last_words,
        ["word"],
    )
    ngrams = words.select(
        explode(array("word", concat("previous", lit(" "), "word"))).alias("phrase")
    )
    return (
        lookup(ngrams, phrases, ["phrase"], "left_semi")
        .groupBy("phrase")
        .agg(F.count("*").alias("uses"))
    )


def _propagate_labels(
    graph: DataFrame, min_support: int, min_confidence: float, iterations: int
) -> DataFrame:
    """Return the ``value``, ``kind`` and ``confidence`` of candidates matched by accepted patterns."""
    seeds = graph.filter(col("kind") != UNKNOWN).withColumn("confidence", lit(1.0))
    candidates = graph.filter(col("kind") == UNKNOWN).drop("kind")
    discovered = seeds.select("value", "kind", "confidence").limit(0)
    count = 0
    for _ in range(iterations):
        labeled_edges = seeds.unionByName(lookup(candidates, discovered, ["value"]))
        scores = labeled_edges.groupBy("pattern", "kind").agg(
            F.count("*").alias("support"),
            (F.sum("confidence") / F.max("trials")).alias("score"),
        )
        scores = materialize(
            scores.filter(
                (col("support") >= min_support) & (col("score") >= min_confidence)
            )
        )
        noisy_or = 1 - product(1 - col("score"))
        votes = lookup(candidates, scores, ["pattern"]).groupBy("value", "kind")
        votes = votes.agg(F.round(noisy_or, 9).alias("confidence"))
        best_labels = votes.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        discovered = materialize(
            best_labels.select("value", "best.kind", "best.confidence")
        )
        count, prev_count = discovered.count(), count
        if count == prev_count:
            break
    return discovered
