"""Term statistics for a corpus with one document per row: vocabularies, TF-IDF weights and keywords."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    struct,
)

from lakelearn.functions.numeric import ratio_or_zero, tie_key
from lakelearn.functions.text import NO_TOKEN, token_counts, tokens
from lakelearn.operators.joins import lookup, lookup_vocabulary
from lakelearn.operators.ordering import top_k, with_row_index
from lakelearn.sources.workspace import materialize


def tf_idf(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per distinct ``token``, with ``tf``, ``doc_freq`` and TF-IDF ``weight``.

    Term frequencies are computed within each row, so only the vocabulary is shuffled.
    """
    # Append NO_TOKEN to every document to get the total document count in the same pass.
    doc_tokens = df.select(
        explode(array_append(array_distinct(tokens(text_col)), NO_TOKEN)).alias("token")
    )
    doc_freqs = materialize(
        doc_tokens.groupBy("token").agg(F.count("*").alias("doc_freq"))
    )
    num_docs = doc_freqs.agg(F.max("doc_freq")).first()[0] or 0
    terms = df.select("*", inline(token_counts(text_col))).drop(text_col)
    weight = col("tf") * _idf(num_docs)
    return lookup_vocabulary(terms, doc_freqs, ["token"], "doc_freq").select(
        *terms.columns, "doc_freq", weight.alias("weight")
    )


def build_vocabulary(
    df: DataFrame, text_col: str, is_held_out: Column, min_texts: int
) -> DataFrame:
    """Return tokens found in at least ``min_texts`` training documents, with ``token_index`` by descending frequency.

    Held-out documents contribute only to ``held_out_occurrences``.
    """
    terms = df.select(is_held_out.alias("held_out"), inline(token_counts(text_col)))
    counts = terms.groupBy("token").agg(
        expr("count_if(NOT held_out) AS doc_freq"),
        expr("sum(IF(held_out, 0, tf)) AS occurrences"),
        expr("sum(IF(held_out, tf, 0)) AS held_out_occurrences"),
    )
    frequent_tokens = counts.filter(col("doc_freq") >= min_texts)
    vocabulary = with_row_index(
        frequent_tokens, [], [desc("occurrences"), "token"], "token_index"
    )
    return vocabulary.select(
        "token", "token_index", "doc_freq", "occurrences", "held_out_occurrences"
    )


def extract_keywords(
    df: DataFrame, text_col: str, group_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` tokens per group by mean TF-IDF weight, as ``rank``, ``token`` and ``score``.

    Term frequencies are normalized by document length. A token's IDF is constant across documents, so
    it is applied after the per-group aggregation and the input is scanned only once.
    """
    term_stats, num_docs = _aggregate_term_stats(df, text_col, group_col)
    scored_df = term_stats.withColumn(
        "score", col("shares") * _idf(num_docs) / col("size")
    )
    return _select_top_tokens(
        scored_df, [group_col], "score", count, decimals=9
    ).select(group_col, "rank", "token", "score")


def select_tokens(
    df: DataFrame, text_col: str, label_col: str, count: int
) -> DataFrame:
    """Select the ``count`` tokens whose presence is most associated with the label, by Pearson's ``chi_squared``.

    The statistic is rearranged so that classes without the token contribute zero and need no row.
    """
    term_stats, num_docs = _aggregate_term_stats(df, text_col, label_col)
    sums = term_stats.groupBy("token", "doc_freq").agg(
        expr("sum(holders / size * holders) AS observed")
    )
    doc_fraction = col("doc_freq") / num_docs
    chi_squared = ratio_or_zero(
        col("observed") - doc_fraction * col("doc_freq"),
        doc_fraction * (1 - doc_fraction),
    )
    top_tokens = _select_top_tokens(
        sums.withColumn("chi_squared", chi_squared),
        [],
        "chi_squared",
        count,
        decimals=6,
    )
    return top_tokens.select("rank", "token", "doc_freq", "chi_squared")


def _aggregate_term_stats(
    df: DataFrame, text_col: str, group_col: str
) -> tuple[DataFrame, int]:
    """Return term statistics per group and token, along with the total document count.

    Each row has ``size`` (documents in the group), ``holders`` (those containing the token), ``shares``
    (the sum of its length-normalized term frequencies) and ``doc_freq`` (across all groups).
    """
    docs = df.select(group_col, token_counts(text_col).alias("terms"))
    docs = docs.withColumn(
        "length", expr("aggregate(terms.tf, 0L, (total, tf) -> total + tf)")
    )
    sentinel_term = struct(
        lit(NO_TOKEN).alias("token"), lit(0).cast("long").alias("tf")
    )
    terms = docs.select(
        group_col, "length", inline(array_append("terms", sentinel_term))
    ).groupBy(group_col, "token")
    sums = materialize(
        terms.agg(
            F.count("*").alias("holders"), expr("sum(try_divide(tf, length)) AS shares")
        )
    )

    group_sizes = materialize(
        sums.filter(col("token") == NO_TOKEN).select(
            group_col, col("holders").alias("size")
        )
    )
    doc_freqs = (
        sums.filter(col("token") != NO_TOKEN)
        .groupBy("token")
        .agg(F.sum("holders").alias("doc_freq"))
    )
    return (
        lookup(sums, group_sizes, [group_col]).join(doc_freqs, "token"),
        group_sizes.agg(F.sum("size")).first()[0] or 0,
    )


def _select_top_tokens(
    scored_df: DataFrame,
    group_cols: list[str],
    score_col: str,
    count: int,
    decimals: int,
) -> DataFrame:
    rounded_df = scored_df.withColumn("rounded", tie_key(col(score_col), decimals))
    return top_k(rounded_df, group_cols, [desc("rounded"), "token"], count)


def _idf(num_docs: int) -> Column:
    return log((num_docs + 1) / (col("doc_freq") + 1))
