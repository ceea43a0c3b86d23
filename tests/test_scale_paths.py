"""Tests for code paths used only by large or skewed inputs, triggered on small data by lowering the thresholds."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, explode, expr, spark_partition_id

from lakelearn.catalog import JOBS
from lakelearn.operators import batches, itemsets, joins, pairs, sizing
from lakelearn.operators.baskets import Baskets
from lakelearn.operators.ordering import top_k, with_row_index, with_running_totals
from lakelearn.operators.text_models import TfIdfVectorizer
from lakelearn.settings import MAX_CLASSES, NEWTON_STEPS, PERCEPTRON_STEPS
from lakelearn.sources.tables import TICKETS
from lakelearn.sources.workspace import materialize
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    write_table,
)


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a 6,000-row DataFrame in which half the rows have key 0 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 200 END AS key"
    )
    return spark.range(6000, numPartitions=3).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, skewed, monkeypatch, many_partitions, how
):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    lookup_df = spark.range(150).selectExpr("id % 100 AS key", "id AS value")
    assert_same_rows(
        joins.salted_join(skewed, lookup_df, ["key"], how).collect(),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    joined_df = joins.salted_join(
        skewed, spark.range(200).selectExpr("id AS key", "id AS value"), ["key"], "left"
    )
    assert (
        max(Counter(joined_df.select(spark_partition_id()).collect()).values())
        < 6000 / 4
    )


@pytest.mark.parametrize("join", [joins.lookup, joins.lookup_thinned])
def test_lookup_avoids_partition_skew_from_duplicate_rows(
    spark, monkeypatch, many_partitions, join
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    facts_df = spark.range(6000, numPartitions=6).selectExpr(
        "id % 2 * (id % 200) AS key", "id % 2 * id AS id"
    )
    joined_df = join(
        facts_df, spark.range(200).selectExpr("id AS key", "id AS value"), ["key"]
    )
    assert (
        max(Counter(joined_df.select(spark_partition_id()).collect()).values())
        < 6000 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 4000])
def test_vocabulary_lookup_joins_frequent_and_rare_keys(
    spark, skewed, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    vocabulary_df = materialize(
        spark.range(190, numPartitions=1).selectExpr(
            "id AS key", "1000 DIV (id + 1) AS seen"
        )
    )
    joined_df = joins.lookup_vocabulary(skewed, vocabulary_df, ["key"], "seen", how)
    assert_same_rows(
        joined_df.collect(), skewed.join(vocabulary_df, "key", how).collect()
    )


def test_broadcast_check_uses_uncompressed_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 100_000)
    nested_df = spark.range(1000).selectExpr(
        "array(struct(repeat('x', 1000) AS text)) AS wide", "id"
    )
    materialized_df = materialize(nested_df)
    assert not sizing.fits_broadcast(materialized_df) and sizing.fits_broadcast(
        materialized_df.select("id")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(sizing.collect_bounded(spark.range(3), 3, "classes")) == 3
    with pytest.raises(sizing.ModelTooLarge, match="classes"):
        sizing.collect_bounded(spark.range(4), 3, "classes")


def test_collect_limit_is_configurable_and_error_includes_config_key(spark):
    with session_settings(spark, {MAX_CLASSES.name: "3"}), pytest.raises(
        sizing.ModelTooLarge, match=MAX_CLASSES.name
    ):
        sizing.collect_bounded(spark.range(4), MAX_CLASSES, "classes")


@pytest.mark.parametrize(
    "name, steps",
    [("churn_logistic", NEWTON_STEPS), ("vector_perceptron", PERCEPTRON_STEPS)],
)
def test_fit_warns_when_iteration_limit_is_reached(
    spark, awkward_dir, caplog, name, steps
):
    with session_settings(spark, {steps.name: "1"}):
        JOBS[name](spark, awkward_dir)
    assert f"after 1 steps. Raise {steps.name}" in caplog.text


def test_topic_model_supports_large_number_of_topics(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        TICKETS,
        [(i, None, START, START, "ka", f"topic {i}") for i in range(10_001)],
    )
    expected = [
        (token, n, math.log((n + 1) / 2), -math.log(10_001), 10_001)
        for token, n in [("", 0), ("ka", 1)]
    ]
    model_df = JOBS["topic_model_build"](spark, data_dir)
    assert_same_rows(model_df.groupBy(model_df.columns[1:]).count().collect(), expected)


def test_rare_texts_keep_distinct_tf_idf_vectors_in_large_corpus(spark):
    body_expr = "CASE WHEN id < 10 THEN 'nu pé' WHEN id < 20 THEN 'ro su' ELSE 'ka lo' END AS body"
    texts_df = spark.range(60_000).selectExpr("id", body_expr)
    vectors_df = TfIdfVectorizer.fit(texts_df, "id", "body").transform(
        texts_df.where("id IN (0, 10)"), "id", "body"
    )
    first, second = (row.features for row in vectors_df.collect())
    assert (first.norm(2), second.norm(2), first.dot(second)) == pytest.approx(
        (1, 1, 0)
    )


def test_row_index_and_running_totals_continue_across_range_partitions(
    skewed, many_partitions
):
    rows = skewed.toPandas().sort_values("id", ascending=False)
    groups = rows.groupby("key", dropna=False).id
    indexed_df = with_row_index(skewed, ["key"], [desc("id")], "position")
    assert_same_rows(
        indexed_df.select("id", "position").collect(), zip(rows.id, groups.cumcount())
    )
    totals_df = with_running_totals(skewed, ["key"], [desc("id")], ["id"])
    assert_same_rows(
        totals_df.drop("key").collect(),
        zip(rows.id, groups.cumsum(), groups.transform("sum")),
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_for_small_and_large_k(skewed, many_partitions, k):
    top_df = top_k(skewed, ["key"], [desc("id")], k).where("key = 0")
    assert_same_rows(
        top_df.select("rank", "id").collect(), zip(range(1, k + 1), range(5998, -1, -2))
    )


def test_tree_aggregation_merges_partial_sums(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    vectors = batches.VectorBatches.of(
        spark.range(500, numPartitions=9), expr("array(id, 1D)")
    )
    with vectors.cached() as cached:
        for source in (vectors, cached):
            np.testing.assert_array_equal(
                source.sum(lambda matrix: [matrix.sum(axis=0)]), [[124_750, 500]]
            )


@pytest.mark.parametrize("short_items, task_cells", [(3, 20), (256, 0), (256, 10_000)])
def test_itemsets_match_brute_force_enumeration(
    spark, monkeypatch, short_items, task_cells
):
    monkeypatch.setattr(itemsets, "TASK_CELLS", task_cells)
    monkeypatch.setattr(pairs, "SHORT_BASKET_ITEMS", short_items)
    rng = random.Random(0)
    baskets = [
        sorted(
            {str(int(rng.expovariate(0.3))) for _ in range(rng.choice([2, 2, 3, 3, 9]))}
        )
        for _ in range(150)
    ]
    subset_counts = Counter(
        s
        for items in baskets
        for n in range(len(items))
        for s in itertools.combinations(items, n + 1)
    )
    lines_df = spark.createDataFrame(
        enumerate(baskets), "basket long, items array<string>"
    )
    lines_df = lines_df.withColumn("item", explode("items"))
    actual = Baskets.from_lines(lines_df, min_support=0.04).itemsets().collect()
    assert {tuple(row.itemset): row.baskets for row in actual} == {
        s: n for s, n in subset_counts.items() if n >= 6
    }


def test_items_repeated_in_only_one_basket_are_pruned(spark, monkeypatch):
    monkeypatch.setattr("lakelearn.operators.baskets.MAX_UNPROVEN_ITEMS", 100)
    large_basket_df = spark.range(3000).selectExpr("0L AS basket", "id % 1000 AS item")
    lines_df = large_basket_df.union(
        spark.range(1, 3).selectExpr("id", "explode(array(7L, 8L))")
    )
    assert [
        row.items
        for row in Baskets.from_lines(lines_df, min_support=1.0).contents.collect()
    ] == [[7, 8]] * 3


def test_identical_large_baskets_yield_all_nonempty_subsets(spark):
    lines_df = spark.range(5).selectExpr(
        "id AS basket", "explode(sequence(1, 15)) AS item"
    )
    itemsets_df = Baskets.from_lines(lines_df, min_support=1.0).itemsets()
    assert (
        itemsets_df.count()
        == itemsets_df.select("itemset").distinct().count()
        == 2**15 - 1
    )
    assert itemsets_df.where("maximal").collect() == [
        (list(range(1, 16)), 15, 5, 1.0, True)
    ]


@pytest.mark.parametrize(
    "name", ["store_pair_rules", "brand_pair_rules", "stream_pair_counts"]
)
def test_large_baskets_are_counted_without_truncation(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(pairs, "SHORT_BASKET_ITEMS", 4)
    assert_matches_sql(JOBS[name](spark, awkward_dir), JOBS[name], awkward_dir)
