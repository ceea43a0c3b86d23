"""Tests for query plan properties that matter at scale but are not visible in the results of small inputs."""

import re

import pytest
from pyspark.sql.functions import col, xxhash64

from lakelearn.operators.ordering import top_k
from lakelearn.operators.sizing import repartition_small_input
from lakelearn.plans.features.terms import tf_idf
from lakelearn.plans.monitoring.quality import class_report
from lakelearn.plans.regression.lines import grouped_regression
from lakelearn.sources.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE))


def test_deduplication_preserves_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of
):
    plan = plan_of(class_report(spark, awkward_dir))
    assert (
        "ReadSchema: struct<request_id:bigint,model_name:string,predicted:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(predicted)" in plan


def test_grouped_regression_uses_partial_aggregation_and_one_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(grouped_regression(spark, awkward_dir))
    assert count_shuffles(plan) == 1 and "partial_covar_pop" in plan


def test_tf_idf_weighting_does_not_shuffle(spark, awkward_dir, plan_of):
    assert count_shuffles(plan_of(tf_idf(spark, awkward_dir))) == 0


def test_top_k_discards_rows_before_the_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert "row_number(), 3, Partial" in plan_of(top_k(df, ["key"], ["id"], 3))


@pytest.mark.parametrize("files, expected", [(1, 1), (8, 0)])
def test_repartitions_only_when_input_has_too_few_files(
    spark, plan_of, files, expected
):
    df = materialize(
        spark.range(300_000, numPartitions=files).select(xxhash64("id").alias("id"))
    )
    assert count_shuffles(plan_of(repartition_small_input(df, "id"))) == expected
