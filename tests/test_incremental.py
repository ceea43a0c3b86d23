"""Tests for incremental jobs: multiple loads, reruns and failures must give the same result as one full run."""

from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from lakelearn.catalog import JOBS
from lakelearn.operators import pairs
from lakelearn.plans.text.topic_corrections import (
    IncrementalTokenCounts,
    topic_model_merge,
)
from lakelearn.plans.text.topic_model import (
    score_tickets,
    topic_batch_scoring,
    topic_model_build,
)
from lakelearn.settings import HISTORY_VERSIONS
from lakelearn.sources import tables
from lakelearn.sources.folders import Folder
from lakelearn.sources.tables import (
    BASKET_LINES,
    FEATURE_VECTORS,
    OUTCOMES,
    PREDICTION_LOG,
    TICKETS,
    TOPIC_CORRECTIONS,
)
from lakelearn.streaming.centres import stream_kmeans, stream_vector_scoring
from lakelearn.streaming.history import HistoryTable
from lakelearn.streaming.pair_counts import PairCounts, stream_pair_counts
from lakelearn.streaming.prices import stream_price_scaler
from lakelearn.streaming.runner import STATE_SETTINGS
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    append_table_file,
    read_rows,
    read_vectors,
    squared_distances,
    read_output_table,
    write_table,
)


@contextmanager
def stopped_before_commit_of(table: str):
    """Inject a failure between writing and committing the table's files, and assert that the job raises it."""
    original_touch = Folder.touch

    def fail_on_commit(folder: Folder, name: str) -> None:
        if folder.path.endswith(f"/{table}/_commits"):
            raise RuntimeError("stopped by the test")
        original_touch(folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "touch", fail_on_commit)
        yield


@pytest.mark.parametrize(
    "name, inputs, last_table",
    [
        ("stream_topic_counts", [TICKETS], "counts"),
        ("stream_price_scaler", [BASKET_LINES], "statistics"),
        ("stream_pair_counts", [BASKET_LINES], "pair_counts"),
        ("stream_daily_confusion", [PREDICTION_LOG, OUTCOMES], "counts"),
        ("daily_model_report", [PREDICTION_LOG, OUTCOMES], "report"),
        ("topic_model_merge", [TICKETS, TOPIC_CORRECTIONS], "counts"),
    ],
)
def test_incremental_loads_are_idempotent_and_recover_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch, name, inputs, last_table
):
    monkeypatch.setattr(pairs, "SHORT_BASKET_ITEMS", 5)
    job = JOBS[name]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"

    def append_batch(batch_index: int) -> None:
        for table in inputs:
            append_table_file(
                data_dir, table, read_rows(awkward_dir, table)[batch_index::3]
            )

    append_batch(0)
    assert_matches_sql(job(spark, data_dir, output_dir), job, data_dir)
    append_batch(1)
    with stopped_before_commit_of(last_table):
        job(spark, data_dir, output_dir)
    append_batch(2)
    assert_matches_sql(job(spark, data_dir, output_dir), job, awkward_dir)
    append_batch(0)
    assert_matches_sql(job(spark, data_dir, output_dir), job, awkward_dir)


def test_backlog_is_split_into_micro_batches_and_late_lines_are_quarantined_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    for batch_index in range(3):
        append_table_file(
            tmp_path, BASKET_LINES, read_rows(awkward_dir, BASKET_LINES)[batch_index::3]
        )
    result = stream_price_scaler(spark, tmp_path, tmp_path / "output")
    assert_matches_sql(result, stream_price_scaler, awkward_dir)
    assert len(list((tmp_path / "output" / "statistics" / "_commits").glob("v*"))) == 3
    late_rows = read_output_table(spark, tmp_path / "output", "late_lines")
    assert (
        len(late_rows)
        == len({(row.basket_id, row.line_no) for row in late_rows})
        == sum(row.late for row in result.collect())
    )
    assert all(row.received_at - row.sold_at > timedelta(hours=24) for row in late_rows)


def test_daily_report_accepts_batches_with_only_new_rows(spark, awkward_dir, tmp_path):
    job = JOBS["daily_model_report"]
    predictions = read_rows(awkward_dir, PREDICTION_LOG)
    outcomes = read_rows(awkward_dir, OUTCOMES)
    for batch_index, batch in enumerate(
        [([], outcomes[::2]), (predictions, []), ([], []), ([], outcomes[1::2])]
    ):
        write_table(tmp_path / str(batch_index), PREDICTION_LOG, batch[0])
        result = job(
            spark,
            write_table(tmp_path / str(batch_index), OUTCOMES, batch[1]),
            tmp_path / "output",
        )
    assert_matches_sql(result, job, awkward_dir)


def test_outcomes_can_arrive_before_predictions(spark, awkward_dir, tmp_path):
    job = JOBS["stream_daily_confusion"]
    (tmp_path / "prediction_log.parquet").mkdir()
    append_table_file(tmp_path, OUTCOMES, read_rows(awkward_dir, OUTCOMES))
    assert job(spark, tmp_path, tmp_path / "output").isEmpty()
    append_table_file(tmp_path, PREDICTION_LOG, read_rows(awkward_dir, PREDICTION_LOG))
    assert_matches_sql(job(spark, tmp_path, tmp_path / "output"), job, awkward_dir)


def test_stream_state_is_stored_on_disk_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    JOBS["stream_topic_counts"](spark, awkward_dir, tmp_path)
    assert list(tmp_path.glob("progress/state/**/*.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_vector_scoring_resumes_and_quarantines_once(spark, awkward_dir, tmp_path):
    rows = sorted(
        read_rows(awkward_dir, FEATURE_VECTORS), key=lambda row: row["label"] is None
    )
    output_dir = tmp_path / "output"
    stream_vector_scoring(
        spark, append_table_file(tmp_path, FEATURE_VECTORS, rows[:-30]), output_dir
    )
    with stopped_before_commit_of("quarantine"):
        stream_vector_scoring(
            spark, append_table_file(tmp_path, FEATURE_VECTORS, rows[-30:]), output_dir
        )
    result = stream_vector_scoring(spark, tmp_path, output_dir)
    assert_matches_sql(result, stream_vector_scoring, awkward_dir)
    quarantined_ids = sorted(
        row.vector_id for row in read_output_table(spark, output_dir, "quarantine")
    )
    assert quarantined_ids and quarantined_ids == sorted(
        row.vector_id for row in result.where("NOT valid").collect()
    )


def test_vector_scoring_uses_labels_that_arrive_after_empty_first_run(
    spark, awkward_dir, tmp_path
):
    rows = read_rows(awkward_dir, FEATURE_VECTORS)
    output_dir = tmp_path / "output"
    (tmp_path / "feature_vectors.parquet").mkdir()
    assert stream_vector_scoring(spark, tmp_path, output_dir).isEmpty()
    stream_vector_scoring(
        spark,
        append_table_file(tmp_path, FEATURE_VECTORS, rows[::3]),
        output_dir,
        frozen=True,
    )
    first_model = read_output_table(spark, output_dir, "centroids")
    stream_vector_scoring(
        spark,
        append_table_file(tmp_path, FEATURE_VECTORS, rows[1::3]),
        output_dir,
        frozen=True,
    )
    assert (
        first_model and read_output_table(spark, output_dir, "centroids") == first_model
    )
    with stopped_before_commit_of("quarantine"):
        stream_vector_scoring(
            spark, append_table_file(tmp_path, FEATURE_VECTORS, rows[2::3]), output_dir
        )
    assert_matches_sql(
        stream_vector_scoring(spark, tmp_path, output_dir),
        stream_vector_scoring,
        awkward_dir,
    )


def test_pair_counts_stay_complete_when_basket_grows_large_across_batches_and_restart(
    spark, tmp_path
):
    def append_baskets(*baskets: range) -> str:
        lines = [
            (basket, item, 1, item)
            for basket, items in enumerate(baskets)
            for item in items
        ]
        return append_table_file(tmp_path, BASKET_LINES, lines)

    output_dir = tmp_path / "output"
    stream_pair_counts(spark, append_baskets(range(200), range(3)), output_dir)
    with stopped_before_commit_of("pair_counts"):
        stream_pair_counts(
            spark, append_baskets(range(150, 280), range(2, 5)), output_dir
        )
    result = stream_pair_counts(
        spark, append_baskets(range(270, 300), range(0), range(9)), output_dir
    )
    expected = Counter(
        pair for size in (300, 5, 9) for pair in combinations(range(size), 2)
    )
    assert {
        (a, b): n
        for a, b, n in PairCounts(Folder(spark, str(output_dir))).pairs.read().collect()
    } == expected
    assert not any("basket_items" in file for file in result.inputFiles())


def test_unchanged_input_upserts_no_rows(spark, awkward_dir, tmp_path):
    first_run_files, rerun_files = (
        JOBS["daily_model_report"](spark, awkward_dir, tmp_path).inputFiles()
        for _ in range(2)
    )
    assert sorted(first_run_files) == sorted(rerun_files)


def test_history_prunes_partitions_by_key_and_ignores_duplicates(spark, tmp_path):
    history = HistoryTable(Folder(spark, str(tmp_path)), "key")
    schema = "key long, value int"
    keys = [-(2**63), -1, 5, 70_000, 10**9, 2**63 - 1]
    history.record(spark.createDataFrame([(key, 0) for key in keys], schema), version=0)
    late_df = spark.createDataFrame([(5, 1), (10**9, 0)], schema)
    assert len(history.rows_near(late_df, history.versions.current()).inputFiles()) == 2
    assert len(list(tmp_path.glob("v*/key_range=*"))) == len(keys)
    assert [df.collect() for df in history.record(late_df, version=1)] == [
        [(5, 0)],
        [(5, 1)],
    ]


def test_history_is_compacted_and_batch_replay_returns_same_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(HISTORY_VERSIONS.name, 2)

    def record_batch(version: int) -> list[list[tuple]]:
        batch_df = session.createDataFrame(
            [(5, 0), (5, version), (version << 20, 0)], "key long, value int"
        )
        return [
            sorted(df.collect())
            for df in HistoryTable(Folder(session, str(tmp_path)), "key").record(
                batch_df, version
            )
        ]

    for version in [0, 1, 2, 2, 3]:
        assert record_batch(version) == [
            [(5, value) for value in range(version)],
            sorted([(5, version), (version << 20, 0)]),
        ]
    compacted, latest = HistoryTable(
        Folder(session, str(tmp_path)), "key"
    ).versions.current()
    assert [
        session.read.parquet(folder.path).count() for folder in (compacted, latest)
    ] == [6, 2]


def test_stream_kmeans_processes_each_vector_once_and_recovers_from_biased_first_batch(
    spark, data_dir, tmp_path
):
    rows = sorted(
        read_rows(data_dir, FEATURE_VECTORS), key=lambda row: str(row["features"])
    )
    stream_kmeans(
        spark,
        append_table_file(tmp_path, FEATURE_VECTORS, rows[:5]),
        tmp_path / "output",
    )
    with stopped_before_commit_of("centres"):
        stream_kmeans(
            spark,
            append_table_file(tmp_path, FEATURE_VECTORS, rows[5 : len(rows) // 3]),
            tmp_path / "output",
        )
    result = stream_kmeans(
        spark,
        append_table_file(tmp_path, FEATURE_VECTORS, rows[len(rows) // 3 :]),
        tmp_path / "output",
    )

    _, points = read_vectors(data_dir, FEATURE_VECTORS)
    result = result.toPandas().sort_values(["cluster", "dim"])
    cluster_sizes = result.n.values[::32]
    centroids = result.coordinate.values.reshape(-1, 32)
    assert (
        set(result.cluster) <= set(range(12))
        and cluster_sizes.min() > 0
        and cluster_sizes.sum() == len(points)
    )
    np.testing.assert_allclose(
        cluster_sizes @ centroids / len(points), points.mean(axis=0), atol=1e-10
    )
    assert (
        squared_distances(points, centroids).min(axis=1).sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_merge_stores_counts_and_quarantines_corrections_for_unknown_tickets(
    spark, awkward_dir, tmp_path
):
    changes = topic_model_merge(spark, awkward_dir, tmp_path).collect()
    assert {row.action for row in changes} == {"insert", "update", "delete", "keep"}
    counts_df = IncrementalTokenCounts(Folder(spark, str(tmp_path))).counts.read()
    assert_same_rows(
        counts_df.collect(),
        [(row.topic, row.token, row.n_after) for row in changes if row.n_after],
    )
    ticket_ids = {row["ticket_id"] for row in read_rows(awkward_dir, TICKETS)}
    corrections = read_rows(awkward_dir, TOPIC_CORRECTIONS)
    unmatched_ids = {
        row["correction_id"]
        for row in corrections
        if row["ticket_id"] not in ticket_ids
    }
    assert sorted(
        row.correction_id
        for row in read_output_table(spark, tmp_path, "unknown_ticket_corrections")
    ) == sorted(unmatched_ids)


def test_topic_model_is_replaced_atomically(spark, awkward_dir, tmp_path):
    first_model = topic_model_build(spark, awkward_dir, tmp_path).collect()
    other_dir = write_table(
        tmp_path / "other", TICKETS, [(1, None, START, START, "ka", "refund")]
    )
    with stopped_before_commit_of("model"):
        topic_model_build(spark, other_dir, tmp_path)
    assert_same_rows(read_output_table(spark, tmp_path, "model"), first_model)
    topic_model_build(spark, other_dir, tmp_path)
    assert sorted(row[:2] for row in read_output_table(spark, tmp_path, "model")) == [
        ("refund", ""),
        ("refund", "ka"),
    ]


def test_scoring_overwrites_only_affected_date_partitions(spark, tmp_path):
    def write_tickets(topic: str, day_offsets: dict[int, int]) -> str:
        unlabelled = [
            (i, None, None, START + timedelta(days=offset), "ka", None)
            for i, offset in day_offsets.items()
        ]
        return write_table(
            tmp_path / topic,
            TICKETS,
            [(0, None, START, START, "ka", topic), *unlabelled],
        )

    topic_batch_scoring(spark, write_tickets("old", {1: 0, 2: 1, 3: 1}), tmp_path)
    topic_batch_scoring(spark, write_tickets("new", {2: 1, 4: 2}), tmp_path)
    score_tickets(spark, write_tickets("unused", {}), tmp_path)
    predictions = spark.read.parquet(str(tmp_path / "predictions")).collect()
    actual = Counter(
        (row.ticket_id, row.received_day.day, row.predicted) for row in predictions
    )
    assert actual == {(1, 6, "old"): 1, (2, 7, "new"): 1, (4, 8, "new"): 1}
    assert (
        len(list(tmp_path.glob("predictions/received_day=2025-01-08/*.parquet"))) == 1
    )
