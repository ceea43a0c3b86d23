"""Tests that shards are balanced by byte, token and row count, and that duplicates are colocated."""

import random
import zlib

import numpy as np

from lakelearn.llm import sharding
from lakelearn.llm.jobs import balanced_shards
from lakelearn.llm.sharding import assign_shards, best_shards, write_shards
from lakelearn.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    index_texts_by_id,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, read_rows


def assert_slots_are_contiguous(assignments) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_picks_shard_with_most_capacity_in_dominant_dimension():
    demands = np.array([[4.0, 0], [0, 4], [1, 3], [3, 1]])
    residual = np.full((2, 2), 5.0)
    assert best_shards(demands, residual - [[0, 1], [0, 0]], np.ones(2)).tolist() == [
        0,
        1,
        0,
        1,
    ]


def test_job_balances_bytes_and_colocates_duplicates(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(sample_dir, DOCUMENTS)
    }
    assignments = balanced_shards(spark, sample_dir).toPandas()
    actual = {
        row.doc_id: (row.size, row.text_crc32) for row in assignments.itertuples()
    }
    assert actual == {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    loads = assignments.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(24)) and loads.max() < 1.02 * loads.min()
    assert assignments.groupby(assignments.doc_id.map(texts)).shard.nunique().max() == 1
    assert set(assignments.law) == {"bytes"} and assignments.grown_shard.isna().all()
    assert_slots_are_contiguous(assignments)


def test_balances_all_dimensions_when_duplicate_group_spans_multiple_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "GROUPS_PER_SHARD", 40)
    rng = random.Random(0)
    texts = [
        rng.choice(
            [
                generate_text(rng, rng.randrange(2, 60)),
                f"{i}" + "x" * rng.randrange(400),
            ]
        )
        for i in range(2000)
    ]
    docs = frame(spark, enumerate(texts + [generate_text(rng, 20) + "x" * 70] * 1000))
    assignments = (
        assign_shards(docs, shards=8).toPandas().set_index("doc_id").sort_index()
    )
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    assert (loads.max() / loads.min() < [1.01, 1.15, 1.1]).all()
    assert (
        assign_shards(docs.repartition(5), shards=8)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        .equals(assignments)
    )


def test_assigns_and_writes_every_edge_case_row_with_non_null_id(spark, tmp_path):
    docs = frame(spark, make_edge_case_documents())
    output_dir = str(tmp_path / "shards")
    texts = index_texts_by_id(make_edge_case_documents())
    assignments_df = assign_shards(docs, shards=24)
    write_shards(docs, assignments_df, output_dir)
    assignments = assignments_df.toPandas()
    expected = zip(
        assignments.doc_id,
        assignments.slot,
        assignments.doc_id.map(texts),
        assignments.shard,
    )
    assert_same_rows(spark.read.parquet(output_dir).collect(), expected)
    sizes = [
        (doc_id, len((text or "").encode()) + 8)
        for doc_id, text in make_edge_case_documents()
        if doc_id is not None
    ]
    assert sorted(zip(assignments.doc_id, assignments["size"])) == sorted(sizes)
    assert assignments[assignments["size"] == 8].shard.nunique() == 1
    assert_slots_are_contiguous(assignments)
