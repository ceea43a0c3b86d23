"""Tests for input schema validation, stored tables and the shared workspace."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakelearn.plans.text.topic_model import topic_model_build
from lakelearn.sources import stored
from lakelearn.sources.folders import Folder
from lakelearn.sources.stored import CountTable, UpsertTable, VersionedTable
from lakelearn.sources.tables import TICKETS, SchemaError
from lakelearn.sources.workspace import materialize, releases_scratch
from tests.support import START, as_arrow, assert_same_rows

SCHEMA = "key string, n bigint"


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (
            lambda table: table.drop_columns("body"),
            "body should be string but is missing",
        ),
        (
            lambda table: table.set_column(5, "topic", pa.array([3])),
            "topic should be string but is bigint",
        ),
    ],
)
def test_missing_or_mistyped_column_raises_schema_error(
    spark, tmp_path, damage, complaint
):
    pq.write_table(
        damage(as_arrow(TICKETS, [(1, 1, START, START, "ka", "billing")])),
        tmp_path / "tickets.parquet",
    )
    with pytest.raises(SchemaError, match=complaint):
        topic_model_build(spark, tmp_path, tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_undeclared_columns_are_ignored(spark, tmp_path):
    table = as_arrow(TICKETS, [(1, 1, START, START, "ka", "billing")])
    pq.write_table(
        table.add_column(0, "extra", pa.array([3])), tmp_path / "tickets.parquet"
    )
    assert TICKETS.read(spark, tmp_path).collect() == [
        (1, 1, START, START, "ka", "billing")
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_step_deletes_only_its_own_unreferenced_scratch_tables(spark):
    files = {}

    def materialize_and_track(name: str, df):
        df = materialize(df)
        files[name] = Path(urlparse(df.inputFiles()[0]).path)
        return df

    @releases_scratch
    def inner(input_df):
        return materialize_and_track("result", materialize_and_track("spent", input_df))

    @releases_scratch
    def outer(input_df):
        assert inner(input_df).count() == 3
        assert {name for name in files if files[name].exists()} == {"given", "result"}

    outer(materialize_and_track("given", spark.range(3)))
    assert {name for name in files if files[name].exists()} == {"given"}


def test_new_table_reads_as_empty_only_with_schema(folder):
    assert VersionedTable(folder, SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(folder).read()


def test_reappending_latest_version_overwrites_it(folder, rows):
    table = VersionedTable(folder)
    table.append(rows(("a", 1)), version=0)
    table.append(rows(("b", 1)), version=1)
    table.append(rows(("b", 2)), version=1)
    assert_same_rows(VersionedTable(folder).read().collect(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(before=1).collect(), [("a", 1)])
    with pytest.raises(ValueError, match="already past version 0"):
        table.append(rows(("a", 2)), version=0)


def test_failed_write_preserves_existing_rows(folder, rows):
    table = VersionedTable(folder)
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="stopped by the test"):
        table.replace(
            rows(("b", 1)).selectExpr(
                "key", "bigint(raise_error('stopped by the test')) AS n"
            )
        )
    assert table.read().collect() == [("a", 1)]
    assert table.replace(rows(("c", 1))).collect() == [("c", 1)]


def test_compaction_preserves_upserts_and_counts(folder, rows, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    upsert_table = UpsertTable(folder / "keyed", ["key"])
    count_table = CountTable(folder / "counts", ["key"])
    for batch in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", -1)],
        [("b", 4), (None, 2)],
        [("c", 3)],
    ):
        upsert_table.upsert(rows(*batch))
        count_table.add(rows(*batch))
    assert_same_rows(
        upsert_table.read().collect(), [("a", -1), ("b", 4), ("c", 3), (None, 2)]
    )
    assert_same_rows(count_table.read().collect(), [("b", 5), ("c", 3), (None, 3)])
    assert (
        len(count_table.versions.current()) == 2
        and count_table.versions.next_version() == 4
    )
