"""Test helpers for writing small input tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from lakelearn.catalog import Job, get_reference_sql
from lakelearn.sources import tables
from lakelearn.sources.folders import Folder
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.tables import InputTable

ALL_TABLES = [value for value in vars(tables).values() if isinstance(value, InputTable)]
START = datetime(2025, 1, 6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}
_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE[]": "array<double>",
    "BIGINT[]": "array<bigint>",
}


def as_arrow(table: InputTable, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from dicts whose omitted columns become null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, table.schema.split(", "))
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in rows],
        schema,
    )


def write_table(
    data_dir: Path, table: InputTable, rows: Iterable[Sequence | Mapping]
) -> str:
    """Write the table as a single Parquet file and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def append_table_file(
    data_dir: Path, table: InputTable, rows: Iterable[Sequence | Mapping]
) -> str:
    """Add a Parquet file to the table's directory and return the data directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: InputTable) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def read_vectors(data_dir: str, table: InputTable) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the table's valid rows, sorted and indexed by ID, and a matrix of their vectors."""
    id_col = table.schema.split()[0]
    vector_col, dim = (
        ("embedding", 64) if table is tables.EMBEDDINGS else ("features", 32)
    )
    rows = sorted(read_rows(data_dir, table), key=lambda row: row[id_col])
    rows = [
        r
        for r in rows
        if len(r[vector_col] or []) == dim
        and np.isfinite(np.array(r[vector_col], dtype=float)).all()
    ]
    return pd.DataFrame(rows).set_index(id_col), np.array(
        [row[vector_col] for row in rows]
    )


def read_output_table(spark: SparkSession, output_dir: Path, name: str) -> list[Row]:
    """Collect the rows of a table written by a job."""
    return VersionedTable(Folder(spark, str(output_dir / name))).read().collect()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def reference_tokenize(text: str | None) -> list[str]:
    return "".join(
        character if character.isalpha() else " " for character in (text or "").lower()
    ).split()


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([((right - point) ** 2).sum(axis=1) for point in left])


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return float(
        (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the job's reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        columns = connection.execute(f"DESCRIBE {get_reference_sql(job)}").fetchall()
        rows = connection.execute(get_reference_sql(job)).fetchall()
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in columns
    ]
    assert_same_rows(result.collect(), rows)


def _sort_key(row: tuple) -> tuple:
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [value for value in values if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
