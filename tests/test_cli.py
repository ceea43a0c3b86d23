"""Tests for the command-line interface."""

import pytest

from lakelearn.catalog import JOBS
from lakelearn.cli import main
from tests.support import assert_same_rows, session_settings, read_output_table


@pytest.fixture(autouse=True)
def keep_session_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_language_classifier_runs_by_default(awkward_dir, capsys):
    main(["--data", awkward_dir])
    assert "actual|predicted|" in capsys.readouterr().out


def test_writes_job_tables_and_result_to_specified_paths(spark, awkward_dir, tmp_path):
    main(
        [
            "topic_model_build",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--result",
            str(tmp_path / "copy"),
        ]
    )
    assert_same_rows(
        read_output_table(spark, tmp_path, "copy"),
        read_output_table(spark, tmp_path, "model"),
    )
