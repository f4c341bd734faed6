"""Tests for the command-line interface."""

import pytest

from periodgrid.cli import main
from periodgrid.jobs import JOBS
from tests.support import collect_sorted_rows, write_source


@pytest.fixture
def source(spark, tmp_path):
    return write_source(
        tmp_path / "source",
        clinics=[("A", "ALPHA")],
        modalities=[("US", "SONO")],
        exams=[(1, "US")],
        case_event=[(1, "2020-01-10", "A")],
        case_procedure=[(1, 1, 1, 2)],
    )


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_as_options(spark, source, tmp_path):
    output_path = str(tmp_path / "output")
    assert (
        main(
            [
                "daily_fact",
                "--source",
                source,
                "--as-of",
                "2020-06-30",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "ce_start", "exams"
    ) == [("2020-01-10", 2)]


def test_option_accepts_multiple_values(source, capsys):
    assert (
        main(["moving_revenue_totals", "--source", source, "--spans", "3", "90"]) == 0
    )
    assert "|revenue_3|revenue_90|" in capsys.readouterr().out


def test_streaming_job_writes_checkpoint_under_target(source, tmp_path, capsys):
    args = ["--source", source, "--target", str(tmp_path), "--files-per-batch", "1"]
    assert main(["stream_clinic_sessions", *args]) == 0
    assert "2020-01-10 00:00:00" in capsys.readouterr().out
    assert (tmp_path / "checkpoints" / "clinic_sessions").is_dir()


def test_failed_refresh_returns_nonzero_exit_code(source, tmp_path, caplog):
    common_args = ["--target", str(tmp_path), "--as-of", "2025-03-15"]
    assert main(["refresh", "--source", source, *common_args]) == 1
    assert main(["refresh", "--queries", str(tmp_path), *common_args]) == 1
    assert "missing setting: planning, clinical" in caplog.messages


@pytest.mark.parametrize("command", ["refresh", "snapshot_csv_export"])
def test_as_of_date_is_required(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--source", "somewhere", "--target", "elsewhere"])
    assert "required: --as-of" in capsys.readouterr().err
