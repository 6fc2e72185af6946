"""Tests for CLI commands not covered by job-specific tests, and for the exit code when a job cannot start."""

import pytest

from fleetmart import cli
from fleetmart.sources.csv_folder import write_csv_folder
from fleetmart.sources.parquet import table_reader
from fleetmart.sources.versions import VersionedFolder


@pytest.mark.parametrize("command", ["quarantine", "check-exports", "recommend"])
def test_job_writes_one_output_version(spark, clean_dir, tmp_path, command):
    assert (
        cli.main([command, "--input", clean_dir, "--output", str(tmp_path)])
        == cli.SUCCESS
    )
    assert len(VersionedFolder(spark, str(tmp_path)).versions()) == 1


def test_report_reads_load_csv_output(spark, clean_dir, tmp_path):
    csv_dir, parquet_dir, report_dir = (
        str(tmp_path / name) for name in ("text", "typed", "report")
    )
    write_csv_folder(spark, table_reader(spark, clean_dir), csv_dir)
    assert (
        cli.main(["load-csv", "--input", csv_dir, "--output", parquet_dir])
        == cli.SUCCESS
    )
    assert (
        cli.main(
            ["report", "event_rollup", "--input", parquet_dir, "--output", report_dir]
        )
        == cli.SUCCESS
    )
    assert sorted(
        spark.read.parquet(report_dir).select("delivery_id", "event_count").collect()
    ) == [(1, 1), (3, 1)]


@pytest.mark.parametrize(
    "command",
    [["quality"], ["load-exports"], ["load-csv"], ["report", "route_summary"]],
)
def test_missing_input_path_is_reported_without_traceback(
    spark, tmp_path, capsys, command
):
    assert (
        cli.main(
            [*command, "--input", str(tmp_path / "absent"), "--output", str(tmp_path)]
        )
        == cli.CANNOT_RUN
    )
    assert str(tmp_path / "absent") in capsys.readouterr().err
