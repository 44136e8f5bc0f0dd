"""Tests for the command-line interface."""

import pytest

from wardflow.cli import discover_folder_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*discover_folder_jobs(), "remote_visit_count"} <= set(
        capsys.readouterr().out.split()
    )


def test_parses_typed_options_and_writes_output(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "upcoming_visits",
                small_tables,
                "--today",
                "2024-12-31",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert {row.days_ahead for row in spark.read.parquet(output_path).collect()} == {0}


def test_accepts_none_as_option_value(spark, small_tables, capsys):
    assert main(["count_at_least", small_tables, "--minutes", "none"]) == 0
    assert " 0|" in capsys.readouterr().out


def test_rejected_request_returns_nonzero_exit_code(spark, small_tables, capsys):
    assert (
        main(["take_dosage", small_tables, "--medication-id", "-5", "--raise-refusal"])
        == 1
    )
    assert "given medication. (SQLSTATE 45000)" in capsys.readouterr().err
