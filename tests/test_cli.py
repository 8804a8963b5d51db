"""Tests for the CLI and the options of the read-only jobs."""

import json

import pytest

from airledger import audits, cli, previews
from airledger.audits.lookups import UnknownAircraftError
from airledger.schemas import ENTRY, SHEET_KEY
from tests.support import collect_tuples


def run(capsys, *args):
    exit_code = cli.main([str(arg) for arg in args])
    return exit_code, json.loads(capsys.readouterr().out.splitlines()[-1])


def test_load_then_report_on_the_same_store(spark, worked, tmp_path, capsys):
    path_args = ["--source", worked, "--store", tmp_path / "store"]
    exit_code, result = run(
        capsys, "run_load", *path_args, "--run-date", "2025-03-20", "--dry-run"
    )
    assert (exit_code, result["status"], result["counts"]["new_legs"]) == (
        0,
        "dry_run",
        5,
    )
    exit_code, result = run(capsys, "run_load", *path_args, "--run-date", "2025-03-20")
    assert (exit_code, result["status"], result["counts"][ENTRY.name]) == (
        0,
        "success",
        4,
    )
    assert (
        run(capsys, "sheet_load_status", *path_args, "--output", tmp_path / "status")[0]
        == 0
    )
    status_df = spark.read.parquet(str(tmp_path / "status"))
    assert collect_tuples(status_df, SHEET_KEY, "linked_entries")[0] == (
        "2025_AC-1_001",
        2,
    )


def test_failure_reports_error_and_exit_code(spark, worked, capsys):
    exit_code, result = run(
        capsys, "audit_unknown_aircraft", "--source", worked, "--strict"
    )
    assert (exit_code, result["status"]) == (1, "failure") and "AC-9" in result["error"]


def test_stream_writes_output_table_to_store(spark, worked, tmp_path, capsys):
    exit_code, _ = run(
        capsys, "stream_sheet_totals", "--source", worked, "--store", tmp_path / "live"
    )
    assert exit_code == 0 and (tmp_path / "live" / "sheet_totals").is_dir()


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_requires_only_source(name):
    assert cli.build_parser().parse_args([name, "--source", "folder"]).command == name


def test_strict_audit_raises_only_for_an_unknown_registration(spark, worked, empty):
    assert audits.audit_unknown_aircraft(spark, empty, strict=True).isEmpty()
    with pytest.raises(UnknownAircraftError, match="AC-9"):
        audits.audit_unknown_aircraft(spark, worked, strict=True)


def test_year_legs_are_sorted_by_date_descending(spark, awkward):
    legs_df = previews.year_legs_newest_first(spark, awkward, year=2024)
    leg_dates = [leg.leg_date for leg in legs_df.collect()]
    assert leg_dates and leg_dates == sorted(leg_dates, reverse=True)
