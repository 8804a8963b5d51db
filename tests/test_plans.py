"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from airledger import audits, previews, reports
from airledger.plans.roster import build_duty_roster
from airledger.plans.schedules import complete_schedules
from airledger.schemas import FLIGHT_AIRPORT, SCHEDULE
from airledger.sources import ParquetFolder
from tests.support import get_final_plan


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning column of each hash shuffle in the executed plan."""
    return re.findall(r"- Exchange hashpartitioning\((\w+)#", plan)


def test_sheet_rollup_pushes_down_cutoff_prunes_columns_and_shuffles_once(
    spark, sample
):
    plan = get_final_plan(previews.build_all_sheets(spark, sample))
    assert "LessThan(leg_date,2025-03-12)" in plan
    assert "customer#" not in plan and "dep#" not in plan
    assert get_shuffle_keys(plan) == ["formatted_serial_number"]


def test_post_processing_and_roster_scan_and_shuffle_once_with_partial_aggregation(
    spark, sample
):
    tables = ParquetFolder(spark, sample)
    schedules = complete_schedules(tables.read(SCHEDULE), tables.read(FLIGHT_AIRPORT))
    plan = get_final_plan(build_duty_roster(schedules))
    assert get_shuffle_keys(plan) == ["pilot"] and "partial_min" in plan
    assert len(re.findall(r"FileScan parquet \[[^\]]*etd_lt", plan)) == 1


def test_top_routes_applies_window_group_limit_before_shuffle(spark, sample):
    plan = get_final_plan(reports.top_routes_per_customer(spark, sample))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)


@pytest.mark.parametrize(
    "job", [audits.crew_double_bookings, audits.suggest_pilot_matches]
)
def test_pairwise_matching_uses_equi_joins_without_broadcasting_exploded_rows(
    spark, sample, job
):
    plan = get_final_plan(job(spark, sample))
    assert re.search(r"SortMergeJoin \[(crew_id#\w+, slot|signature)#", plan)
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
