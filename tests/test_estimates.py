"""Tests that estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from airledger import estimates
from airledger.estimates import duckdb_sql
from airledger.operators.frames import align_to_schema
from airledger.schemas import RAW_LOG, SHEET_KEY
from airledger.sources import Frames, ParquetFolder, Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    run_sql,
    collect_tuples,
)


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Write one route with far more distinct aircraft, crew and times than a sketch retains."""
    folder = tmp_path_factory.mktemp("busy")
    legs_df = spark.range(120_000).selectExpr(
        "'HUB' AS from_code",
        "'OUT' AS to_code",
        "date_add(DATE '2025-01-01', CAST(id % 59 AS INT)) AS leg_date",
        "concat('A', id % 50000) AS ac",
        "concat('P', id % 70000) AS pic",
        "concat('P', id % 40000 + 50000) AS sic",
        "sqrt(pmod(hash(id), 9000)) AS leg_hours",
    )
    align_to_schema(legs_df, RAW_LOG.types).write.parquet(
        f"{folder}/{RAW_LOG.name}.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("logbook", ["sample", "awkward", "empty"])
def test_small_distinct_counts_are_exact(spark, request, logbook):
    folder = request.getfixturevalue(logbook)
    result_df = estimates.approx_distinct_fleet_and_crew(spark, folder)
    assert_matches_sql(result_df, folder, duckdb_sql.EXACT_FLEET_AND_CREW)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, busy
):
    result_df = estimates.approx_distinct_fleet_and_crew(spark, busy)
    exact_rows = collect_tuples(run_sql(busy, duckdb_sql.EXACT_FLEET_AND_CREW))
    for estimated, exact in zip(collect_tuples(result_df), exact_rows, strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.04)

    legs_df = ParquetFolder(spark, busy).read(RAW_LOG)
    shuffled_source = Frames(
        spark, {RAW_LOG: legs_df.union(legs_df).repartition(3, F.hash("pic"))}
    )
    shuffled_result_df = estimates.approx_distinct_fleet_and_crew(
        spark, shuffled_source
    )
    assert_same_rows(shuffled_result_df.drop("legs"), result_df.drop("legs"))


@pytest.mark.parametrize("logbook", ["sample", "awkward", "busy", "empty"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, logbook):
    folder = request.getfixturevalue(logbook)
    exact_rows = collect_records(run_sql(folder, duckdb_sql.SORTED_ROUTE_TIMES))
    times_by_route = {
        (row["from_code"], row["to_code"]): row["times"] for row in exact_rows
    }
    result = collect_tuples(estimates.approx_route_time_quantiles(spark, folder))
    assert [row[:3] for row in result] == sorted(
        (*route, len(t)) for route, t in times_by_route.items()
    )
    for from_code, to_code, leg_count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            times = times_by_route[from_code, to_code]
            tolerance = leg_count / 100 + 1
            min_rank = bisect_left(times, value) + 1
            max_rank = bisect_right(times, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * leg_count
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("logbook", ["sample", "awkward", "worked", "empty"])
def test_key_screen_has_no_false_negatives_and_few_false_positives(
    spark, request, logbook
):
    folder = request.getfixturevalue(logbook)
    membership = run_sql(folder, duckdb_sql.EXACT_KEY_MEMBERSHIP)
    exact_by_key = {row[SHEET_KEY]: row for row in collect_records(membership)}
    result = collect_tuples(estimates.approx_loaded_key_screen(spark, folder))
    assert [row[:2] for row in result] == sorted(
        (key, row["legs"]) for key, row in exact_by_key.items()
    )
    assert all(
        maybe_loaded for key, _, maybe_loaded in result if exact_by_key[key]["loaded"]
    )
    false_positive_flags = [
        maybe_loaded
        for key, _, maybe_loaded in result
        if not exact_by_key[key]["loaded"]
    ]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 100 + 1


def test_key_screen_reuses_summary_without_reading_entries(spark, awkward, tmp_path):
    expected = collect_records(
        estimates.approx_loaded_key_screen(spark, Warehouse(spark, tmp_path, awkward))
    )
    legs_only_source = Frames(
        spark, {RAW_LOG: ParquetFolder(spark, awkward).read(RAW_LOG)}
    )
    store = Warehouse(spark, tmp_path, legs_only_source)
    assert_same_rows(
        estimates.approx_loaded_key_screen(spark, store, reuse_summary=True), expected
    )
