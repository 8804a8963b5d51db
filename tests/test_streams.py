"""Streaming tests for late data, out-of-order data and restarts after a failure."""

import random
import re
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from airledger import jobs, streaming
from airledger.schemas import ENTRY, RAW_LOG, REJECTED_LEG, SCHEDULE, SHEET_KEY
from airledger.sources import Warehouse
from airledger.streaming import crew, duckdb_sql, legs, matching, totals
from airledger.streaming.feed import StreamSettings
from tests.logbooks import (
    append_parquet_file,
    edge_case_logbook,
    clock,
    march,
    example_logbook,
    write_logbook,
)
from tests.support import (
    assert_matches_sql,
    collect_column,
    get_final_plan,
    shuffles_of,
    side_by_side,
    collect_tuples,
)

STREAM_TEST_CASES = {
    streaming.stream_aircraft_status: (duckdb_sql.AIRCRAFT_STATUS, [RAW_LOG]),
    streaming.stream_airport_departures: (duckdb_sql.HOURLY_DEPARTURES, [RAW_LOG]),
    streaming.stream_crew_duty_periods: (duckdb_sql.DUTY_PERIODS, [ENTRY]),
    streaming.stream_dedupe_legs: (duckdb_sql.UNIQUE_LEGS, [RAW_LOG]),
    streaming.stream_duty_roster: (duckdb_sql.FIRST_DEPARTURES, [SCHEDULE]),
    streaming.stream_entry_load: (duckdb_sql.STREAMED_ENTRIES, [RAW_LOG]),
    streaming.stream_entry_schedule_match: (
        duckdb_sql.SCHEDULE_MATCHES,
        [ENTRY, SCHEDULE],
    ),
    streaming.stream_sheet_totals: (duckdb_sql.RUNNING_SHEET_TOTALS, [RAW_LOG]),
}

BOUNDARY_DATES = {"2025-03-01", "2025-03-28"}


@pytest.fixture
def stops(monkeypatch):
    """Inject one-time commit failures: map a warehouse root to whether it commits first."""
    original_record = Warehouse._record
    pending_failures = {}

    def record_with_failure(self, manifest, markers):
        if pending_failures.get(self.root, True):
            original_record(self, manifest, markers)
        if pending_failures.pop(self.root, None) is not None:
            raise OSError("stopped")

    monkeypatch.setattr(Warehouse, "_record", record_with_failure)
    return pending_failures


@pytest.fixture
def reads(monkeypatch):
    """Record the partitions requested by each read, keyed by warehouse root."""
    original_read = Warehouse._read
    reads_by_root = defaultdict(list)

    def read_spy(self, table, partitions):
        reads_by_root[self.root].append(set(partitions))
        return original_read(self, table, partitions)

    monkeypatch.setattr(Warehouse, "_read", read_spy)
    return reads_by_root


@pytest.mark.parametrize("job", STREAM_TEST_CASES, ids=lambda job: job.__name__)
@side_by_side
def test_processes_exactly_once_after_pre_and_post_commit_failures(
    spark, tmp_path, stops, job
):
    sql, source_tables = STREAM_TEST_CASES[job]
    logbook = edge_case_logbook(seed=2)
    for table in source_tables:
        random.Random(7).shuffle(logbook[table])
    input_dir = write_logbook(
        tmp_path / "in", {**logbook, **{t: logbook[t][:150] for t in source_tables}}
    )
    settings = StreamSettings(into=str(tmp_path / "out"), files_per_batch=1)
    job(spark, input_dir, settings)
    for table in source_tables:
        append_parquet_file(input_dir, table, logbook[table][150::2])
        append_parquet_file(input_dir, table, logbook[table][151::2])

    for fail_after_commit in (False, True):
        stops[settings.into] = fail_after_commit
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(spark, input_dir, settings)

    result_df = job(spark, input_dir, settings)
    if job is streaming.stream_entry_load:
        ids = collect_column(result_df, "id")
        assert len(set(ids)) == len(ids) and ids[0] > max(
            entry["id"] for entry in logbook[ENTRY]
        )
        result_df = result_df.drop("id")
    assert_matches_sql(result_df, input_dir, sql)


def test_late_entry_merges_two_existing_duty_periods(spark, tmp_path):
    def make_entry(id_, take_off):
        return {
            "id": id_,
            "pilot_id": 1,
            "flight_date": march(1),
            "take_off_utc": clock(take_off),
        }

    input_dir = write_logbook(
        tmp_path / "in", {ENTRY: [make_entry(1, "01:00"), make_entry(2, "17:00")]}
    )
    settings = StreamSettings(into=str(tmp_path / "out"))
    assert streaming.stream_crew_duty_periods(spark, input_dir, settings).count() == 2
    append_parquet_file(input_dir, ENTRY, [make_entry(3, "09:00")])
    assert collect_tuples(
        streaming.stream_crew_duty_periods(spark, input_dir, settings)
    ) == [(1, datetime(2025, 3, 1, 1), datetime(2025, 3, 1, 17), 3, 0.0)]


def test_entry_stream_quarantines_each_rejected_leg_once(spark, worked, tmp_path):
    leg = example_logbook()[RAW_LOG][0]
    append_parquet_file(worked, RAW_LOG, [leg | {"leg_date": None}, leg | {"ac": None}])
    settings = StreamSettings(into=str(tmp_path / "out"), files_per_batch=1)
    assert collect_column(
        streaming.stream_entry_load(spark, worked, settings), "id"
    ) == [1, 2, 3, 4, 5]
    rejected_df = Warehouse(spark, settings.into, worked).read(REJECTED_LEG)
    assert collect_column(rejected_df, "verdict") == [
        "no_date",
        "no_flight_type",
        "no_sheet_key",
    ]


def test_entry_stream_reads_history_once_then_prunes_buckets_per_batch(
    spark, worked, tmp_path, monkeypatch
):
    keys = ["2025_AC-9_002", *map(str, range(99))]
    append_parquet_file(
        worked, ENTRY, [{"id": n, SHEET_KEY: key} for n, key in enumerate(keys, 1)]
    )
    append_parquet_file(worked, RAW_LOG, example_logbook()[RAW_LOG][3:4])
    original_materialize = legs.materialize
    partition_filters = []

    def materialize_spy(df, purpose):
        partition_filters.extend(
            re.findall(r"PartitionFilters: \[[^]]*bucket[^]]*]", get_final_plan(df))
        )
        return original_materialize(df, purpose)

    monkeypatch.setattr(legs, "_STORED_ROWS_PER_BUCKET", 5)
    monkeypatch.setattr(legs, "materialize", materialize_spy)
    original_read, tables_read = Warehouse.read, []
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda *args: tables_read.append(args[1]) or original_read(*args),
    )
    settings = StreamSettings(into=str(tmp_path / "out"), files_per_batch=1)
    entries_df = streaming.stream_entry_load(spark, worked, settings)
    assert collect_column(entries_df, "id") == [101, 102, 103, 104]
    assert len(partition_filters) == 2 and re.search(
        r"bucket#\d+ = \d+", partition_filters[1]
    )
    # Existing entries are read once at startup for their keys, streamed entries once for the result.
    assert (tables_read.count(ENTRY), tables_read.count(legs.STREAMED_ENTRY)) == (1, 1)


def test_interleaved_stream_and_batch_loads_assign_unique_ids(spark, worked, tmp_path):
    settings = StreamSettings(into=str(tmp_path / "out"))
    assert collect_column(
        streaming.stream_entry_load(spark, worked, settings), "id"
    ) == [1, 2, 3, 4, 5]
    loaded_df = jobs.load_entries(spark, Warehouse(spark, settings.into, worked))
    assert collect_column(loaded_df, "id") == [6, 7, 8, 9]
    append_parquet_file(
        worked, RAW_LOG, [example_logbook()[RAW_LOG][0] | {"fl_serial": "next"}]
    )
    assert collect_column(streaming.stream_entry_load(spark, worked, settings), "id")[
        5:
    ] == [10]


@pytest.mark.parametrize(
    ("job", "table", "partitions"),
    [
        (streaming.stream_sheet_totals, totals.SHEET_TOTALS, BOUNDARY_DATES),
        (streaming.stream_airport_departures, totals.HOURLY_DEPARTURES, BOUNDARY_DATES),
        (streaming.stream_duty_roster, crew.LIVE_ROSTER, BOUNDARY_DATES),
        (streaming.stream_crew_duty_periods, crew.DUTY_PERIOD, BOUNDARY_DATES),
        (streaming.stream_dedupe_legs, legs.UNIQUE_LEG, BOUNDARY_DATES),
        (streaming.stream_entry_schedule_match, matching.SCHEDULE_MATCH, {"0", "27"}),
    ],
)
@side_by_side
def test_micro_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, reads, job, table, partitions
):
    def make_flights(days, indices):
        return [
            {
                "id": day * 2**20 + n,
                "log_year": 2025,
                "ac": f"AC-{n % 30}",
                "fl_serial": str(day),
            }
            | {
                "pilot_id": n % 30,
                "from_code": "HUB",
                "take_off_utc": 999 - n,
                "etd_lt": 999 - n,
            }
            | dict.fromkeys(
                ["leg_date", "flight_date", "flight_date_lt"], march(1 + day)
            )
            for day in days
            for n in indices
        ]

    sql, source_tables = STREAM_TEST_CASES[job]
    history = make_flights(range(0, 30, 3), range(20))
    input_dir = write_logbook(tmp_path / "in", {source_tables[0]: history})
    settings = StreamSettings(into=str(tmp_path / "out"))
    job(spark, input_dir, settings)
    existing_paths = set(Path(settings.into, table.name).glob("*/part=*"))

    # If there is a second source, overlap its ids with the stored ones so that some rows join.
    start = 10 if len(source_tables) > 1 else 20
    append_parquet_file(
        input_dir, source_tables[-1], make_flights([0, 27], range(start, start + 50))
    )
    reads[settings.into].clear()
    assert_matches_sql(job(spark, input_dir, settings), input_dir, sql)
    *batch_reads, result_partitions = reads[settings.into]
    new_paths = set(Path(settings.into, table.name).glob("*/part=*")) - existing_paths
    assert (
        set().union(*batch_reads) == {path.name[5:] for path in new_paths} == partitions
    )
    assert len(result_partitions) == 10


def test_late_leg_backdates_sheet_without_duplicating_it(spark, worked, tmp_path):
    settings = StreamSettings(into=str(tmp_path / "out"))
    streaming.stream_sheet_totals(spark, worked, settings)
    append_parquet_file(
        worked, RAW_LOG, [example_logbook()[RAW_LOG][3] | {"leg_date": march(2)}]
    )
    sheets_df = streaming.stream_sheet_totals(spark, worked, settings)
    expected = [(march(1), 4), (march(2), 2), (march(11), 2)]
    assert collect_tuples(sheets_df, "flight_date", "total_legs") == expected


def test_new_entry_extends_multi_day_duty_period(spark, tmp_path):
    entries = [
        {
            "id": n,
            "pilot_id": 1,
            "flight_date": march(1),
            "take_off_utc": n * crew.REST_SECONDS,
        }
        for n in range(22)
    ]
    input_dir = write_logbook(tmp_path / "in", {ENTRY: entries[:-1]})
    settings = StreamSettings(into=str(tmp_path / "out"))
    streaming.stream_crew_duty_periods(spark, input_dir, settings)
    append_parquet_file(input_dir, ENTRY, entries[-1:])
    assert collect_tuples(
        streaming.stream_crew_duty_periods(spark, input_dir, settings)
    ) == [(1, datetime(2025, 3, 1), datetime(2025, 3, 8), 22, 0.0)]


@pytest.mark.parametrize(
    ("follow_clock", "latest"), [(False, (march(2), 3)), (True, (march(25), 4))]
)
def test_stream_run_date_is_fixed_unless_follow_clock_is_enabled(
    spark, worked, tmp_path, follow_clock, latest
):
    settings = StreamSettings(into=str(tmp_path / "out"), interval="100 milliseconds")

    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while Warehouse(spark, settings.into, worked).version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    leg = {"ac": "AC-1", "take_off_utc": 0}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_aircraft_status,
            spark,
            worked,
            settings,
            follow_clock=follow_clock,
        )
        try:
            wait_for_commit(1)
            days = (march(25), march(25).replace(year=9000))
            append_parquet_file(
                worked, RAW_LOG, [leg | {"leg_date": day} for day in days]
            )
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_tuples(future.result(), "ac", "leg_date", "legs_seen")[0] == (
        "AC-1",
        *latest,
    )


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, worked):
    original_conf = spark.conf.getAll
    streaming.stream_sheet_totals(spark, worked)
    assert spark.conf.getAll == original_conf and spark.streams.active == []


def test_entry_stream_shuffles_only_new_legs_of_existing_sheets(spark, backlog):
    with shuffles_of(spark, "take_off_utc") as shuffle_row_counts:
        entries_df = streaming.stream_entry_load(spark, backlog)
    assert 1_000 <= sum(shuffle_row_counts) < 1_100
    assert collect_column(entries_df, SHEET_KEY) == [
        f"2025_AC-1_{serial}" for serial in range(3_000, 9_000)
    ]


def test_entry_stream_scans_batch_twice_and_does_not_materialize_resolved_names(
    spark, backlog, tmp_path, monkeypatch
):
    original_stop = StreamingQuery.stop
    input_row_counts = []

    def stop_spy(query):
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", stop_spy)
    monkeypatch.setattr("airledger.scratch.shared_folder", lambda _: str(tmp_path))
    entries_df = streaming.stream_entry_load(spark, backlog)
    assert collect_column(entries_df, "notes") == ["arr_code=ZZZ;arr_name=Zulu"] * 6_000
    assert sum(input_row_counts) == 2 * 9_000
    materialized_df = spark.read.parquet(*map(str, tmp_path.glob("numbered-*")))
    names = collect_tuples(
        materialized_df, "customer", "ac", "pic", "from_code", "dep", "to_code", "arr"
    )
    assert set(names) == {(None, None, None, None, None, "ZZZ", "Zulu")}
