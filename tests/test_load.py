"""Load job tests: hand-computed expected results, idempotency, failure recovery and validation."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airledger import RunSettings, audits, jobs, previews
from airledger.jobs import duckdb_sql
from airledger.operators import joins
from airledger.schemas import (
    CUSTOMER,
    ENTRY,
    LINK,
    LOADED_TABLES,
    OPTIONAL_LEG_TYPES,
    RAW_LOG,
    REJECTED_LEG,
    ROSTER,
    SCHEDULE,
    SHEET,
    SHEET_KEY,
)
from airledger.sources import Frames, ParquetFolder, SchemaError, Warehouse
from tests.logbooks import (
    ALL_TABLES,
    append_parquet_file,
    clock,
    march,
    example_logbook,
    write_logbook,
)
from tests.support import (
    assert_matches_snapshot,
    assert_same_rows,
    collect_column,
    snapshot_tables,
    plans_of,
    collect_records,
    run_sql,
    shuffles_of,
    collect_tuples,
)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load the example logbook once and return the warehouse and the load report."""
    base_dir = tmp_path_factory.mktemp("loaded")
    store = Warehouse(
        spark, base_dir / "store", write_logbook(base_dir / "source", example_logbook())
    )
    return store, jobs.run_load(spark, store)


@pytest.fixture
def store(spark, worked, tmp_path):
    return Warehouse(spark, tmp_path / "store", worked)


def test_sheets_aggregate_all_legs_before_cutoff_and_round_half_to_even(loaded):
    sheets = loaded[0].read(SHEET).drop("id", "created")
    assert collect_tuples(sheets) == [
        ("2025_AC-1_001", "001", march(1), 100.0, 102.562, 2.562, 4, 101, 1),
        ("2025_AC-2_7_B", "7", march(11), 50.0, 51.0, 0.0, 1, 102, 1),
        ("2025_AC-9_002", "002", march(5), 10.0, 10.5, 0.5, 1, None, 1),
    ]


def test_entries_resolve_ids_and_record_unmatched_values_in_notes(loaded):
    columns = (
        "aircraft_id flight_type_id pilot_id copilot_id departure_id arrival_id notes"
    )
    assert collect_tuples(loaded[0].read(ENTRY), *columns.split()) == [
        (None, 2, None, 12, 201, None, "arr_code=None;arr_name=None;pilot=GUEST"),
        (101, 1, 11, None, 202, None, "arr_code=ZZZ;arr_name=Zulu"),
        (101, 1, 11, 12, 201, 202, None),
        (102, 2, 13, None, 204, 203, "copilot=TRAINEE"),
    ]


def test_entries_keep_full_serial_and_treat_zero_uplift_as_refuelled(loaded):
    columns = (
        "hobbs_before raw_serial_number flight_hours_decimal is_refueled fuel_uplift"
    )
    assert collect_tuples(loaded[0].read(ENTRY), *columns.split()) == [
        (10.0, "002", 0.5, 0, 0.0),
        (50.0, "7_B", None, 1, 120.0),
        (100.0, "001", 1.062, 0, 0.0),
        (101.062, "001", 1.0, 1, 0.0),
    ]


def test_schedules_wrap_at_midnight_and_keep_negative_local_times(loaded):
    columns = "etd_utc eta_utc etd_lt eta_lt base_id area_id flight_status_id"
    assert collect_tuples(loaded[0].read(SCHEDULE), *columns.split()) == [
        (*map(clock, ["00:00", "00:30", "07:00", None]), 1, 10, 1),
        (*map(clock, ["01:00", "02:00", "08:00", "11:00"]), 1, 10, 1),
        (*map(clock, ["03:00", "04:00", "-02:00", None]), 4, 40, 1),
        (*map(clock, ["22:00", "23:00", "07:00", None]), 2, 20, 1),
    ]


def test_roster_uses_base_of_earliest_departure_in_local_time(loaded):
    assert collect_tuples(loaded[0].read(ROSTER).drop("created")) == [
        (11, march(1), 2, 2, None),
        (12, march(1), 1, 2, None),
        (12, march(5), 1, 2, None),
        (13, march(11), 4, 2, None),
    ]


def test_initial_load_assigns_ids_from_one_with_referential_integrity(spark, loaded):
    store, report = loaded
    entries = store.read(ENTRY)
    assert collect_column(store.read(SHEET), "id") == [1, 2, 3]
    assert collect_column(entries, "id") == [1, 2, 3, 4]
    assert audits.audit_link_integrity(spark, store).isEmpty()
    assert set(collect_tuples(entries, "logsheet_id", SHEET_KEY)) == set(
        collect_tuples(store.read(SHEET), "id", SHEET_KEY)
    )
    audit_values = collect_tuples(
        entries, "is_locked", "is_verified", "created_by_user_id", "created"
    )
    assert set(audit_values) == {(1, 1, 41, report.run_time)}


def test_report_counts_rows_inserted_per_table(loaded):
    store, report = loaded
    assert report.status == "success"
    assert list(report.counts.values()) == [3, 4, 4, 4, 4, 1]
    rejected_legs = store.read(REJECTED_LEG)
    assert collect_tuples(rejected_legs, "customer", "verdict") == [
        ("UNLISTED", "no_flight_type")
    ]


def test_late_arriving_leg_of_loaded_sheet_is_skipped_until_backfilled(
    spark, store, as_if_large
):
    jobs.run_load(spark, store)
    snapshot = snapshot_tables(store)
    next_day_settings = RunSettings(run_date=date(2025, 3, 21))
    assert set(jobs.run_load(spark, store, next_day_settings).counts.values()) == {0}
    assert_matches_snapshot(store, snapshot)
    backfilled_df = jobs.backfill_skipped_legs(spark, store, next_day_settings)
    assert collect_tuples(backfilled_df, "id", "flight_date") == [(5, march(12))]
    assert audits.audit_link_integrity(spark, store).isEmpty()


def test_load_of_edge_cases_is_idempotent_including_rejected_legs(
    spark, awkward, tmp_path
):
    store = Warehouse(spark, tmp_path, awkward)
    expected = jobs.run_load(spark, store, dry_run=True).counts
    actual = jobs.run_load(spark, store).counts
    assert actual[SHEET.name] == expected["pending_sheets"]
    assert actual[ENTRY.name] == expected["pending_entries"]
    assert (
        actual[REJECTED_LEG.name] == expected["keyless_legs"] + expected["untyped_legs"]
    )
    snapshot = snapshot_tables(store, *LOADED_TABLES, REJECTED_LEG)
    jobs.run_load(spark, store)
    assert_matches_snapshot(store, snapshot)


def test_dry_run_writes_nothing(spark, store):
    report = jobs.run_load(spark, store, dry_run=True)
    assert (report.status, report.counts["pending_entries"]) == ("dry_run", 4)
    assert not Path(store.root).exists()


@pytest.mark.parametrize("broken", [SHEET, SCHEDULE, ROSTER], ids=repr)
def test_failure_between_writes_commits_nothing_and_retry_succeeds(
    spark, store, worked, monkeypatch, broken
):
    original_write = Warehouse._write

    def write_or_fail(self, table, rows):
        if table is broken:
            raise OSError("stopped")
        return original_write(self, table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Warehouse, "_write", write_or_fail)
        jobs.run_load(spark, store)
    reopened_store = Warehouse(spark, store.root, worked)
    assert reopened_store.version == 0
    jobs.run_load(spark, reopened_store)
    assert [reopened_store.read(table).count() for table in LOADED_TABLES] == [
        3,
        4,
        4,
        4,
        4,
    ]


def test_missing_required_column_raises_before_any_write(spark, tmp_path):
    source = write_logbook(tmp_path / "source", {})
    spark.range(1).write.parquet(f"{source}/{CUSTOMER.name}.parquet", mode="overwrite")
    with pytest.raises(SchemaError, match="flight_customer: customer is missing"):
        jobs.run_load(spark, Warehouse(spark, tmp_path / "store", source))
    assert not (tmp_path / "store").exists()


def test_new_ids_start_above_dangling_foreign_keys(spark, store, worked):
    append_parquet_file(worked, ENTRY, [{"id": 3, "logsheet_id": 2**40}])
    append_parquet_file(worked, SCHEDULE, [{"id": 70}])
    append_parquet_file(worked, LINK, [{"log_entry_id": 3, "schedule_id": 90}])
    jobs.run_load(spark, store)
    assert collect_column(store.read(SHEET), "id") == [2**40 + 1, 2**40 + 2, 2**40 + 3]
    assert collect_column(store.read(ENTRY), "id") == [3, 91, 92, 93, 94]


def test_load_sheets_appends_unverified_sheets_once(spark, awkward, tmp_path, caplog):
    store = Warehouse(spark, tmp_path, awkward)
    existing_sheets = collect_records(store.read(SHEET))
    with caplog.at_level(logging.INFO, "airledger"):
        new_ids = collect_column(jobs.load_sheets(spark, store), "id")
    assert f"{len(existing_sheets)} existing, {len(new_ids)} new" in caplog.text
    is_new = F.col("id").isin(new_ids)
    assert_same_rows(store.read(SHEET).filter(~is_new), existing_sheets)
    [(verified, created)] = set(
        collect_tuples(store.read(SHEET).filter(is_new), "is_verified", "created")
    )
    assert verified == 0 and created is not None
    assert jobs.load_sheets(spark, store).isEmpty()
    assert store.version == 1


def test_post_processing_runs_only_if_a_new_leg_has_a_sheet_key(spark, tmp_path):
    leg = {"log_year": 2025, "ac": "AC-1", "leg_date": march(1), "customer": "UNLISTED"}
    logbook = {RAW_LOG: [leg], SHEET: [{"id": 1, "is_verified": 0}]}
    source = write_logbook(tmp_path / "source", logbook)
    store = Warehouse(spark, tmp_path / "store", source)
    jobs.load_entries(spark, store)
    assert collect_column(store.read(SHEET), "is_verified") == [0]
    append_parquet_file(source, RAW_LOG, [leg | {"fl_serial": "1"}])
    assert jobs.load_entries(spark, store).isEmpty()
    assert collect_column(store.read(SHEET), "is_verified") == [1]
    assert collect_column(store.read(REJECTED_LEG), "verdict") == [
        "no_flight_type",
        "no_sheet_key",
    ]


def test_settings_control_cutoff_date_and_creator_id(spark, store):
    entries = jobs.load_entries(
        spark, store, RunSettings(march(6), lag_days=1, creator_id=7)
    )
    assert (
        collect_tuples(entries, "flight_date", "created_by_user_id")
        == [(march(1), 7)] * 2
    )


@pytest.mark.parametrize(
    "job", [jobs.incremental_load, jobs.load_entries, previews.pending_entries]
)
def test_large_log_is_scanned_twice_and_hot_keys_are_salted(
    spark, awkward, as_if_large, monkeypatch, job
):
    source = ParquetFolder(spark, awkward)
    rows_read = spark.sparkContext.accumulator(0)
    original_salted_join = joins.salted_join
    salted_keys = set()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def record_salted_keys(rows, other, keys, how, hot, **kwargs):
        salted_keys.update([] if hot is None else keys)
        return original_salted_join(rows, other, keys, how, hot, **kwargs)

    monkeypatch.setattr(joins, "salted_join", record_salted_keys)
    table_dfs = {table: source.read(table) for table in ALL_TABLES if source.has(table)}
    instrumented_log = table_dfs[RAW_LOG].mapInArrow(count_rows, RAW_LOG.schema)
    assert job(spark, Frames(spark, table_dfs | {RAW_LOG: instrumented_log})).collect()
    assert rows_read.value == 2 * table_dfs[RAW_LOG].count()
    assert {SHEET_KEY, "_pic"} <= salted_keys


def test_full_refresh_restarts_ids_from_one_and_preserves_sheets(
    spark, awkward, tmp_path
):
    store = Warehouse(spark, tmp_path, awkward)
    sheets = collect_records(store.read(SHEET).drop("is_verified"))
    expected = jobs.run_load(spark, store, dry_run=True, full_refresh=True).counts
    ids = collect_column(jobs.full_refresh(spark, store), "id")
    assert ids == list(range(1, expected["pending_entries"] + 1))
    assert expected["pending_sheets"] == 0
    assert_same_rows(store.read(SHEET).drop("is_verified"), sheets)
    assert set(collect_column(store.read(SHEET), "is_verified")) == {None, 1}
    assert audits.audit_link_integrity(spark, store).isEmpty()


@pytest.mark.parametrize("logbook", ["sample", "awkward", "empty"])
def test_initial_load_selects_one_earliest_departure_per_duty_day(
    spark, request, logbook
):
    source_dir = request.getfixturevalue(logbook)
    roster = collect_tuples(jobs.first_load_to_roster(spark, source_dir))
    candidates = collect_tuples(run_sql(source_dir, duckdb_sql.FIRST_ROSTER_CANDIDATES))
    assert set(roster) <= set(candidates)
    assert [row[:2] for row in roster] == sorted({row[:2] for row in candidates})


def test_successive_loads_preserve_existing_ids_and_assign_higher_ones(
    spark, worked, tmp_path
):
    run_dates = [march(10), march(20), march(20)]
    runs = jobs.successive_loads(
        spark, worked, run_dates=run_dates, into=str(tmp_path / "store")
    )
    assert collect_tuples(runs) == [
        ("2025_AC-1_001", 1, 3, 1, 2),
        ("2025_AC-2_7_B", 2, 1, 2, 1),
        ("2025_AC-9_002", 2, 1, 2, 1),
    ]
    store = Warehouse(spark, tmp_path / "store", worked)
    assert [id_ for _, id_ in collect_tuples(store.read(ENTRY), "created", "id")] == [
        1,
        2,
        3,
        4,
    ]
    assert audits.audit_link_integrity(spark, store).isEmpty()


def test_load_deliveries_accepts_missing_optional_columns_and_extra_columns(
    spark, store, worked
):
    legs = ParquetFolder(spark, worked).read(RAW_LOG)
    required_only_df = legs.filter(F.col("ac") == "AC-1").drop(*OPTIONAL_LEG_TYPES)
    extra_column_df = legs.select(
        F.lit("again").alias("remark"), *reversed(legs.columns)
    )
    entries = jobs.load_deliveries(spark, store, [required_only_df, extra_column_df])
    assert collect_tuples(entries, "aircraft_id", "land_utc") == [
        (None, clock("00:30")),
        (101, None),
        (101, None),
        (102, clock("04:00")),
    ]
    assert store.read(ENTRY).columns == ENTRY.columns
    assert collect_column(entries, "id") == [1, 2, 3, 4]


def test_missing_required_column_aborts_all_deliveries(spark, store, worked):
    legs = ParquetFolder(spark, worked).read(RAW_LOG)
    with pytest.raises(SchemaError, match="pic is missing"):
        jobs.load_deliveries(spark, store, [legs, legs.drop("pic")])
    assert store.version == 0


def test_backlog_load_shuffles_each_new_leg_once(spark, backlog, tmp_path):
    store = Warehouse(spark, tmp_path / "store", backlog)
    with shuffles_of(spark, "take_off_utc") as shuffle_row_counts:
        jobs.run_load(spark, store)
    assert sum(shuffle_row_counts) == 6_000
    new_entries = store.read(ENTRY).filter("id > 3000")
    new_sheets = store.read(SHEET).filter("id > 3000")
    assert collect_tuples(new_entries, SHEET_KEY, "logsheet_id") == collect_tuples(
        new_sheets, SHEET_KEY, "id"
    )
    assert set(collect_column(new_entries, "notes")) == {"arr_code=ZZZ;arr_name=Zulu"}


def test_load_entries_shuffles_only_new_legs_of_existing_sheets(spark, backlog):
    with shuffles_of(spark, "take_off_utc") as shuffle_row_counts:
        entries = jobs.load_entries(spark, backlog)
    assert 1_000 <= sum(shuffle_row_counts) < 1_100
    assert collect_column(entries, "logsheet_id") == [None] * 5_000 + list(
        range(3_001, 4_001)
    )


def test_successive_loads_do_not_materialize_new_legs(
    spark, backlog, tmp_path, monkeypatch
):
    monkeypatch.setattr("airledger.scratch.shared_folder", lambda _: str(tmp_path))
    runs = jobs.successive_loads(spark, backlog)
    assert (
        collect_tuples(runs, "sheet_run", "entry_run", "entries") == [(2, 2, 1)] * 9_000
    )
    assert list(tmp_path.glob("numbered-*")) and not list(tmp_path.glob("new-legs-*"))


def test_large_load_counts_new_keys_without_anti_join_or_shuffle_by_leg(
    spark, backlog, tmp_path, caplog
):
    store = Warehouse(spark, tmp_path / "store", backlog)
    with plans_of(spark) as plans, caplog.at_level(logging.INFO, "airledger"):
        counts = jobs.run_load(spark, store).counts
    assert (counts[SHEET.name], counts[ENTRY.name]) == (5_000, 6_000)
    assert "6000 new legs give 6000 entries" in caplog.text
    assert plans and not any(
        "LeftAnti" in plan or "partitioning(leg#" in plan for plan in plans
    )


def test_small_incremental_load_does_not_shuffle_legs(spark, backlog, tmp_path):
    store = Warehouse(spark, tmp_path / "store", backlog)
    jobs.run_load(spark, store)
    leg = example_logbook()[RAW_LOG][1]
    append_parquet_file(
        backlog,
        RAW_LOG,
        [leg | {"fl_serial": "late"}] * 2 + [leg | {"fl_serial": None}],
    )
    with shuffles_of(spark, "flight_type_id") as shuffle_row_counts:
        counts = jobs.run_load(spark, store).counts
    assert sum(shuffle_row_counts) == 0
    new_entries = store.read(ENTRY).filter("id > 9000")
    assert (
        collect_tuples(new_entries, SHEET_KEY, "logsheet_id")
        == [("2025_AC-1_late", 9_001)] * 2
    )
    assert (counts[SHEET.name], counts[REJECTED_LEG.name]) == (1, 1)


def test_load_entries_writes_zstd_parquet_without_sorting(spark, backlog, tmp_path):
    store = Warehouse(spark, tmp_path / "store", backlog)
    with plans_of(spark) as plans:
        assert jobs.load_entries(spark, store).count() == 6_000
    write_plans = [
        plan for plan in plans if f"Arguments: file:{store.root}/{ENTRY.name}/" in plan
    ]
    assert len(write_plans) == 2 and not any(") Sort" in plan for plan in write_plans)
    assert {path.suffixes[-2] for path in Path(store.root).rglob("part-*.parquet")} == {
        ".zstd"
    }
