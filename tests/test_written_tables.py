"""Tests for what the smaller jobs write to the warehouse, beyond the rows they return."""

import math

import pytest

from airledger import audits, jobs
from airledger.plans.roster import build_duty_roster
from airledger.schemas import (
    ENTRY,
    LINK,
    PILOT,
    ROSTER,
    SCHEDULE,
    SHEET,
    SHEET_KEY,
)
from airledger.sources import Warehouse
from tests.logbooks import march, make_rows, write_logbook
from tests.support import (
    assert_matches_snapshot,
    assert_same_rows,
    collect_column,
    snapshot_tables,
    collect_records,
    side_by_side,
    collect_tuples,
)


@pytest.fixture
def store(spark, awkward, tmp_path):
    return Warehouse(spark, tmp_path, awkward)


def apply_updates_by_id(rows, updates) -> list[dict]:
    """Return the rows as dicts with updates applied, matching on id."""
    updates_by_id = {update["id"]: update for update in collect_records(updates)}
    return [row | updates_by_id.get(row["id"], {}) for row in collect_records(rows)]


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (jobs.apply_leg_corrections, {SHEET, ENTRY, SCHEDULE, LINK, ROSTER}),
        (jobs.backfill_skipped_legs, {ENTRY, SCHEDULE, LINK}),
        (jobs.delete_sheets, {SHEET}),
        (jobs.load_schedules_and_links, {SCHEDULE, LINK}),
        (jobs.lock_and_verify_records, {SHEET, ENTRY}),
        (jobs.merge_crew_identities, {ENTRY, SCHEDULE, ROSTER}),
        (jobs.merge_duplicate_sheets, {SHEET, ENTRY}),
        (jobs.post_process_schedules, {SHEET, ENTRY, SCHEDULE, ROSTER}),
        (jobs.rebuild_duty_roster, {ROSTER}),
        (jobs.relink_entries_to_sheets, {ENTRY}),
        (jobs.remove_duplicate_entries, {ENTRY, SCHEDULE, LINK}),
        (jobs.repair_entries_from_notes, {ENTRY}),
        (jobs.resume_stopped_load, {SHEET, ENTRY, SCHEDULE, LINK, ROSTER}),
        (jobs.sync_schedules_from_entries, {SCHEDULE}),
        (jobs.top_up_duty_roster, {ROSTER}),
        (jobs.upsert_sheet_totals, {SHEET}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@side_by_side
def test_job_changes_only_target_tables_and_is_idempotent(
    spark, awkward, tmp_path, job, changed
):
    store = Warehouse(spark, tmp_path, awkward)
    before = snapshot_tables(store)
    job(spark, store)
    after = snapshot_tables(store)
    assert store.version == 1
    modified_tables = {
        t for t in before if sorted(map(str, before[t])) != sorted(map(str, after[t]))
    }
    assert modified_tables == changed
    job(spark, store)
    assert_matches_snapshot(store, after)


def test_lock_and_verify_updates_only_flag_columns(spark, store):
    entries_df = store.read(ENTRY)
    sheets_df = store.read(SHEET)
    flags_df = jobs.lock_and_verify_records(spark, store)
    entry_flags_df = flags_df.filter("record_kind = 'entry'").select(
        "id", "is_locked", "is_verified"
    )
    sheet_flags_df = flags_df.filter("record_kind = 'sheet'").select(
        "id", "is_verified"
    )
    assert_same_rows(store.read(ENTRY), apply_updates_by_id(entries_df, entry_flags_df))
    assert_same_rows(store.read(SHEET), apply_updates_by_id(sheets_df, sheet_flags_df))


def test_roster_is_rebuilt_from_updated_schedules_with_single_timestamp(spark, store):
    schedules_df = jobs.post_process_schedules(spark, store)
    assert_same_rows(
        store.read(ROSTER).drop("created"), build_duty_roster(schedules_df)
    )
    assert len(set(collect_column(store.read(ROSTER), "created"))) == 1


def test_roster_top_up_preserves_existing_rows(spark, store):
    existing_rows = collect_records(store.read(ROSTER).drop("created"))
    added_rows = collect_records(jobs.top_up_duty_roster(spark, store))
    assert_matches_snapshot(store, {ROSTER: existing_rows + added_rows})


def test_resumed_load_backfills_missing_schedules_and_links(spark, store):
    entry_ids = collect_column(store.read(ENTRY), "id")
    links_df = store.read(LINK)
    resumed_df = jobs.resume_stopped_load(spark, store)
    violations_df = audits.audit_link_integrity(spark, store)
    assert violations_df.filter(
        "has_entry AND (NOT has_schedule OR own_links = 0)"
    ).isEmpty()
    assert collect_column(store.read(ENTRY), "id") == entry_ids
    assert_same_rows(
        store.read(LINK),
        links_df.union(resumed_df.filter("link_added").select("id", "id")),
    )


def test_repaired_and_relinked_ids_are_written_to_entry_table(spark, store):
    entries_df = store.read(ENTRY)
    repaired_df = jobs.repair_entries_from_notes(spark, store).drop("filled")
    relinked_df = jobs.relink_entries_to_sheets(spark, store).select(
        "id", "logsheet_id"
    )
    assert_same_rows(
        store.read(ENTRY),
        apply_updates_by_id(apply_updates_by_id(entries_df, repaired_df), relinked_df),
    )


def test_sync_clears_local_times_only_for_synced_schedules(spark, store):
    original_df = store.read(SCHEDULE)
    synced_df = jobs.sync_schedules_from_entries(spark, store).drop("outcome")
    updated_df = store.read(SCHEDULE).join(synced_df, "id", "left_semi")
    assert set(collect_tuples(updated_df, "etd_lt", "eta_lt")) == {(None, None)}
    assert_same_rows(updated_df.select(synced_df.columns), synced_df)
    unchanged_df = store.read(SCHEDULE).join(synced_df, "id", "left_anti")
    assert_same_rows(unchanged_df, original_df.join(synced_df, "id", "left_anti"))
    assert jobs.sync_schedules_from_entries(spark, store).isEmpty()


def test_entry_deduplication_leaves_other_rows_unchanged(spark, store):
    entries, schedules, links = (
        collect_records(store.read(table)) for table in (ENTRY, SCHEDULE, LINK)
    )
    removed_ids = set(
        collect_column(
            jobs.remove_duplicate_entries(spark, store).filter("removed"), "id"
        )
    )
    assert removed_ids and audits.duplicate_entries(spark, store).isEmpty()
    assert_matches_snapshot(
        store,
        {
            ENTRY: [entry for entry in entries if entry["id"] not in removed_ids],
            SCHEDULE: [
                schedule for schedule in schedules if schedule["id"] not in removed_ids
            ],
            LINK: [link for link in links if removed_ids.isdisjoint(link.values())],
        },
    )


def test_sheet_merge_fills_missing_values_in_id_order_and_reassigns_entries(
    spark, tmp_path
):
    sheets = make_rows(
        f"id {SHEET_KEY} hobbs_start total_legs aircraft_id",
        (1, "k", math.nan, 2, None),
        (2, "k", None, 9, 20),
        (3, "k", 5.0, 9, 30),
        (4, None, 1.0, 1, 40),
        (5, None, 1.0, 1, 40),
    )
    entries = make_rows("id logsheet_id", (1, 1), (2, 3), (3, 5), (4, 99), (5, None))
    input_dir = write_logbook(tmp_path / "in", {SHEET: sheets, ENTRY: entries})
    store = Warehouse(spark, tmp_path / "store", input_dir)
    merged_df = jobs.merge_duplicate_sheets(spark, store)
    counts = collect_tuples(
        merged_df, "id", "removed_sheets", "entries", "moved_entries"
    )
    assert counts == [(1, 2, 2, 1), (4, 0, 0, 0), (5, 0, 1, 0)]
    assert collect_tuples(store.read(SHEET), *sheets[0])[0] == (1, "k", 5.0, 2, 20)
    assert collect_column(store.read(ENTRY), "logsheet_id") == [None, 1, 1, 5, 99]


def test_transitively_linked_crew_ids_resolve_to_one_id_in_every_table(spark, tmp_path):
    pilots = [
        (1, "Ana Rey", None),
        (2, "anarey", 20),
        (3, "A. Rey", 20),
        (4, "A. Rey", 10),
    ]
    flights = make_rows("id pilot_id copilot_id", (1, 10, 20), (2, 20, 77))
    logbook = {
        PILOT: make_rows("id name dev_id", *pilots),
        ENTRY: [flight | {"flight_hours_decimal": 1.5} for flight in flights],
        SCHEDULE: [
            flight | {"flight_date_lt": march(1), "etd_lt": 0} for flight in flights
        ],
    }
    store = Warehouse(
        spark, tmp_path / "store", write_logbook(tmp_path / "in", logbook)
    )
    merged_df = jobs.merge_crew_identities(spark, store)
    assert collect_tuples(merged_df) == [
        (20, 1, 2, 1, 2, 3.0, 1),
        (77, 0, 1, 0, 1, 1.5, 1),
    ]
    assert collect_column(store.read(PILOT), "dev_id") == [None, 20, 20, 20]
    for table in (ENTRY, SCHEDULE):
        assert collect_tuples(store.read(table), "pilot_id", "copilot_id") == [
            (20, 20),
            (20, 77),
        ]
