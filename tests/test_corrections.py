"""Tests for leg corrections and withdrawals, detected from the journal or raw log arrival order."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airledger import audits, jobs
from airledger.plans.lookups import LEG_ID_COLUMNS
from airledger.schemas import (
    ENTRY,
    LEG_VERSION,
    LINK,
    RAW_LOG,
    ROSTER,
    SCHEDULE,
    SHEET,
    SHEET_KEY,
    WITHDRAWN_ENTRY,
)
from airledger.sources import Frames, ParquetFolder, Warehouse
from tests.logbooks import clock, march, make_rows, example_logbook, write_logbook
from tests.support import (
    assert_matches_snapshot,
    assert_same_rows,
    collect_column,
    snapshot_tables,
    collect_records,
    side_by_side,
    collect_tuples,
)

# This leg's names and codes have no lookup match. Its stored ids and notes were fixed manually.
LEG = example_logbook()[RAW_LOG][0] | dict.fromkeys(
    ["pic", "sic", "from_code", "to_code"], "?"
)
LEG |= {"customer": "?", "leg_hours": 9.0}
WITHDRAWAL = {name: LEG[name] for name in ("log_year", "ac", "fl_serial", "leg_date")}
WITHDRAWAL |= {"take_off_utc": LEG["take_off_utc"], "is_withdrawn": True}
NOTES = "checked; fine;dep_code=?;dep_name=Camp; north;pilot=?"


def create_journalled_warehouse(spark, tmp_path, *versions: dict) -> Warehouse:
    """Create a warehouse with ``LEG`` already loaded and the given versions in its journal."""
    manual_edits = {"id": 1, "notes": NOTES, **dict.fromkeys(LEG_ID_COLUMNS, 900)}
    key = {SHEET_KEY: "2025_AC-1_001", "flight_date": march(1)}
    schedule_fields = {
        "etd_utc": 60,
        "eta_utc": 90,
        "etd_lt": 5,
        "base_id": 6,
        "area_id": 7,
    }
    journal = [
        {"is_withdrawn": False, "arrival_no": n} | row for n, row in enumerate(versions)
    ]
    logbook = example_logbook() | {
        RAW_LOG: [row for row in versions if row is not WITHDRAWAL],
        LEG_VERSION: journal[::-1],
        SHEET: [
            key | {"id": 1, "total_flight_hours_decimal": 9.0, "hobbs_start": 100.0}
        ],
        ENTRY: [
            manual_edits
            | key
            | {"take_off_utc": clock("01:00"), "flight_hours_decimal": 9.0}
        ],
        SCHEDULE: [
            manual_edits
            | schedule_fields
            | {"flight_date_lt": march(1), "flight_status_id": 3}
        ],
        LINK: make_rows("log_entry_id schedule_id", (1, 1), (1, 8), (8, 1), (8, 8)),
    }
    return Warehouse(spark, tmp_path / "store", write_logbook(tmp_path / "in", logbook))


def test_hours_correction_preserves_ids_notes_and_base(spark, tmp_path):
    store = create_journalled_warehouse(spark, tmp_path, LEG, LEG | {"leg_hours": 0.9})
    [entry], [schedule] = snapshot_tables(store, ENTRY, SCHEDULE).values()
    changes_df = jobs.apply_leg_corrections(spark, store)
    actual = collect_tuples(changes_df, "changed_columns", "old_hours", "new_hours")
    assert actual == [("flight_hours_decimal", 9.0, 0.9)]
    entry["flight_hours_decimal"] = schedule["flight_time_decimal"] = 0.9
    assert_matches_snapshot(store, {ENTRY: [entry], SCHEDULE: [schedule]})


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        ("WBBB", (202, 60 + 9 * 3600, 2, "checked; fine;pilot=?")),
        ("ZZZ", (None, None, 6, "checked; fine;pilot=?;dep_code=ZZZ;dep_name=None")),
    ],
)
@side_by_side
def test_airport_correction_updates_only_dependent_columns(
    spark, tmp_path, code, expected
):
    store = create_journalled_warehouse(spark, tmp_path, LEG, LEG | {"from_code": code})
    jobs.apply_leg_corrections(spark, store)
    schedules_df = store.read(SCHEDULE)
    assert collect_tuples(
        schedules_df, "departure_id", "etd_lt", "base_id", "notes"
    ) == [expected]
    assert collect_tuples(
        schedules_df, "arrival_id", "etd_utc", "flight_status_id"
    ) == [(900, 60, 3)]


@pytest.mark.parametrize(
    ("later_sendings", "hours"),
    [
        ([LEG], [9.0]),
        ([LEG | {"leg_hours": 0.9}, LEG], [0.9]),
        ([LEG | {"leg_hours": 0.9}, LEG | {"refuelling": math.nan}], [0.9]),
        ([LEG | {"leg_hours": None}], [None]),
        ([WITHDRAWAL, LEG], []),
        ([WITHDRAWAL, LEG | {"leg_hours": 0.9}], [0.9]),
        ([WITHDRAWAL, LEG | {"leg_hours": 0.9}, WITHDRAWAL], []),
    ],
)
@side_by_side
def test_applies_new_versions_and_ignores_duplicates(
    spark, tmp_path, later_sendings, hours
):
    store = create_journalled_warehouse(spark, tmp_path, LEG, *later_sendings)
    jobs.apply_leg_corrections(spark, store)
    assert collect_column(store.read(ENTRY), "flight_hours_decimal") == hours


def test_withdrawal_deletes_rows_and_links_and_zeroes_sheet_totals(spark, tmp_path):
    store = create_journalled_warehouse(spark, tmp_path, LEG, WITHDRAWAL)
    entries_df = store.read(ENTRY)
    assert collect_tuples(jobs.apply_leg_corrections(spark, store), "id", "action") == [
        (1, "withdrawn")
    ]
    assert collect_tuples(store.read(LINK)) == [(8, 8)]
    assert store.read(SCHEDULE).isEmpty() and store.read(ROSTER).isEmpty()
    assert_same_rows(store.read(WITHDRAWN_ENTRY), entries_df)
    sheet_metrics = collect_tuples(
        store.read(SHEET), "total_flight_hours_decimal", "total_legs", "hobbs_start"
    )
    assert sheet_metrics == [(0.0, 0, 100.0)]


def test_rerun_after_upsert_restores_corrected_sheet_totals(spark, tmp_path):
    store = create_journalled_warehouse(spark, tmp_path, LEG, LEG | {"leg_hours": 0.9})
    totals = []
    for job in (
        jobs.apply_leg_corrections,
        jobs.upsert_sheet_totals,
        jobs.apply_leg_corrections,
    ):
        job(spark, store)
        totals += collect_column(store.read(SHEET), "total_flight_hours_decimal")
    assert totals == [0.9, 9.9, 0.9]


def test_log_without_arrival_order_requires_journal(spark, tmp_path):
    source = create_journalled_warehouse(
        spark, tmp_path, LEG, LEG | {"leg_hours": 0.9}
    ).source
    frames = {
        table: source.read(table)
        for table in (*example_logbook(), SHEET, ENTRY, SCHEDULE)
    }
    with pytest.raises(ValueError, match="no order of arrival for raw_flight_log"):
        jobs.apply_leg_corrections(spark, Frames(spark, frames))
    frames |= {table: source.read(table) for table in (LEG_VERSION, LINK)}
    assert collect_column(
        jobs.apply_leg_corrections(spark, Frames(spark, frames)), "new_hours"
    ) == [0.9]


def test_sample_corrections_preserve_ids_with_unchanged_raw_values(
    spark, sample, tmp_path
):
    raw_values = defaultdict(set)
    source_columns = {
        "pilot_id": "pic",
        "copilot_id": "sic",
        "departure_id": "from_code",
    }
    for row in collect_records(
        ParquetFolder(spark, sample).read(LEG_VERSION).filter("NOT is_withdrawn")
    ):
        sheet_key = f"{row['log_year']}_{row['ac']}_{row['fl_serial']}"
        for id_col, raw_col in source_columns.items():
            raw_values[sheet_key, row["leg_date"], row["take_off_utc"], id_col].add(
                row[raw_col]
            )
    store = Warehouse(spark, tmp_path, sample)
    original_entries = {
        entry["id"]: entry for entry in collect_records(store.read(ENTRY))
    }
    actions = collect_column(jobs.apply_leg_corrections(spark, store), "action")
    assert set(actions) == {"corrected", "withdrawn"}
    for entry in collect_records(store.read(ENTRY)):
        leg_key = entry[SHEET_KEY], entry["flight_date"], entry["take_off_utc"]
        for id_col in source_columns:
            assert (
                entry[id_col] == original_entries[entry["id"]][id_col]
                or len(raw_values[*leg_key, id_col]) > 1
            )
    assert jobs.apply_leg_corrections(spark, store).isEmpty() and store.version == 1


def test_corrections_and_withdrawals_propagate_to_all_derived_tables(
    spark, worked, tmp_path
):
    jobs.run_load(spark, Warehouse(spark, tmp_path / "store", worked))
    first_leg, _withdrawn, *other_legs = example_logbook()[RAW_LOG]
    versions = [
        first_leg | {"leg_hours": 9.0},
        first_leg | {"leg_hours": 1.5, "from_code": "WDDD"},
    ]
    # The exact duplicates are not corrections; they push the two versions into different files.
    raw_log = [first_leg, *other_legs, versions[0], *[other_legs[2]] * 200, versions[1]]
    corrected_folder = write_logbook(
        tmp_path / "corrected", {**example_logbook(), RAW_LOG: raw_log}
    )
    store = Warehouse(spark, tmp_path / "store", corrected_folder)

    changes_df = jobs.apply_leg_corrections(spark, store)

    assert collect_tuples(changes_df.drop("id", SHEET_KEY, "flight_date")) == [
        ("corrected", clock("01:00"), "departure_id,flight_hours_decimal", 1.062, 1.5),
        ("withdrawn", clock("22:00"), None, 1.0, None),
    ]
    assert collect_column(store.read(ENTRY), "flight_hours_decimal") == [None, 0.5, 1.5]
    assert collect_column(store.read(WITHDRAWN_ENTRY), "take_off_utc") == [
        clock("22:00")
    ]
    [flight] = store.read(SCHEDULE).filter(F.col("pilot_id") == 11).collect()
    assert (flight.flight_time_decimal, flight.etd_lt, flight.base_id) == (
        1.5,
        clock("-04:00"),
        4,
    )
    assert collect_tuples(
        store.read(SHEET), SHEET_KEY, "total_flight_hours_decimal", "total_legs"
    ) == [
        ("2025_AC-1_001", 2.0, 2),
        ("2025_AC-2_7_B", 0.0, 1),
        ("2025_AC-9_002", 0.5, 1),
    ]
    assert (11, march(1), 4) in collect_tuples(
        store.read(ROSTER), "pilot", "duty_date", "base"
    )
    assert audits.audit_link_integrity(spark, store).isEmpty()
    assert jobs.apply_leg_corrections(spark, store).isEmpty()


def test_leg_with_single_typo_is_not_treated_as_withdrawn(spark, tmp_path):
    # The typos are synthetic; the last entry has no corresponding raw leg.
    typos = [
        {},
        {"leg_date": None},
        {"leg_date": march(19)},
        {"ac": "ac-1"},
        {"fl_serial": None},
    ]
    typos += [{"log_year": 2024}, {"take_off_utc": 6 - 86_400}]
    leg = {"log_year": 2025, "ac": "AC-1", "fl_serial": "7", "leg_date": march(1)}
    entry = {
        SHEET_KEY: "2025_AC-1_7",
        "raw_serial_number": "7",
        "flight_date": march(1),
    }
    logbook = {
        RAW_LOG: [
            leg | {"take_off_utc": time} | typo for time, typo in enumerate(typos)
        ],
        ENTRY: [
            entry | {"id": time, "take_off_utc": time} for time in range(len(typos) + 1)
        ],
    }
    changes_df = jobs.apply_leg_corrections(spark, write_logbook(tmp_path, logbook))
    assert collect_tuples(changes_df, "id", "action") == [(len(typos), "withdrawn")]


def test_corrections_are_independent_of_query_plan(spark, awkward, empty, request):
    broadcast_result = collect_records(jobs.apply_leg_corrections(spark, awkward))
    request.getfixturevalue("as_if_large")
    assert_same_rows(jobs.apply_leg_corrections(spark, awkward), broadcast_result)
    assert jobs.apply_leg_corrections(spark, empty).isEmpty()
