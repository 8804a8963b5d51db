"""Small test cases with hand-computed results, mostly covering boundary conditions."""

import math
from datetime import date, datetime

import pytest

from airledger import audits, estimates, models, previews, reports
from airledger.schemas import (
    AIRCRAFT,
    AIRPORT,
    CUSTOMER,
    ENTRY,
    FLIGHT_AIRPORT,
    PILOT,
    RAW_LOG,
    ROSTER,
    SCHEDULE,
    SHEET,
    SHEET_KEY,
)
from tests.logbooks import march, write_logbook
from tests.logbooks import make_rows as rows
from tests.support import assert_same_rows, side_by_side

NAN = math.nan
PILOTS = rows(
    "id name dev_id", (2, "Ana", 99), (1, "Ana", 11), (3, "Bo", None), (4, "Bo", 12)
)
AIRPORTS = rows(
    "dev_id icao_code iata_code", (2, "A", "a"), (1, "B", "A"), (None, "N", None)
)


def with_defaults(table: list[dict], **defaults) -> list[dict]:
    return [defaults | row for row in table]


# Maps each job to its (input tables, expected rows).
EXAMPLES = {
    previews.legs_with_known_crew: (
        {
            RAW_LOG: rows(
                "pic sic", ("Ana", None), ("Ana", None), ("Bo", "Ana"), ("Bo", "ana")
            ),
            PILOT: PILOTS,
        },
        [
            (None, None, None, None, "Ana", None, 11, None),
            (None, None, None, None, "Ana", None, 11, None),
            (None, None, None, None, "Bo", "Ana", None, 11),
        ],
    ),
    previews.loaded_keys_via_sheet: (
        {
            SHEET: rows(
                f"id {SHEET_KEY}", (1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None)
            ),
            ENTRY: rows(
                f"id logsheet_id {SHEET_KEY}",
                *((1, 1, "c"), (2, 2, None), (3, 3, "B"), (4, 5, None), (5, 99, "a")),
            ),
        },
        [("a", True), ("b", False)],
    ),
    previews.pending_local_times: (
        {
            SCHEDULE: rows(
                "id etd_utc eta_utc etd_lt eta_lt departure_id arrival_id",
                (1, 3600, 7200, None, 500, 1, 99),
                (2, 86000, None, 7, None, 2, None),
                (3, 3600, 7200, 1, 2, 1, 1),
                (4, None, None, None, None, 1, 1),
                (5, 3600, 7200, None, None, None, None),
            ),
            FLIGHT_AIRPORT: rows("id tz_offset", (1, -2.0), (2, 0.5)),
        },
        [(1, None, 500, -3600, None, True), (2, 7, None, 1400, None, False)],
    ),
    previews.rank_crew_departures: (
        {
            SCHEDULE: rows(
                "id pilot_id copilot_id flight_date_lt etd_lt base_id",
                (3, 1, 1, march(1), 100, 30),
                (2, 1, 2, march(1), 100, 20),
                (4, None, 1, march(1), -5, None),
                (5, 1, None, march(2), 900, 50),
                (6, 1, 2, march(1), None, 60),
            )
        },
        [
            (1, march(1), -5, 4, None, 1),
            (1, march(1), 100, 2, 20, 2),
            (1, march(1), 100, 3, 30, 3),
            (1, march(2), 900, 5, 50, 1),
            (2, march(1), 100, 2, 20, 1),
        ],
    ),
    audits.ambiguous_sheet_keys: (
        {
            RAW_LOG: with_defaults(
                rows(
                    "ac fl_serial", ("A_B", "7"), ("A", "B_7"), ("A", "B_7"), ("A", "7")
                ),
                log_year=2025,
            )
        },
        [
            ("2025_A_B_7", "A_B", "7", 1, "A", "B", 2),
            ("2025_A_B_7", "A", "B_7", 2, "A", "B", 2),
        ],
    ),
    audits.audit_lookup_conflicts: (
        {
            AIRCRAFT: rows(
                "aircraft_registration dev_id", ("X", 1), ("X", 1), ("x", 2)
            ),
            CUSTOMER: rows(
                "customer dev_id", ("C", None), ("C", None), (None, 1), (None, 2)
            ),
            PILOT: PILOTS,
            AIRPORT: [*AIRPORTS, {"dev_id": 5, "icao_code": "S", "iata_code": "S"}],
            SHEET: rows(f"id {SHEET_KEY}", (7, "k"), (9, "k")),
        },
        [
            ("aircraft", "X", 2, 1, 1, 1),
            ("customer", "C", 2, 0, None, None),
            ("crew", "Ana", 2, 2, 11, 99),
            ("crew", "Bo", 2, 1, 12, 12),
            ("airport", "A", 2, 2, 1, 2),
            ("sheet", "k", 2, 2, 7, 9),
        ],
    ),
    audits.audit_orphan_airports: (
        {
            ENTRY: rows(
                "id departure_id arrival_id", (1, 9, 1), (2, 1, 9), (3, 9, None)
            ),
            FLIGHT_AIRPORT: [{"id": 1}],
        },
        [(2, None, None, 9)],
    ),
    audits.audit_unresolved_airports: (
        {
            RAW_LOG: with_defaults(
                rows(
                    "log_year fl_serial leg_date from_code to_code pic",
                    (2025, "1", march(11), "N", "a", "Ana"),
                    (2025, "2", march(11), "N", "B", "Ana"),
                    (2025, "2", march(11), "A", None, "Bo"),
                    (2025, "2", march(11), "A", "B", "Bo"),
                    (2025, "2", march(12), "unsettled", "B", "Ana"),
                    (2024, "2", march(11), "last year", "B", "Ana"),
                    (2025, "3", march(11), "loaded", "B", "Ana"),
                ),
                ac="X",
                dep="North",
            ),
            ENTRY: [{"id": 1, SHEET_KEY: "2025_X_3"}],
            PILOT: PILOTS,
            AIRPORT: AIRPORTS,
        },
        [("dep_code=N;dep_name=North",), ("arr_code=None;arr_name=None;pilot=Bo",)],
    ),
    audits.crew_double_bookings: (
        {
            SCHEDULE: rows(
                "id pilot_id copilot_id flight_date_lt etd_utc eta_utc",
                (1, 1, 1, march(1), 100, 200),
                (2, 1, None, march(1), 200, 300),
                (3, 2, 1, march(1), 299, 400),
                (4, 1, None, march(1), 0, 400),
                (6, 2, None, march(1), 86000, 600),
                (5, 2, None, march(2), 100, 900),
            )
        },
        [(1, 2, 3, 1), (2, 5, 6, 500)],
    ),
    audits.duplicate_entries: (
        {
            ENTRY: with_defaults(
                rows(
                    "id take_off_utc aircraft_id flight_hours_decimal",
                    *((2, 0, 7, 1.0), (1, 0, 8, 2.0), (3, 60, 7, 0.5), (4, 60, 7, NAN)),
                    *((5, None, 7, 1.0), (6, None, 7, 1.0)),
                ),
                flight_date=march(1),
                **{SHEET_KEY: "k"},
            )
        },
        [
            ("k", march(1), 0, 2, 1, "aircraft", 1.0),
            ("k", march(1), 60, 2, 3, "repeated", 0.0),
        ],
    ),
    audits.duplicate_legs: (
        {
            RAW_LOG: with_defaults(
                rows(
                    "take_off_utc leg_hours",
                    *((0, None), (0, NAN), (60, 1.0), (60, 1.0), (60, 2.0), (90, 1.0)),
                    *((None, 1.0), (None, 1.0)),
                ),
                **{"log_year": 2025, "ac": "X", "fl_serial": "1", "leg_date": march(1)},
            )
        },
        [
            (2025, "X", "1", march(1), 0, 2, 1, None, None),
            (2025, "X", "1", march(1), 60, 3, 2, 1.0, 2.0),
        ],
    ),
    audits.flight_time_outliers: (
        {
            RAW_LOG: rows(
                "from_code to_code leg_hours",
                *(("A", "B", hours) for hours in (0.25, 0.5, 1.0, 1.5, 2.0, 2.25, NAN)),
                *(("B", "A", hours) for hours in (1.0, 9.0)),
            )
        },
        [("A", "B", None, None, None, None, hours, 1.0, 6) for hours in (0.25, 2.25)],
    ),
    audits.hobbs_continuity_breaks: (
        {
            RAW_LOG: with_defaults(
                rows(
                    "fl_serial start_hobbs end_hobbs",
                    *(
                        ("1", 0.0, 10.0),
                        ("2", 4.0, 5.0),
                        ("3", 10.004, 11.0),
                        ("4", 12.0, 13.0),
                    ),
                    ("5", 11.0, NAN),
                ),
                log_year=2025,
                ac="X",
            )
        },
        [
            ("X", 2025, "2", 4.0, 10.0, "overlap", 6.0),
            ("X", 2025, "4", 12.0, 11.0, "gap", 1.0),
        ],
    ),
    audits.leg_handover_breaks: (
        {
            ENTRY: with_defaults(
                rows(
                    "id take_off_utc departure_id arrival_id fuel_depart fuel_arrive fuel_uplift",
                    (9, 0, 5, 1, 0.0, 100.0, 50.0),
                    (2, 60, 1, 2, 150.5, 80.0, NAN),
                    (3, 60, None, 3, 81.0, None, 10.0),
                    (4, 90, 4, 4, 500.0, 1.0, None),
                ),
                aircraft_id=7,
                flight_date=march(1),
            )
        },
        [(3, 7, 2, False, True, 81.0, 80.0), (4, 7, 3, True, False, 500.0, None)],
    ),
    audits.lookup_miss_counts: (
        {
            RAW_LOG: rows(
                "leg_date ac customer pic sic from_code to_code",
                (march(3), None, None, "Bo", "Bo", "N", "a"),
                (march(1), None, None, "Ana", "Bo", None, "B"),
                (None, "", "C", None, None, None, None),
            ),
            CUSTOMER: [{"customer": "C"}],
            PILOT: PILOTS,
            AIRPORT: AIRPORTS,
        },
        [
            ("aircraft", "", 1, None, None),
            ("customer", "C", 1, None, None),
            ("crew", "Bo", 3, march(1), march(3)),
            ("airport", "N", 1, march(3), march(3)),
        ],
    ),
    audits.missing_sheet_serials: (
        {
            RAW_LOG: rows(
                "ac fl_serial",
                *(
                    ("X", serial)
                    for serial in ("0001", "2_B", "2", "x3", "5", "7", "9" * 19)
                ),
                *(("x", "3"), (None, "1"), (None, "9")),
            )
        },
        [("X", 3, 4, 2), ("X", 6, 6, 1)],
    ),
    audits.profile_raw_columns: (
        {RAW_LOG: rows("ac kg", ("", 0.0), ("  ", -0.0), ("\t", NAN), (None, 1.0))},
        [
            ("ac", 4, 1, 2, 3),
            ("kg", 4, 1, 0, 2),
            *(
                (name, 4, 4, 0, 0)
                for name in RAW_LOG.columns
                if name not in ("ac", "kg")
            ),
        ],
    ),
    audits.reconcile_sheets_with_entries: (
        {
            SHEET: rows(
                "id total_flight_hours_decimal total_legs",
                *((1, None, 1), (2, NAN, 1), (3, 1.004, 1), (4, 1.006, 1), (5, 1.0, 2)),
            ),
            ENTRY: rows(
                "id logsheet_id flight_hours_decimal legs",
                *((sheet_id, sheet_id, 1.0, 1) for sheet_id in (2, 3, 4, 5)),
                (6, 3, NAN, None),
            ),
        },
        [
            (1, None, 1, 0, 0.0, 0, "no_entries"),
            (2, NAN, 1, 1, 1.0, 1, "no_totals"),
            (3, 1.004, 1, 2, 1.0, 1, "agrees"),
            (4, 1.006, 1, 1, 1.0, 1, "differs"),
            (5, 1.0, 2, 1, 1.0, 1, "differs"),
        ],
    ),
    audits.reconcile_source_with_target: (
        {
            RAW_LOG: with_defaults(
                rows(
                    "fl_serial take_off_utc leg_hours",
                    *(("1", None, 1.0), ("1", 1, 1.0), ("1", 2, 1.0), ("1", 2, NAN)),
                    *(("2", 0, 1.0), ("3", 0, 1.0)),
                ),
                **{"log_year": 5, "ac": "X", "leg_date": march(1)},
            ),
            ENTRY: rows(
                f"id {SHEET_KEY} flight_date take_off_utc flight_hours_decimal",
                (1, "5_X_1", march(1), None, 1.004),
                (2, "5_X_1", march(1), 1, 1.1),
                (3, "5_X_1", march(1), 2, 1.0),
                (4, "5_X_1", march(1), 3, NAN),
                (5, "5_X_2", march(12), 0, 1.0),
            ),
        },
        [
            ("5_X_1", march(1), None, 1, 1, 1.0, 1.004, 0, 0, "agrees"),
            ("5_X_1", march(1), 1, 1, 1, 1.0, 1.1, 0, 0, "figures_differ"),
            ("5_X_1", march(1), 2, 2, 1, 1.0, 1.0, 0, 0, "count_differs"),
            ("5_X_1", march(1), 3, 0, 1, 0.0, 0.0, 0, 0, "no_source"),
            ("5_X_2", march(1), 0, 1, 0, 1.0, 0.0, 0, 0, "skipped"),
            ("5_X_3", march(1), 0, 1, 0, 1.0, 0.0, 0, 0, "not_loaded"),
        ],
    ),
    audits.roster_changes: (
        {
            SCHEDULE: with_defaults(
                rows(
                    "id pilot_id base_id", (1, 1, 5), (3, 3, 5), (4, 4, 5), (5, 5, None)
                ),
                flight_date_lt=march(1),
                etd_lt=0,
            ),
            ROSTER: with_defaults(
                rows(
                    "pilot status base",
                    *(
                        (2, 2, 5),
                        (3, None, 9),
                        (4, 2, 5),
                        (4, 2, None),
                        (5, 2, None),
                        (None, 1, 1),
                    ),
                ),
                duty_date=march(1),
            ),
        },
        [
            (1, march(1), "added", 5, 0),
            (2, march(1), "erased", None, 1),
            (3, march(1), "status", 5, 1),
            (4, march(1), "base", 5, 2),
        ],
    ),
    audits.sheets_straddling_cutoff: (
        {
            RAW_LOG: with_defaults(
                rows(
                    "fl_serial leg_date leg_hours",
                    *(
                        ("1", march(11), 9.0),
                        ("1", march(12), 1.5),
                        ("1", march(13), NAN),
                    ),
                    *(("2", march(11), 1.0), ("2", None, 1.0), ("3", march(12), 1.0)),
                ),
                log_year=2025,
                ac="X",
            )
        },
        [("2025_X_1", 1, 2, 1.5, march(11), march(13))],
    ),
    reports.aircraft_monthly_utilization: (
        {
            RAW_LOG: rows(
                "ac leg_date leg_hours landings eng1_cycle eng2_cycle fuel_depart fuel_return",
                ("X", date(2025, 1, 31), 2.0, 1, 1, None, 100.0, 60.0),
                ("X", date(2025, 1, 31), NAN, 2, 1, 1, 100.0, None),
                ("X", march(11), -0.5, None, None, None, None, None),
                ("X", march(12), 9.0, 1, 1, 1, 9.0, 1.0),
            )
        },
        [
            ("X", date(2025, 1, 1), 2, 1, 2.0, 3, 3, 40.0, 2.0),
            ("X", march(1), 1, 1, -0.5, 0, 0, 0.0, 1.5),
        ],
    ),
    reports.airport_peak_hour: (
        {
            RAW_LOG: rows(
                "from_code leg_date take_off_utc",
                *(("A", march(1), 0), ("a", march(1), 3600), ("A", march(1), 7200)),
                *(
                    ("B", march(2), -1),
                    ("B", march(2), 3598),
                    ("B", march(1), 86400 + 3599),
                ),
                ("N", march(1), 0),
            ),
            AIRPORT: AIRPORTS,
        },
        [(2, 3, 1, datetime(2025, 3, 1)), (1, 3, 2, datetime(2025, 3, 1, 23, 59, 59))],
    ),
    reports.airport_turnaround_times: (
        {
            ENTRY: with_defaults(
                rows(
                    "id take_off_utc land_utc departure_id arrival_id",
                    (1, 0, 100, 1, 1),
                    (2, 100, 200, 1, 1),
                    (3, 201, 300, 1, 1),
                    (4, 21900, 22000, 1, 1),
                    (5, 43601, 43700, 1, 1),
                    (6, 43710, 43800, 2, 1),
                    (7, 43803, 43900, 1, 1),
                    (8, 43908, None, 1, 1),
                    (9, 44000, 44100, 1, 1),
                ),
                aircraft_id=7,
                flight_date=march(1),
            )
        },
        [(1, 4, (1 + 21600 + 3 + 8) / 4, 5.5)],
    ),
    reports.crew_duty_streaks: (
        {
            SCHEDULE: rows(
                "id pilot_id copilot_id flight_date_lt",
                *(
                    (1, 1, 1, date(2025, 2, 28)),
                    (2, None, 1, march(1)),
                    (3, 1, None, march(1)),
                ),
                *((4, 1, None, march(3)), (5, 1, None, None)),
            )
        },
        [
            (1, date(2025, 2, 28), march(1), 2, 3, None),
            (1, march(3), march(3), 1, 1, 1),
        ],
    ),
    reports.crew_rolling_hours: (
        {
            ENTRY: rows(
                "id pilot_id copilot_id flight_date flight_hours_decimal",
                *((1, 1, 1, march(1), 1.0), (2, 1, None, march(7), 2.0)),
                *((3, None, 1, march(8), 4.0), (4, 1, None, march(28), 8.0)),
                (5, 1, None, march(29), NAN),
            )
        },
        [
            (1, march(1), 1.0, 1.0, 1.0),
            (1, march(7), 2.0, 3.0, 3.0),
            (1, march(8), 4.0, 6.0, 7.0),
            (1, march(28), 8.0, 8.0, 15.0),
            (1, march(29), 0.0, 8.0, 14.0),
        ],
    ),
    reports.customer_hours_ledger: (
        {
            RAW_LOG: rows(
                "customer leg_date take_off_utc leg_hours",
                *(
                    ("C", march(1), 60, 1.0),
                    ("C", march(1), 60, 2.0),
                    ("C", march(1), None, 4.0),
                ),
                *(
                    ("C", march(2), 0, NAN),
                    ("C", march(12), 0, 1.0),
                    (None, march(1), 0, 1.0),
                ),
            )
        },
        [
            ("C", march(1), None, None, None, 4.0, 1, 4.0),
            ("C", march(1), 60, None, None, 1.0, 3, 7.0),
            ("C", march(1), 60, None, None, 2.0, 3, 7.0),
            ("C", march(2), 0, None, None, 0.0, 4, 7.0),
        ],
    ),
    reports.fleet_daily_position: (
        {
            ENTRY: rows(
                "id aircraft_id flight_date take_off_utc arrival_id hobbs_after",
                *((3, 7, march(1), None, 1, None), (2, 7, march(1), 0, 2, NAN)),
                *((4, 7, march(4), 0, 3, 10.0), (5, 7, march(4), 0, None, 9.0)),
            )
        },
        [
            (7, march(1), 2, 2, None, 0),
            (7, march(2), 0, 2, None, 1),
            (7, march(3), 0, 2, None, 2),
            (7, march(4), 2, 3, 9.0, 0),
        ],
    ),
    reports.local_calendar_times: (
        {
            ENTRY: rows(
                "id flight_date take_off_utc land_utc departure_id arrival_id",
                (1, march(1), 3600, 7200, 1, 99),
                (2, march(1), 82800, 3600, 2, 1),
                (3, march(1), None, 3600, 1, 1),
            ),
            FLIGHT_AIRPORT: rows("id tz_offset", (1, -2.0), (2, 5.75)),
        },
        [
            (1, 3600, date(2025, 2, 28), 82800, None, None),
            (2, 7200, march(2), 17100, march(1), 82800),
            (3, None, None, None, None, None),
        ],
    ),
    reports.pilot_logbook_totals: (
        {
            RAW_LOG: rows(
                "ac leg_date pic sic leg_hours landings",
                ("X", date(2024, 12, 11), "Ana", "Ana", 1.0, 1),
                ("x", date(2024, 12, 12), "Ana", None, NAN, 2),
                (None, march(11), "Bo", "Ana", 4.0, 4),
                ("Y", march(12), "Ana", None, 8.0, 8),
            ),
            PILOT: PILOTS,
        },
        [(11, 1.0, 4.0, 3, 2, march(11), 2)],
    ),
    reports.top_routes_per_customer: (
        {
            RAW_LOG: with_defaults(
                rows("from_code to_code", "AB", "aB", "AA", "BA", "BB", "AN"),
                customer="C",
            ),
            AIRPORT: AIRPORTS,
        },
        [("C", 1, 2, 1, 2, 0.4), ("C", 2, 1, 1, 1, 0.2), ("C", 3, 1, 2, 1, 0.2)],
    ),
    reports.traffic_by_area_and_base: (
        {
            RAW_LOG: rows(
                "from_code leg_date leg_hours adult infant kg",
                *(
                    ("A", march(1), 1.0, 2, None, NAN),
                    ("B", march(1), 2.0, None, 1, 5.0),
                ),
                *(("N", march(11), None, 1, 1, 7.0), ("A", march(12), 9.0, 9, 9, 9.0)),
            ),
            AIRPORT: AIRPORTS,
            FLIGHT_AIRPORT: rows("id area base", (2, 10, 1), (1, 10, None)),
        },
        [
            ("base", 10, 1, 1, 1.0, 2, 0.0),
            ("base", 10, None, 1, 2.0, 1, 5.0),
            ("base", None, None, 1, 0.0, 2, 7.0),
            ("area", 10, None, 2, 3.0, 3, 5.0),
            ("area", None, None, 1, 0.0, 2, 7.0),
            ("all", None, None, 3, 3.0, 5, 12.0),
        ],
    ),
    estimates.approx_frequent_routes: (
        {
            RAW_LOG: rows(
                "from_code to_code",
                *["AB"] * 2996,
                *["BA"] * 3,
                "Ab",
                *[("A", None)] * 9,
            )
        },
        [("A", "B", 2996), ("B", "A", 3)],
    ),
    # Fuel burn follows 100 * hours + 20, with residuals of +1 and -1.
    models.fit_fuel_burn: (
        {
            RAW_LOG: rows(
                "ac leg_hours fuel_depart fuel_return",
                *(
                    (ac, hours, 100 * hours + 20 + residual, 0.0)
                    for ac in "XY"
                    for hours in (0.5, 1.0, 2.0, 3.0, 4.0 if ac == "X" else 4.5)
                    for residual in (-1, 1)
                ),
                *(
                    ("X", 1.0, 5.0, 5.0),
                    ("X", 0.0, 9.0, 1.0),
                    *[("Z", 1.0, 9.0, 1.0)] * 10,
                ),
            )
        },
        [("X", 10, 100.0, 20.0, 1.0)],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES)
@side_by_side
def test_job_returns_expected_rows(spark, tmp_path, job):
    logbook, expected = EXAMPLES[job]
    result_df = job(spark, write_logbook(tmp_path, logbook))
    assert_same_rows(result_df, rows(" ".join(result_df.columns), *expected))
