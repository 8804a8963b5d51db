"""Builders for test logbook datasets. All names and values are synthetic."""

import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.schemas import (
    AIRCRAFT,
    AIRPORT,
    BIGINT,
    CUSTOMER,
    DATE,
    DOUBLE,
    ENTRY,
    EXPORT_LINE,
    FLIGHT_AIRPORT,
    INT,
    LEG_VERSION,
    LINK,
    LOADED_TABLES,
    PILOT,
    RAW_LOG,
    ROSTER,
    SCHEDULE,
    SHEET,
    SHEET_KEY,
    STRING,
    TIMESTAMP_NTZ,
    UPSTREAM_TABLES,
    Table,
)

Logbook = Mapping[Table, list[dict]]

ALL_TABLES = (*UPSTREAM_TABLES, FLIGHT_AIRPORT, *LOADED_TABLES)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dictionaries from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def append_parquet_file(folder: Path | str, table: Table, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Columns missing from a row are written as null."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    temp_path = table_dir / f".{file_name}"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), temp_path)
    temp_path.rename(table_dir / file_name)


def write_logbook(folder: Path, logbook: Logbook) -> str:
    """Write all tables as Parquet, splitting larger tables across multiple files.

    Missing tables are written empty, except the optional leg version journal, which is skipped.
    """
    for table in ALL_TABLES:
        if table is LEG_VERSION and table not in logbook:
            continue
        rows = logbook.get(table, [])
        for start in range(0, max(len(rows), 1), 200):
            append_parquet_file(folder, table, rows[start : start + 200])
    return str(folder)


# Keep cardinality low so that ties, duplicates and join matches are common.
_REGISTRATIONS = [
    "TBA",
    "TBA",
    "TBA",
    "QA-A",
    "QA-B",
    "QA-C",
    "qa-a",
    "QA-A ",
    "A_B",
    "A",
    "",
    "Ü",
]
_SERIALS = [
    "0",
    "0",
    "1",
    "2",
    "0005",
    "9_B",
    "B_1",
    "12",
    "",
    "x7",
    "1" * 18,
    "1" * 19,
]
_CUSTOMERS = ["Mine", "Mine", "Post", "Tours", "post", "Clinic", ""]
_NAMES = [
    "TBA",
    "TBA",
    "Ana Rey",
    "ana rey",
    "Ana\N{NO-BREAK SPACE}Rey",
    "Bo Li",
    "Zoé",
]
_NAMES += ["Zoe\N{COMBINING ACUTE ACCENT}", "", "None"]
_CODES = ["QHUB", "QHUB", "HUB", "QAAA", "AAA", "QBBB", "BBB", "qhub", "", "None"]
_PLACES = ["Hub", "camp 9; pilot=Bo Li", "a=b", "", "x" * 3000]
_TIMES = [
    0,
    0,
    1,
    3599,
    3600,
    3601,
    7200,
    10800,
    32400,
    32401,
    84600,
    86399,
    -1,
    -7200,
    177300,
]
_BLOCK_TIMES = [
    *(
        "07:05:00",
        "7:05:00.25",
        " 131:20:00 ",
        "-00:00:01",
        "1 day 01:00:00",
        "2 days 01:15:00",
    ),
    *(
        "-1 days 01:00:00",
        "07:60:00",
        "12345:00:00",
        "07:05:00\n",
        "\t07:05:00",
        "07:05",
    ),
    *("", "n/a"),
]
_DAYS = [
    date(2025, 3, 12) + timedelta(days)
    for days in (-440, -91, -90, -71, -70, -29, -28, -8)
]
_DAYS += [
    date(2025, 3, 12) + timedelta(days) for days in (-3, -2, -2, -1, -1, -1, 0, 8, 9)
]
_NOTES = [
    *(
        "pilot=Bo Li",
        "copilot=Bo Li;pilot=None",
        "dep_code=HUB;dep_name=x;arr_code=QAAA",
        "pilot=",
    ),
    *("pilot=nobody;pilot=Bo Li", " pilot=Bo Li", "arr_code=AAA\n", "free text", ""),
]
_EXPORT_LINES = [
    "{id};{day};{key};",
    '{id};{day};"{key}";"a;""b"""',
    '"{id}";"{day}";{key};scan',
    "{id};2025-02-30;{key};",
    "{id};{day};{key}",
    "{id};{day};{key};;",
    "-{id};{day};{key};",
    "{id};{day};;",
    '{id};{day};"";',
    "{id}; {day};{key} ;",
    '{id};;"a;""{key}";',
    "",
]
_SMALL_IDS = [1, 1, 2, 3, 4, 5, 6, 5_000_000_000]

_VALUES_BY_TYPE = {
    INT: [0, 1, 1, 2, 2, 3, 2**31 - 1],
    BIGINT: _SMALL_IDS,
    # Multiples of 1/16 sum exactly in any order and produce rounding ties.
    DOUBLE: [
        math.nan,
        0.0,
        -0.0,
        -0.5,
        12.5,
        *(numerator / 16 for numerator in range(1, 24, 2)),
    ],
    DATE: _DAYS,
    TIMESTAMP_NTZ: [
        datetime(2025, 3, 13) + timedelta(minutes=offset) for offset in (-1, 0, 1320)
    ],
    STRING: _NOTES,
}
_VALUES_BY_COLUMN = {
    "log_year": [2024, 2025, 2025],
    **dict.fromkeys(["ac", "aircraft_registration"], _REGISTRATIONS),
    **dict.fromkeys(["fl_serial", "raw_serial_number"], _SERIALS),
    "customer": _CUSTOMERS,
    **dict.fromkeys(["pic", "sic", "name"], _NAMES),
    **dict.fromkeys(["from_code", "to_code", "icao_code", "iata_code"], _CODES),
    **dict.fromkeys(["dep", "arr"], _PLACES),
    **dict.fromkeys(
        ["take_off_utc", "land_utc", "etd_utc", "eta_utc", "etd_lt", "eta_lt"], _TIMES
    ),
    **dict.fromkeys(["block_on_utc", "block_off_utc"], _BLOCK_TIMES),
    "tz_offset": [7.0, -5.0, 5.75, -9.5, 1 / 7, math.nan],
    "logsheet_id": range(1, 90),
    SHEET_KEY: [
        f"2025_{ac}_{serial}" for ac in _REGISTRATIONS[2:] for serial in _SERIALS[2:8]
    ],
}


def edge_case_logbook(seed: int) -> Logbook:
    """Generate tables with nulls, NaN, duplicates, ties, orphaned ids and hot placeholder keys."""
    rng = random.Random(seed)

    def generate_row(table: Table, **overrides) -> dict:
        values = {
            name: rng.choice(_VALUES_BY_COLUMN.get(name, _VALUES_BY_TYPE[data_type]))
            for name, data_type in table.types.items()
        }
        return {
            name: None if rng.random() < 0.08 else v for name, v in values.items()
        } | overrides

    def generate_rows_with_ids(table: Table, count: int) -> list[dict]:
        return [
            generate_row(table, id=id_)
            for id_ in rng.sample(range(1, count * 5 // 4 + 1), count)
        ]

    legs = [generate_row(RAW_LOG) for _ in range(500)]
    legs += rng.choices(legs, k=30) + [legs[0]] * 30
    legs += [
        leg | {"leg_hours": 2.5, "pic": "Bo Li"} for leg in rng.choices(legs, k=60)
    ]

    entries = generate_rows_with_ids(ENTRY, 300)
    for entry, leg in zip(entries, legs[-40:]):
        key_parts = [leg["log_year"], leg["ac"], leg["fl_serial"]]
        entry[SHEET_KEY] = None if None in key_parts else "_".join(map(str, key_parts))
        entry |= {"flight_date": leg["leg_date"], "take_off_utc": leg["take_off_utc"]}

    schedules = {
        schedule["id"]: schedule for schedule in generate_rows_with_ids(SCHEDULE, 240)
    }
    for entry in entries[::3]:
        shared_values = {
            name: entry[name] for name in SCHEDULE.columns if name in entry
        }
        schedules[entry["id"]] = generate_row(
            SCHEDULE,
            **shared_values,
            flight_date_lt=entry["flight_date"],
            etd_utc=entry["take_off_utc"] or 0,
            eta_utc=entry["land_utc"] or 0,
            flight_time_decimal=entry["flight_hours_decimal"],
        )
    links = [(id_, id_) for id_ in rng.choices(list(schedules), k=300)]
    links += [(rng.randrange(400), rng.randrange(400)) for _ in range(30)]

    sheets = generate_rows_with_ids(SHEET, 60)
    lines = ["id;flight_date;formatted_serial_number;doc_img"]
    for sheet in sheets:
        fields = {
            "id": sheet["id"],
            "day": sheet["flight_date"],
            "key": sheet[SHEET_KEY],
        }
        lines.append(rng.choice(_EXPORT_LINES).format(**fields))

    return {
        RAW_LOG: legs,
        AIRCRAFT: [generate_row(AIRCRAFT) for _ in range(10)],
        CUSTOMER: [generate_row(CUSTOMER) for _ in range(7)],
        PILOT: generate_rows_with_ids(PILOT, 12),
        AIRPORT: [generate_row(AIRPORT) for _ in range(8)],
        FLIGHT_AIRPORT: generate_rows_with_ids(FLIGHT_AIRPORT, 5),
        SHEET: sheets,
        ENTRY: entries,
        SCHEDULE: list(schedules.values()),
        LINK: make_rows("log_entry_id schedule_id", *links),
        ROSTER: [generate_row(ROSTER) for _ in range(80)],
        EXPORT_LINE: [
            {"export_file": "sheets.csv", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ],
    }


def clock(text: str | None) -> int | None:
    """Convert a signed ``HH:MM`` string such as ``-02:00`` to seconds."""
    if text is None:
        return None
    hours, minutes = map(int, text.lstrip("-").split(":"))
    return (hours * 3600 + minutes * 60) * (-1 if text.startswith("-") else 1)


def march(day: int) -> date:
    return date(2025, 3, day)


def example_logbook() -> Logbook:
    """Build a logbook of six legs and their lookup tables, small enough to verify by hand."""
    sheets = make_rows(
        "ac fl_serial leg_date start_hobbs end_hobbs leg_hours landings",
        ("AC-1", "001", march(1), 100.0, 101.0625, 1.0625, 1),
        ("AC-1", "001", march(1), 101.0625, 102.0625, 1.0, 2),
        ("AC-1", "001", march(2), 102.0625, 102.5625, 0.5, 1),
        ("AC-9", "002", march(5), 10.0, 10.5, 0.5, 1),
        ("AC-2", "7_B", march(11), 50.0, 51.0, None, 1),
        ("AC-2", "7_B", march(12), 51.0, 52.0, 1.0, 1),
    )
    flights = make_rows(
        "customer pic sic from_code to_code arr refuelling take_off_utc land_utc",
        (
            "CHARTER",
            "P1",
            "P2",
            "WAAA",
            "BBB",
            "Bravo",
            None,
            clock("01:00"),
            clock("02:00"),
        ),
        (
            "CHARTER",
            "P1",
            None,
            "WBBB",
            "ZZZ",
            "Zulu",
            0.0,
            clock("22:00"),
            clock("23:00"),
        ),
        (
            "UNLISTED",
            "P1",
            None,
            "WAAA",
            "WBBB",
            "Bravo",
            None,
            clock("03:00"),
            clock("03:30"),
        ),
        ("CARGO", "GUEST", "P2", "AAA", None, None, math.nan, None, clock("00:30")),
        (
            "CARGO",
            "P3",
            "TRAINEE",
            "DDD",
            "WCCC",
            "Charlie",
            120.0,
            clock("03:00"),
            clock("04:00"),
        ),
        (
            "CARGO",
            "P3",
            None,
            "WCCC",
            "WAAA",
            "Alpha",
            None,
            clock("05:00"),
            clock("06:00"),
        ),
    )
    return {
        RAW_LOG: [
            {"log_year": 2025} | sheet | flight
            for sheet, flight in zip(sheets, flights)
        ],
        AIRCRAFT: make_rows(
            "aircraft_registration dev_id", ("AC-1", 101), ("AC-2", 102)
        ),
        CUSTOMER: make_rows("customer dev_id", ("CHARTER", 1), ("CARGO", 2)),
        PILOT: make_rows(
            "id name dev_id", (1, "P1", 11), (3, "P2", 99), (2, "P2", 12), (4, "P3", 13)
        ),
        AIRPORT: make_rows(
            "dev_id iata_code icao_code",
            (201, "AAA", "WAAA"),
            (201, "AAA", "WAAA"),
            (202, "BBB", "WBBB"),
            (203, None, "WCCC"),
            (204, "DDD", "WDDD"),
        ),
        FLIGHT_AIRPORT: make_rows(
            "id tz_offset base area",
            (201, 7.0, 1, 10),
            (202, 9.0, 2, 20),
            (203, None, 3, 30),
            (204, -5.0, 4, 40),
        ),
    }


def large_logbook() -> Logbook:
    """Build 9,000 single-leg sheets. The first 4,000 are stored, 3,000 of them with an entry."""
    logbook = example_logbook()
    stored_sheets = [
        {"id": serial + 1, SHEET_KEY: f"2025_AC-1_{serial}"} for serial in range(4_000)
    ]
    legs = [logbook[RAW_LOG][1] | {"fl_serial": str(serial)} for serial in range(9_000)]
    return logbook | {RAW_LOG: legs, SHEET: stored_sheets, ENTRY: stored_sheets[:3_000]}
