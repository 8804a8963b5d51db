"""Table definitions and schemas for the logbook.

Times of day are stored as signed seconds because they can be negative or exceed 24 hours.
``dev_id`` is the id of a lookup row in the target tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()

SHEET_KEY = "formatted_serial_number"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and partitioning.

    Attributes:
        key: Integer primary key columns, used for database updates and deletes.
        optional: Columns a source may omit; they are read as null when missing.
        aliases: Mapping from column name to an alternative name accepted from sources.
        nan_is_null: Whether to treat NaN as a missing value and read it as null.
        partition_by: Column the warehouse partitions on, by day or by id range.
        ids_per_partition: Size of each id range.
    """

    name: str
    types: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    optional: frozenset[str] = frozenset()
    aliases: Mapping[str, str] = field(default_factory=dict)
    nan_is_null: bool = False
    partition_by: str | None = None
    ids_per_partition: int = 2**24

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def types_of(self, *columns: str) -> dict[str, DataType]:
        return {column: self.types[column] for column in columns}

    def __repr__(self) -> str:
        return f"Table({self.name})"


REQUIRED_LEG_TYPES = {
    "log_year": INT,
    "ac": STRING,
    "fl_serial": STRING,
    "leg_date": DATE,
    "start_hobbs": DOUBLE,
    "end_hobbs": DOUBLE,
    "leg_hours": DOUBLE,
    "landings": INT,
    "customer": STRING,
    "pic": STRING,
    "sic": STRING,
    "from_code": STRING,
    "to_code": STRING,
    "dep": STRING,
    "arr": STRING,
    "adult": INT,
    "child": INT,
    "infant": INT,
    "crew": INT,
    "kg": DOUBLE,
    "fuel_return": DOUBLE,
    "refuelling": DOUBLE,
}

# Columns passed through unchanged from a leg to its entry when present in the source.
OPTIONAL_LEG_TYPES = {
    "take_off_utc": BIGINT,
    "land_utc": BIGINT,
    "block_on_utc": STRING,
    "block_off_utc": STRING,
    "total_weight_kg": DOUBLE,
    "taxi_time": DOUBLE,
    "tach_time": DOUBLE,
    "eng1_cycle": INT,
    "eng2_cycle": INT,
    "fuel_depart": DOUBLE,
    "refuel_before_departure": INT,
    "refuel_after_arrival": INT,
    "verified_by_id": BIGINT,
}

RAW_LOG = Table(
    "raw_flight_log",
    REQUIRED_LEG_TYPES | OPTIONAL_LEG_TYPES,
    optional=frozenset(OPTIONAL_LEG_TYPES),
    # The upstream logging system uses SQL keywords as names for these columns.
    aliases={
        "log_year": "year",
        "leg_date": "date",
        "start_hobbs": "start",
        "end_hobbs": "end",
        "leg_hours": "hours",
        "from_code": "from",
        "to_code": "to",
    },
    nan_is_null=True,
)

# Ingestion change log: one row per version of a leg that was resubmitted or withdrawn.
LEG_VERSION = Table(
    "raw_leg_version",
    {"arrival_no": BIGINT, "is_withdrawn": BOOLEAN, **RAW_LOG.types},
    key=("arrival_no",),
    optional=RAW_LOG.optional,
    aliases=RAW_LOG.aliases,
    nan_is_null=True,
)

AIRCRAFT = Table("aircraft_detail", {"aircraft_registration": STRING, "dev_id": BIGINT})

CUSTOMER = Table("flight_customer", {"customer": STRING, "dev_id": BIGINT})

PILOT = Table("pilot", {"id": BIGINT, "name": STRING, "dev_id": BIGINT}, key=("id",))

AIRPORT = Table("airport", {"dev_id": BIGINT, "iata_code": STRING, "icao_code": STRING})

EXPORT_LINE = Table(
    "sheet_export_line", {"export_file": STRING, "line_no": BIGINT, "line_text": STRING}
)

FLIGHT_AIRPORT = Table(
    "flight_airport",
    {"id": BIGINT, "tz_offset": DOUBLE, "base": BIGINT, "area": BIGINT},
    key=("id",),
)

SHEET = Table(
    "logbook_sheet",
    {
        "id": BIGINT,
        SHEET_KEY: STRING,
        "raw_serial_number": STRING,
        "flight_date": DATE,
        "hobbs_start": DOUBLE,
        "hobbs_end": DOUBLE,
        "total_flight_hours_decimal": DOUBLE,
        "total_legs": BIGINT,
        "aircraft_id": BIGINT,
        "created": TIMESTAMP_NTZ,
        "is_verified": INT,
    },
    key=("id",),
    partition_by="id",
)

ENTRY = Table(
    "logbook_entry",
    {
        "id": BIGINT,
        SHEET_KEY: STRING,
        "raw_serial_number": STRING,
        "flight_date": DATE,
        "logsheet_id": BIGINT,
        "aircraft_id": BIGINT,
        "flight_type_id": BIGINT,
        "pilot_id": BIGINT,
        "copilot_id": BIGINT,
        "departure_id": BIGINT,
        "arrival_id": BIGINT,
        "hobbs_before": DOUBLE,
        "hobbs_after": DOUBLE,
        "flight_hours_decimal": DOUBLE,
        "legs": INT,
        "pax_adult": INT,
        "pax_child": INT,
        "pax_infant": INT,
        "pax_crew": INT,
        "cargo_kg": DOUBLE,
        "fuel_arrive": DOUBLE,
        "fuel_uplift": DOUBLE,
        "is_refueled": INT,
        "notes": STRING,
        **OPTIONAL_LEG_TYPES,
        "created_by_user_id": BIGINT,
        "created": TIMESTAMP_NTZ,
        "is_locked": INT,
        "is_verified": INT,
    },
    key=("id",),
    optional=frozenset(OPTIONAL_LEG_TYPES),
    partition_by="id",
)

SCHEDULE = Table(
    "flight_schedule",
    {
        "id": BIGINT,
        "flight_date_lt": DATE,
        "etd_utc": BIGINT,
        "eta_utc": BIGINT,
        "flight_time_decimal": DOUBLE,
        "flight_type_id": BIGINT,
        "departure_id": BIGINT,
        "arrival_id": BIGINT,
        "aircraft_id": BIGINT,
        "pilot_id": BIGINT,
        "copilot_id": BIGINT,
        "notes": STRING,
        "etd_lt": BIGINT,
        "eta_lt": BIGINT,
        "base_id": BIGINT,
        "area_id": BIGINT,
        "flight_status_id": INT,
    },
    key=("id",),
    partition_by="id",
)

LINK = Table(
    "entry_x_schedule",
    {"log_entry_id": BIGINT, "schedule_id": BIGINT},
    key=("log_entry_id", "schedule_id"),
    partition_by="log_entry_id",
)

ROSTER = Table(
    "flight_pilot_schedule",
    {
        "pilot": BIGINT,
        "duty_date": DATE,
        "base": BIGINT,
        "status": INT,
        "notes": STRING,
        "created": TIMESTAMP_NTZ,
    },
)

REJECTED_LEG = Table("rejected_leg", {**RAW_LOG.types, "verdict": STRING})

# Entries that are stored separately from the entry table but share its id sequence.
STREAMED_ENTRY = Table("streamed_entry", ENTRY.types, key=("id",))
WITHDRAWN_ENTRY = Table("withdrawn_entry", ENTRY.types, key=("id",))

# Read-only tables from the upstream logging system.
UPSTREAM_TABLES = (
    RAW_LOG,
    LEG_VERSION,
    AIRCRAFT,
    CUSTOMER,
    PILOT,
    AIRPORT,
    EXPORT_LINE,
)

# Tables written by the load, in foreign key order (referenced tables first).
LOADED_TABLES = (SHEET, ENTRY, SCHEDULE, LINK, ROSTER)
