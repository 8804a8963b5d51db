"""Resolve registrations, customers, crew names and airport codes to ids.

Strings must match exactly and nulls never match. Unmatched legs are kept with a null id.
The ``build_*`` functions return two-column lookup tables for ``joins.join_lookups``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import join_lookups
from airledger.schemas import AIRCRAFT, AIRPORT, CUSTOMER, PILOT, SHEET_KEY
from airledger.sources.tables import Tables

LEG_ID_COLUMNS = [
    "aircraft_id",
    "flight_type_id",
    "pilot_id",
    "copilot_id",
    "departure_id",
    "arrival_id",
]


def build_aircraft_lookup(
    aircraft: DataFrame, registration_column: str = "ac"
) -> DataFrame:
    """Map registration to ``aircraft_id``. Duplicate registrations produce multiple matches."""
    return aircraft.select("aircraft_registration", "dev_id").toDF(
        registration_column, "aircraft_id"
    )


def build_flight_type_lookup(customers: DataFrame) -> DataFrame:
    """Map customer to ``flight_type_id``. Duplicate customers produce multiple matches."""
    return customers.select("customer", F.col("dev_id").alias("flight_type_id"))


def build_sheet_lookup(sheets: DataFrame) -> DataFrame:
    """Map sheet key to ``logsheet_id``. Duplicate keys produce multiple matches."""
    keyed_sheets = sheets.filter(F.isnotnull(SHEET_KEY))
    return keyed_sheets.select(SHEET_KEY, F.col("id").alias("logsheet_id"))


def deduplicate_sheet_keys(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet key, keeping the lowest ``id``."""
    return sheets.groupBy(SHEET_KEY).agg(F.min("id").alias("id"))


def build_crew_id_lookup(pilots: DataFrame) -> DataFrame:
    """Map each distinct name to the ``crew_id`` of its lowest-id row, even if that is null."""
    return pilots.groupBy("name").agg(F.min_by("dev_id", "id").alias("crew_id"))


def build_airport_id_lookup(airports: DataFrame) -> DataFrame:
    """Map each distinct code to its lowest non-null ``airport_id``, preferring ICAO over IATA."""
    codes = airports.filter(F.isnotnull("dev_id")).unpivot(
        "dev_id", ["icao_code", "iata_code"], "system", "code"
    )
    min_icao_id = F.min(F.when(F.col("system") == "icao_code", F.col("dev_id")))
    return (
        codes.filter(F.isnotnull("code"))
        .groupBy("code")
        .agg(F.coalesce(min_icao_id, F.min("dev_id")).alias("airport_id"))
    )


def get_customers_with_flight_type(customers: DataFrame) -> DataFrame:
    """Return the distinct customers that have a flight type."""
    return customers.filter(F.isnotnull("dev_id")).select("customer").distinct()


def build_crew_lookups(tables: Tables) -> list[DataFrame]:
    """Build lookups from ``pic`` to ``pilot_id`` and ``sic`` to ``copilot_id``."""
    crew = build_crew_id_lookup(tables.read(PILOT))
    return [crew.toDF("pic", "pilot_id"), crew.toDF("sic", "copilot_id")]


def build_airport_lookups(tables: Tables) -> list[DataFrame]:
    """Build lookups from ``from_code`` to ``departure_id`` and ``to_code`` to ``arrival_id``."""
    airports = build_airport_id_lookup(tables.read(AIRPORT))
    return [
        airports.toDF("from_code", "departure_id"),
        airports.toDF("to_code", "arrival_id"),
    ]


def build_leg_lookups(tables: Tables) -> list[DataFrame]:
    """Build the lookups for all ``LEG_ID_COLUMNS``."""
    return [
        build_aircraft_lookup(tables.read(AIRCRAFT)),
        build_flight_type_lookup(tables.read(CUSTOMER)),
        *build_crew_lookups(tables),
        *build_airport_lookups(tables),
    ]


def resolve_crew(legs: DataFrame, tables: Tables) -> DataFrame:
    """Add ``pilot_id`` and ``copilot_id`` to the legs."""
    return join_lookups(legs, *build_crew_lookups(tables))


def resolve_airports(legs: DataFrame, tables: Tables) -> DataFrame:
    """Add ``departure_id`` and ``arrival_id`` to the legs."""
    return join_lookups(legs, *build_airport_lookups(tables))
