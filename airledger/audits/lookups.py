"""Values that the lookup lists lack, and values that they list more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.frames import union_all
from airledger.operators.joins import lookup_join
from airledger.plans.entries import with_notes
from airledger.plans.legs import filter_year, new_legs, scan_settled_legs
from airledger.plans.lookups import (
    build_aircraft_lookup,
    build_airport_id_lookup,
    build_crew_id_lookup,
    build_flight_type_lookup,
    build_sheet_lookup,
)
from airledger.schemas import (
    AIRCRAFT,
    AIRPORT,
    CUSTOMER,
    ENTRY,
    FLIGHT_AIRPORT,
    PILOT,
    RAW_LOG,
    SHEET,
    SHEET_KEY,
)
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables

# The lookup that each raw column goes through.
_LOOKUP_BY_COLUMN = {
    "ac": "aircraft",
    "customer": "customer",
    "pic": "crew",
    "sic": "crew",
    "from_code": "airport",
    "to_code": "airport",
}


class UnknownAircraftError(LookupError):
    """The raw log has a registration that the aircraft list lacks."""


def audit_unknown_aircraft(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """List the registrations in the raw log that the aircraft list lacks.

    Args:
        strict: raise ``UnknownAircraftError`` if there is one, to stop a run before it loads.
    """
    tables = open_tables(spark, source)
    listed = build_aircraft_lookup(tables.read(AIRCRAFT)).select("ac").distinct()
    unknown = (
        tables.read_where(RAW_LOG, F.isnotnull("ac"))
        .groupBy("ac")
        .agg(
            F.count("*").alias("legs"),
            F.min("leg_date").alias("first_date"),
            F.max("leg_date").alias("last_date"),
        )
        .join(listed, "ac", "left_anti")
    )
    if strict:
        count, most_flown = unknown.agg(F.count("*"), F.max_by("ac", "legs")).first()
        if count:
            raise UnknownAircraftError(
                f"Unknown aircraft {most_flown!r}, one of {count}"
            )
    return unknown


def audit_orphan_airports(spark: SparkSession, source: Source) -> DataFrame:
    """List the entries whose arrival airport id is not in the operations airport list."""
    tables = open_tables(spark, source)
    arrivals = tables.read(ENTRY).filter(F.isnotnull("arrival_id"))
    listed = tables.read(FLIGHT_AIRPORT).select(F.col("id").alias("arrival_id"))
    orphans = lookup_join(arrivals, listed, "arrival_id", "left_anti")
    return orphans.select("id", SHEET_KEY, "flight_date", "arrival_id")


def audit_unresolved_airports(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    year: int | None = None,
) -> DataFrame:
    """List the distinct notes of one year's new legs that have an unresolved airport.

    Args:
        year: the logbook year; by default that of the run date.
    """
    tables = open_tables(spark, source)
    settled = scan_settled_legs(tables, settings.cutoff)
    of_year = filter_year(settled, year or settings.run_date.year)
    new = new_legs(of_year.filter(F.isnotnull(SHEET_KEY)), tables.read(ENTRY))
    unresolved = with_notes(new, tables).filter(
        F.isnull("departure_id") | F.isnull("arrival_id")
    )
    return unresolved.select("notes").distinct()


def lookup_miss_counts(spark: SparkSession, source: Source) -> DataFrame:
    """List the raw values that fail each lookup, with how often and when they occur.

    Mentions are counted first, so only distinct values are compared with the lists.
    """
    tables = open_tables(spark, source)
    mentions = F.array(
        *(
            F.struct(F.lit(lookup).alias("lookup"), F.col(column).alias("value"))
            for column, lookup in _LOOKUP_BY_COLUMN.items()
        )
    )
    listed = _union_lookups(
        aircraft=build_aircraft_lookup(tables.read(AIRCRAFT)),
        customer=build_flight_type_lookup(tables.read(CUSTOMER)),
        crew=build_crew_id_lookup(tables.read(PILOT)),
        airport=build_airport_id_lookup(tables.read(AIRPORT)),
    )
    resolving = listed.filter(F.isnotnull("id")).select("lookup", "value").distinct()
    return (
        tables.read(RAW_LOG)
        .select(F.inline(mentions), "leg_date")
        .filter(F.isnotnull("value"))
        .groupBy("lookup", "value")
        .agg(
            F.count("*").alias("mentions"),
            F.min("leg_date").alias("first_date"),
            F.max("leg_date").alias("last_date"),
        )
        .join(resolving, ["lookup", "value"], "left_anti")
        .withColumnRenamed("value", "raw_value")
    )


def audit_lookup_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List the lookup values that have several rows, which multiply legs or make an id doubtful."""
    tables = open_tables(spark, source)
    codes = F.explode(F.array_distinct(F.array("icao_code", "iata_code")))
    listed = _union_lookups(
        aircraft=build_aircraft_lookup(tables.read(AIRCRAFT)),
        customer=build_flight_type_lookup(tables.read(CUSTOMER)),
        crew=tables.read(PILOT).select("name", "dev_id"),
        airport=tables.read(AIRPORT).select(codes, "dev_id"),
        sheet=build_sheet_lookup(tables.read(SHEET)),
    )
    return (
        listed.filter(F.isnotnull("value"))
        .groupBy("lookup", F.col("value").alias("lookup_value"))
        .agg(
            F.count("*").alias("listed_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
        )
        .filter(F.col("listed_rows") > 1)
    )


def _union_lookups(**lookups: DataFrame) -> DataFrame:
    """Two-column lookups as one frame of ``value``, ``id`` and the name of their ``lookup``."""
    return union_all(
        rows.toDF("value", "id").withColumn("lookup", F.lit(name))
        for name, rows in lookups.items()
    )
