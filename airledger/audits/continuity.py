"""Per-aircraft continuity checks for page numbers, Hobbs meter readings, position and fuel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.legs import SHEET_KEY_COLUMNS
from airledger.functions.numbers import nan_to_null, coalesce_zero
from airledger.operators.ordered import (
    max_before,
    add_group_aggregates,
    with_previous_row,
)
from airledger.operators.skew import hot_keys
from airledger.schemas import ENTRY, RAW_LOG
from airledger.sources import Source, open_tables

# Matches a serial's entire numeric prefix, provided it fits in a 64-bit integer.
_PAGE_NUMBER_PATTERN = r"\A[0-9]{1,18}(?![0-9])"


def missing_sheet_serials(spark: SparkSession, source: Source) -> DataFrame:
    """Return the missing page number ranges in each aircraft's logbook, across all years."""
    legs = open_tables(spark, source).read(RAW_LOG).dropna(subset=["ac", "fl_serial"])
    page = F.regexp_substr("fl_serial", F.lit(_PAGE_NUMBER_PATTERN)).cast("long")
    pages = legs.select("ac", page.alias("page")).distinct().dropna()
    aggregates = {"previous": max_before("page")}
    return (
        add_group_aggregates(
            pages, ["ac"], ["page"], aggregates, hot=hot_keys(legs, ["ac"])
        )
        .select(
            "ac",
            (F.col("previous") + 1).alias("first_missing"),
            (F.col("page") - 1).alias("last_missing"),
            (F.col("page") - F.col("previous") - 1).alias("missing_pages"),
        )
        .filter(F.col("missing_pages") > 0)
    )


def hobbs_continuity_breaks(
    spark: SparkSession, source: Source, *, tolerance: float = 0.005
) -> DataFrame:
    """Return sheets whose Hobbs start differs from the aircraft's highest prior end reading.

    A ``gap`` is unlogged running time; an ``overlap`` is time that was logged twice.
    """
    legs = open_tables(spark, source).read(RAW_LOG).dropna(subset=SHEET_KEY_COLUMNS)
    sheets = (
        legs.groupBy("ac", "log_year", "fl_serial")
        .agg(
            F.min("start_hobbs").alias("hobbs_start"),
            F.max("end_hobbs").alias("hobbs_end"),
        )
        .dropna()
    )
    with_prior_end = add_group_aggregates(
        sheets,
        ["ac"],
        ["hobbs_start", "log_year", "fl_serial"],
        {"earlier_end": max_before("hobbs_end")},
        hot=hot_keys(legs, ["ac"]),
    )
    hobbs_diff = nan_to_null(F.col("hobbs_start") - F.col("earlier_end"))
    return (
        with_prior_end.drop("hobbs_end")
        .withColumn("break_kind", F.when(hobbs_diff > 0, "gap").otherwise("overlap"))
        .withColumn("break_hours", F.abs(hobbs_diff))
        .filter(F.col("break_hours") > tolerance)
    )


def leg_handover_breaks(
    spark: SparkSession, source: Source, *, fuel_tolerance: float = 0.5
) -> DataFrame:
    """Return entries whose departure airport or fuel is inconsistent with the previous entry."""
    entries = (
        open_tables(spark, source)
        .read(ENTRY)
        .dropna(subset=["aircraft_id", "flight_date", "take_off_utc"])
        .select(
            "id",
            "aircraft_id",
            "flight_date",
            "take_off_utc",
            "departure_id",
            "arrival_id",
            nan_to_null("fuel_depart").alias("fuel_depart"),
            (
                nan_to_null("fuel_arrive") + coalesce_zero(nan_to_null("fuel_uplift"))
            ).alias("fuel_left"),
        )
    )
    with_previous = with_previous_row(
        entries,
        ["aircraft_id"],
        ["flight_date", "take_off_utc", "id"],
        ["arrival_id", "fuel_left"],
        hot=hot_keys(entries, ["aircraft_id"]),
    )
    fuel_diff = F.abs(F.col("fuel_depart") - F.col("previous.fuel_left"))
    return (
        with_previous.select(
            "id",
            "aircraft_id",
            F.col("previous.id").alias("previous_id"),
            (F.col("departure_id") != F.col("previous.arrival_id")).alias(
                "position_break"
            ),
            (fuel_diff > fuel_tolerance).alias("fuel_break"),
            "fuel_depart",
            F.col("previous.fuel_left").alias("expected_fuel"),
        )
        .fillna(False)
        .filter(F.col("position_break") | F.col("fuel_break"))
    )
