"""Local calendar dates and times of flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import (
    calendar_date,
    epoch_seconds,
    offset_seconds,
    seconds_between,
    time_of_day,
)
from airledger.operators.joins import join_lookups
from airledger.schemas import ENTRY, FLIGHT_AIRPORT
from airledger.sources import Source, open_tables


def local_calendar_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's local date and time at its departure and arrival airports.

    Schedules keep the UTC date and may hold negative times. This report also applies the UTC offset
    to the date, and missing times stay null instead of defaulting to midnight.
    """
    tables = open_tables(spark, source)
    offsets = tables.read(FLIGHT_AIRPORT).select("id", offset_seconds("tz_offset"))
    entries_with_offsets = join_lookups(
        tables.read(ENTRY),
        offsets.toDF("departure_id", "departure_offset"),
        offsets.toDF("arrival_id", "arrival_offset"),
    )
    take_off = epoch_seconds("flight_date", "take_off_utc")
    airborne_seconds = seconds_between("take_off_utc", "land_utc")
    local_departure = take_off + F.col("departure_offset")
    local_arrival = take_off + airborne_seconds + F.col("arrival_offset")
    return entries_with_offsets.select(
        "id",
        airborne_seconds.alias("airborne_seconds"),
        calendar_date(local_departure).alias("dep_date"),
        time_of_day(local_departure).alias("dep_seconds"),
        calendar_date(local_arrival).alias("arr_date"),
        time_of_day(local_arrival).alias("arr_seconds"),
    )
