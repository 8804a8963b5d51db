"""Derive schedules and links from entries, and populate the post-processed schedule columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import nan_to_null, coalesce_zero
from airledger.functions.times import offset_seconds, shift_time_of_day
from airledger.operators.joins import join_lookups

# Status of a completed flight.
FLOWN_STATUS = 1

_COPIED_COLUMNS = [
    "flight_type_id",
    "departure_id",
    "arrival_id",
    "aircraft_id",
    "pilot_id",
    "copilot_id",
    "notes",
]
IMPLIED_COLUMNS = [
    "flight_date_lt",
    "etd_utc",
    "eta_utc",
    "flight_time_decimal",
    *_COPIED_COLUMNS,
]
LOCAL_TIMES = ["etd_lt", "eta_lt"]
POST_PROCESSED_COLUMNS = [*LOCAL_TIMES, "base_id", "area_id", "flight_status_id"]
POST_PROCESSING_INPUTS = ["etd_utc", "eta_utc", "departure_id", "arrival_id"]


def project_schedule(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Project each entry to its ``id``, schedule ``IMPLIED_COLUMNS`` and any ``extra_columns``.

    The date is not converted to local time, and null times default to midnight.
    """
    return entries.select(
        "id",
        F.col("flight_date").alias("flight_date_lt"),
        coalesce_zero("take_off_utc").alias("etd_utc"),
        coalesce_zero("land_utc").alias("eta_utc"),
        nan_to_null("flight_hours_decimal").alias("flight_time_decimal"),
        *_COPIED_COLUMNS,
        *extra_columns,
    )


def clear_local_times(schedules: DataFrame) -> DataFrame:
    """Set local times to null so that post-processing recomputes them."""
    return schedules.withColumns(dict.fromkeys(LOCAL_TIMES, F.lit(None).cast("long")))


def build_self_links(df: DataFrame) -> DataFrame:
    """Link each row's ``id`` to itself, since an entry and its schedule share the same id."""
    return df.select(
        F.col("id").alias("log_entry_id"), F.col("id").alias("schedule_id")
    )


def get_linked_ids(links: DataFrame) -> DataFrame:
    """Return the distinct ids of entries linked to the schedule with the same id."""
    self_links = links.filter(F.col("log_entry_id") == F.col("schedule_id"))
    return self_links.select(F.col("log_entry_id").alias("id")).distinct()


def needs_local_times() -> Column:
    """Return a predicate for schedules that lack a local time but have a UTC time and airport."""
    return (
        F.coalesce("etd_utc", "eta_utc").isNotNull()
        & (F.isnull("etd_lt") | F.isnull("eta_lt"))
        & F.coalesce("departure_id", "arrival_id").isNotNull()
    )


def complete_schedules(schedules: DataFrame, airports: DataFrame) -> DataFrame:
    """Populate the schedules' ``POST_PROCESSED_COLUMNS`` using ``flight_airport``.

    If either local time is missing, both are recomputed, even if the result is null. Base and area
    are overwritten with the departure airport's values, including nulls, and are left unchanged if
    that airport is not found.
    """
    offset = offset_seconds("tz_offset")
    departures = airports.select("id", offset, F.struct("base", "area"))
    enriched = join_lookups(
        schedules,
        departures.toDF("departure_id", "_departure_offset", "_home"),
        airports.select("id", offset).toDF("arrival_id", "_arrival_offset"),
    )
    needs_times = needs_local_times()
    departure_matched = F.isnotnull("_home")
    updates = {
        "etd_lt": (needs_times, shift_time_of_day("etd_utc", "_departure_offset")),
        "eta_lt": (needs_times, shift_time_of_day("eta_utc", "_arrival_offset")),
        "base_id": (departure_matched, F.col("_home.base")),
        "area_id": (departure_matched, F.col("_home.area")),
    }
    values = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, (condition, value) in updates.items()
    }
    return enriched.withColumns(
        {**values, "flight_status_id": F.lit(FLOWN_STATUS)}
    ).select(schedules.columns)
