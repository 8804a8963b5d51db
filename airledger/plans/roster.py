"""Build the duty roster, which records each crew member's flying days and starting base."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Roster status for a day on which a crew member flew.
ON_DUTY_STATUS = 2

DUTY_DAY_KEY = ["pilot", "duty_date"]
ROSTER_COLUMNS = [*DUTY_DAY_KEY, "base", "status", "notes"]
ROSTER_INPUTS = ["id", "flight_date_lt", "etd_lt", "base_id", "pilot_id", "copilot_id"]


def explode_crew_members(
    flights: DataFrame, output_column: str = "crew_id"
) -> DataFrame:
    """Explode each flight into one row per distinct non-null crew id, in a single scan."""
    crew_ids = F.array("pilot_id", F.nullif("copilot_id", "pilot_id"))
    return flights.withColumn(output_column, F.explode(crew_ids)).filter(
        F.isnotnull(output_column)
    )


def get_crew_departures(schedules: DataFrame) -> DataFrame:
    """Return each crew member's departures that have a date and a local departure time."""
    valid_schedules = schedules.filter(
        F.isnotnull("flight_date_lt") & F.isnotnull("etd_lt")
    )
    return explode_crew_members(valid_schedules, "pilot").select(
        "pilot",
        F.col("flight_date_lt").alias("duty_date"),
        "etd_lt",
        F.col("id").alias("schedule_id"),
        F.col("base_id").alias("base"),
    )


def get_first_departure_per_day(schedules: DataFrame) -> DataFrame:
    """Return the earliest departure per crew member and day, breaking ties by lowest schedule id.

    Supports batch and streaming input. Unlike a ranking window, an aggregation is partially
    computed before the shuffle and can be updated incrementally in a stream.
    """
    return (
        get_crew_departures(schedules)
        .groupBy(DUTY_DAY_KEY)
        .agg(F.min(F.struct("etd_lt", "schedule_id", "base")).alias("first"))
        .select(
            *DUTY_DAY_KEY,
            "first.schedule_id",
            F.col("first.etd_lt").alias("first_etd_lt"),
            "first.base",
            F.lit(ON_DUTY_STATUS).alias("status"),
        )
    )


def build_duty_roster(schedules: DataFrame) -> DataFrame:
    """Return one row of ``ROSTER_COLUMNS`` per crew member and flying day."""
    duty_days = get_first_departure_per_day(schedules)
    return duty_days.withColumn("notes", F.lit(None).cast("string")).select(
        ROSTER_COLUMNS
    )


def find_new_duty_days(schedules: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the ``build_duty_roster`` rows whose key is not in ``roster`` under any status."""
    return build_duty_roster(schedules).join(
        roster.select(DUTY_DAY_KEY).distinct(), DUTY_DAY_KEY, "left_anti"
    )
