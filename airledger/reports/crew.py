"""Flight time and duty per crew member.

Flights are pre-aggregated by crew member and day, so a window partition holds at most one row per
calendar day, even when the data is skewed toward a placeholder id.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import nan_to_null, total
from airledger.plans.legs import scan_settled_legs
from airledger.plans.lookups import resolve_crew
from airledger.plans.roster import explode_crew_members
from airledger.schemas import ENTRY, SCHEDULE
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables

# Lookback periods, in days, for flight-time limits and the landing recency rule.
LIMIT_PERIODS = (7, 28)
RECENCY_PERIOD = 90


def crew_rolling_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily hours and rolling 7- and 28-day totals per crew member and flying day."""
    entries = open_tables(spark, source).read(ENTRY).filter(F.isnotnull("flight_date"))
    daily_hours = (
        explode_crew_members(entries)
        .groupBy("crew_id", "flight_date")
        .agg(total(nan_to_null("flight_hours_decimal")).alias("day_hours"))
    )
    crew_window = Window.partitionBy("crew_id").orderBy("day")
    rolling_sums = {
        f"hours_{period}d": F.sum("day_hours").over(
            crew_window.rangeBetween(1 - period, 0)
        )
        for period in LIMIT_PERIODS
    }
    return (
        daily_hours.withColumn("day", F.unix_date("flight_date"))
        .withColumns(rolling_sums)
        .drop("day")
    )


def crew_duty_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Report each crew member's streaks of consecutive duty days and the rest days before each."""
    schedules = (
        open_tables(spark, source).read(SCHEDULE).filter(F.isnotnull("flight_date_lt"))
    )
    day = F.col("flight_date_lt")
    crew_window = Window.partitionBy("crew_id").orderBy(day)
    return (
        explode_crew_members(schedules)
        .groupBy("crew_id", day)
        .count()
        .withColumns(
            {
                # Gaps and islands: date minus row number is constant within a streak.
                "run": F.date_sub(day, F.row_number().over(crew_window)),
                "free_days": F.date_diff(day, F.lag(day).over(crew_window)).cast("long")
                - 1,
            }
        )
        .groupBy("crew_id", "run")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count("*").alias("duty_days"),
            F.sum("count").alias("flights"),
            F.min_by("free_days", day).alias("rest_days_before"),
        )
        .drop("run")
    )


def pilot_logbook_totals(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum each crew member's settled PIC and SIC hours, and PIC landings in the last 90 days."""
    tables = open_tables(spark, source)
    legs = resolve_crew(scan_settled_legs(tables, settings.cutoff), tables)
    is_pic = F.col("crew_id").eqNullSafe(F.col("pilot_id"))
    is_recent = F.col("leg_date") >= settings.cutoff - timedelta(days=RECENCY_PERIOD)
    return (
        explode_crew_members(legs)
        .groupBy("crew_id")
        .agg(
            total(F.when(is_pic, F.col("leg_hours"))).alias("pic_hours"),
            total(F.when(~is_pic, F.col("leg_hours"))).alias("sic_hours"),
            F.count("*").alias("legs"),
            F.count_distinct("ac").alias("aircraft"),
            F.max("leg_date").alias("last_date"),
            total(F.when(is_pic & is_recent, F.col("landings"))).alias("landings_90d"),
        )
    )
