"""Aircraft utilization and position. Windows run over daily or monthly aggregates, not legs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.legs import fuel_burn
from airledger.functions.numbers import nan_to_null, coalesce_zero, total
from airledger.plans.legs import scan_settled_legs
from airledger.schemas import ENTRY
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables


def aircraft_monthly_utilization(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each aircraft's hours, landings, cycles and fuel per month, and hours to date."""
    aircraft_window = Window.partitionBy("ac").orderBy("month_start")
    return (
        scan_settled_legs(open_tables(spark, source), settings.cutoff)
        .filter(F.isnotnull("ac"))
        .groupBy("ac", F.trunc("leg_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("legs"),
            _count_distinct_days_of_month("leg_date").alias("flying_days"),
            total("leg_hours").alias("flight_hours"),
            total("landings").alias("landings"),
            (total("eng1_cycle") + total("eng2_cycle")).alias("engine_cycles"),
            total(fuel_burn()).alias("fuel_used"),
        )
        .withColumn("hours_to_date", F.sum("flight_hours").over(aircraft_window))
    )


def _count_distinct_days_of_month(date_col: str) -> Column:
    """Count distinct days exactly with a bitmask, avoiding the extra shuffle of count_distinct."""
    day_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.dayofmonth(date_col)
    )
    return F.bit_count(F.bit_or(day_mask)).cast("long")


def fleet_daily_position(spark: SparkSession, source: Source) -> DataFrame:
    """Report each aircraft's end-of-day airport and Hobbs reading, forward-filling idle days."""
    aircraft_window = Window.partitionBy("aircraft_id").orderBy("flight_date")
    idle_days_after = (
        F.date_diff(F.lead("flight_date").over(aircraft_window), "flight_date") - 1
    )
    flying_days = (
        open_tables(spark, source)
        .read(ENTRY)
        .dropna(subset=["aircraft_id", "flight_date"])
        .groupBy("aircraft_id", "flight_date")
        .agg(
            F.count("*").alias("entries"),
            _last_non_null(F.col("arrival_id")).alias("airport_id"),
            _last_non_null(nan_to_null("hobbs_after")).alias("hobbs"),
        )
        .withColumns(
            {
                "airport_id": F.last("airport_id", ignorenulls=True).over(
                    aircraft_window
                ),
                "hobbs": F.last("hobbs", ignorenulls=True).over(aircraft_window),
                "idle_after": coalesce_zero(idle_days_after),
            }
        )
    )
    return flying_days.withColumn(
        "idle", F.explode(F.sequence(F.lit(0), "idle_after"))
    ).select(
        "aircraft_id",
        F.date_add("flight_date", "idle").alias("status_date"),
        F.when(F.col("idle") == 0, F.col("entries")).otherwise(0).alias("entries"),
        "airport_id",
        "hobbs",
        F.col("idle").cast("long").alias("idle_days"),
    )


def _last_non_null(value: Column) -> Column:
    """Return the group's last non-null value, ordered by take-off time (nulls first) and id."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct("take_off_utc", "id")))
