"""Daily departure forecasts per airport code.

Most airports have too few flights per week to estimate their own weekly seasonality. The forecast
is therefore the recent network-wide level for that weekday times the airport's share of departures.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import coalesce_zero
from airledger.schemas import RAW_LOG
from airledger.scratch import materialize
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables

# Exponential decay half-lives in days. The level tracks seasonal changes; shares change slowly.
_LEVEL_HALF_LIFE = 14
_SHARE_HALF_LIFE = 56


def forecast_airport_departures(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    start_date: date | None = None,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily departures per airport code from ``start_date`` onward, using earlier legs.

    ``actual_legs`` holds the departures logged so far on each forecast date, for comparison.

    Args:
        start_date: by default the forecast covers the last days before the cutoff, for backtesting.
    """
    start_date = start_date or settings.cutoff - timedelta(horizon_days)
    daily = materialize(
        open_tables(spark, source)
        .read_where(RAW_LOG, F.col("leg_date") < start_date + timedelta(horizon_days))
        .filter(F.isnotnull("from_code"))
        .groupBy("from_code", "leg_date")
        .agg(F.count("*").alias("legs")),
        "daily-departures",
    )
    history = daily.filter(F.col("leg_date") < start_date)

    def decay_weight(half_life: int) -> Column:
        return F.pow(0.5, F.date_diff(F.lit(start_date), "leg_date") / half_life)

    weighted_legs = F.sum(decay_weight(_SHARE_HALF_LIFE) * F.col("legs"))
    shares = (
        history.groupBy("from_code")
        .agg(weighted_legs.alias("recent"))
        .withColumn(
            "share", F.try_divide("recent", history.agg(weighted_legs).scalar())
        )
    )
    level_weight = decay_weight(_LEVEL_HALF_LIFE)
    levels = (
        history.groupBy("leg_date")
        .agg(F.sum("legs").alias("legs"))
        .groupBy(F.weekday("leg_date").alias("weekday"))
        .agg(
            F.try_divide(
                F.sum(level_weight * F.col("legs")), F.sum(level_weight)
            ).alias("level")
        )
    )
    forecast_dates = F.array(
        *(F.lit(start_date + timedelta(day)) for day in range(horizon_days))
    )
    return (
        shares.withColumn("leg_date", F.explode(forecast_dates))
        .join(F.broadcast(levels), F.weekday("leg_date") == F.col("weekday"), "left")
        .join(
            daily.filter(F.col("leg_date") >= start_date),
            ["from_code", "leg_date"],
            "left",
        )
        .select(
            "from_code",
            F.col("leg_date").alias("forecast_date"),
            coalesce_zero("legs").alias("actual_legs"),
            coalesce_zero(F.col("share") * F.col("level")).alias("forecast_legs"),
        )
    )
