"""Streaming aggregations over legs. Each task pre-aggregates its rows ahead of the state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.legs import passenger_count
from airledger.functions.numbers import floor_div
from airledger.functions.times import HOUR, epoch_seconds
from airledger.plans.legs import with_sheet_key
from airledger.plans.sheets import SHEET_FIGURES, sheet_totals
from airledger.schemas import (
    BIGINT,
    DATE,
    RAW_LOG,
    SHEET,
    SHEET_KEY,
    STRING,
    TIMESTAMP,
    Table,
)
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.streaming.feed import DEFAULT_STREAM, Feed, StreamSettings

# Aircraft status columns. Their order is the sort order used to pick the latest leg.
_STATUS_COLUMNS = ["leg_date", "take_off_utc", "end_hobbs", "to_code", "fuel_return"]

SHEET_TOTALS = Table(
    "sheet_totals",
    {**SHEET.types_of(SHEET_KEY, *SHEET_FIGURES), "filed_under": DATE},
    partition_by="filed_under",
)
HOURLY_DEPARTURES = Table(
    "hourly_departures",
    {
        "from_code": STRING,
        "hour_start": TIMESTAMP,
        "departures": BIGINT,
        "passengers": BIGINT,
    },
    partition_by="hour_start",
)
AIRCRAFT_STATUS = Table(
    "aircraft_status", {**RAW_LOG.types_of("ac", *_STATUS_COLUMNS), "legs_seen": BIGINT}
)


def stream_sheet_totals(
    spark: SparkSession, folder: str, stream: StreamSettings = DEFAULT_STREAM
) -> DataFrame:
    """Maintain running totals per sheet, with no settling delay and without dropping late legs.

    Each sheet is partitioned by the date it had when first seen. A late leg may give it an earlier
    flight date but never changes its partition, so a batch knows which partitions to rewrite.
    """
    feed = Feed(spark, folder, stream)
    legs_df = with_sheet_key(feed.read(RAW_LOG)).withColumn(
        "batch_time", F.current_timestamp()
    )
    first_seen = F.min(F.struct("batch_time", F.isnull("leg_date"), "leg_date"))
    totals_df = sheet_totals(legs_df, first_seen["leg_date"].alias("filed_under"))
    return feed.upsert(totals_df, SHEET_TOTALS, [SHEET_KEY]).drop("filed_under")


def stream_airport_departures(
    spark: SparkSession, folder: str, stream: StreamSettings = DEFAULT_STREAM
) -> DataFrame:
    """Maintain departure and passenger counts per airport code and UTC hour."""
    feed = Feed(spark, folder, stream)
    epoch_hour = floor_div(epoch_seconds("leg_date", "take_off_utc"), HOUR)
    counts_df = (
        feed.read(RAW_LOG)
        .dropna(subset=["from_code", "leg_date", "take_off_utc"])
        .groupBy(
            "from_code", F.timestamp_seconds(epoch_hour * HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("departures"),
            F.sum(passenger_count()).alias("passengers"),
        )
    )
    return feed.upsert(counts_df, HOURLY_DEPARTURES, ["from_code", "hour_start"])


def stream_aircraft_status(
    spark: SparkSession,
    folder: str,
    stream: StreamSettings = DEFAULT_STREAM,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    follow_clock: bool = False,
) -> DataFrame:
    """Maintain each aircraft's location, Hobbs reading and fuel as of its latest leg.

    Legs may arrive out of order. Those dated after the run date are skipped because they are data
    entry errors that would otherwise remain the latest leg for months.

    Args:
        follow_clock: Use each batch's current date as the run date, for streams that run for days.
    """
    feed = Feed(spark, folder, stream)
    run_date = F.current_date() if follow_clock else F.lit(settings.run_date)
    status_df = (
        feed.read(RAW_LOG)
        .dropna(subset=["ac", "take_off_utc"])
        .filter(F.col("leg_date") <= run_date)
        .groupBy("ac")
        .agg(
            F.max(F.struct(*_STATUS_COLUMNS)).alias("latest"),
            F.count("*").alias("legs_seen"),
        )
        .select("ac", "latest.*", "legs_seen")
    )
    return feed.upsert(status_df, AIRCRAFT_STATUS, ["ac"])
