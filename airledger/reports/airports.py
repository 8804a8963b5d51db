"""Traffic and ground times per airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.legs import passenger_count
from airledger.functions.numbers import total
from airledger.functions.times import HOUR, epoch_seconds, seconds_between
from airledger.operators.frames import union_all
from airledger.operators.intervals import count_events_in_window
from airledger.operators.joins import lookup_join
from airledger.operators.ordered import compute_median_stats, with_previous_row
from airledger.operators.skew import hot_keys
from airledger.plans.legs import scan_settled_legs
from airledger.plans.lookups import build_airport_id_lookup
from airledger.schemas import AIRPORT, ENTRY, FLIGHT_AIRPORT, RAW_LOG
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables

# A longer stay on the ground is parking rather than a turnaround.
MAX_TURNAROUND_SECONDS = 6 * HOUR

_TRAFFIC_GRAINS = {"base": ["area", "base"], "area": ["area"], "all": []}


def traffic_by_area_and_base(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Total the settled departures, hours, passengers and cargo by base, by area and overall.

    Legs from unknown airports form a null group, so that every grain adds up to the same totals.
    """
    tables = open_tables(spark, source)
    per_code = (
        scan_settled_legs(tables, settings.cutoff)
        .groupBy(F.col("from_code").alias("code"))
        .agg(
            F.count("*").alias("legs"),
            F.sum("leg_hours").alias("flight_hours"),
            F.sum(passenger_count()).alias("passengers"),
            F.sum("kg").alias("cargo_kg"),
        )
    )
    measures = per_code.columns[1:]
    sums = [total(name).alias(name) for name in measures]
    codes = build_airport_id_lookup(tables.read(AIRPORT)).toDF("code", "id")
    homes = codes.join(tables.read(FLIGHT_AIRPORT), "id")
    per_base = per_code.join(homes, "code", "left").groupBy("area", "base").agg(*sums)
    # Unlike a rollup, this still has its overall row when there are no legs.
    grains = (
        per_base.groupBy(columns).agg(*sums).withColumn("grain", F.lit(grain))
        for grain, columns in _TRAFFIC_GRAINS.items()
    )
    return union_all(grains).select("grain", "area", "base", *measures)


def airport_peak_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Find the earliest 60 minutes in which each airport had the most departures."""
    tables = open_tables(spark, source)
    departures = tables.read(RAW_LOG).select(
        F.col("from_code").alias("code"),
        epoch_seconds("leg_date", "take_off_utc").alias("moment"),
    )
    located = lookup_join(
        departures.dropna(),
        build_airport_id_lookup(tables.read(AIRPORT)),
        "code",
        "inner",
    )
    busiest_first = F.struct((-F.col("in_span")).alias("fewer"), "moment")
    return (
        count_events_in_window(located, "airport_id", HOUR)
        .groupBy("airport_id")
        .agg(
            F.sum("events").alias("departures"),
            F.max("in_span").alias("peak_departures"),
            F.timestamp_seconds(F.min_by("moment", busiest_first)).alias("peak_start"),
        )
    )


def airport_turnaround_times(spark: SparkSession, source: Source) -> DataFrame:
    """Report the mean and exact median time that aircraft stand between legs at each airport."""
    take_off = epoch_seconds("flight_date", "take_off_utc")
    flights = (
        open_tables(spark, source)
        .read(ENTRY)
        .dropna(subset=["aircraft_id", "flight_date", "take_off_utc"])
        .select(
            "aircraft_id",
            "id",
            F.col("departure_id").alias("airport_id"),
            "arrival_id",
            take_off.alias("take_off"),
            (take_off + seconds_between("take_off_utc", "land_utc")).alias("landing"),
        )
    )
    hot = hot_keys(flights, ["aircraft_id"])
    order = ["take_off", "id"]
    turnarounds = (
        with_previous_row(
            flights, ["aircraft_id"], order, ["arrival_id", "landing"], hot=hot
        )
        .filter(F.col("previous.arrival_id") == F.col("airport_id"))
        .select(
            "airport_id",
            (F.col("take_off") - F.col("previous.landing")).alias("seconds"),
        )
        .filter(F.col("seconds").between(1, MAX_TURNAROUND_SECONDS))
    )
    # Even the hub has at most MAX_TURNAROUND_SECONDS distinct ground times.
    return compute_median_stats(
        turnarounds, ["airport_id"], "seconds", hot=None
    ).select(
        "airport_id",
        F.col("size").alias("turnarounds"),
        F.col("mean").alias("mean_seconds"),
        ((F.col("lower_median") + F.col("upper_median")) / 2).alias("median_seconds"),
    )
