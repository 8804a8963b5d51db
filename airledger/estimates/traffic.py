"""Approximate traffic metrics for planning, trading bounded error for a single small shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import is_positive
from airledger.schemas import RAW_LOG
from airledger.sources import Source, open_tables

_ROUTE_COLUMNS = ["from_code", "to_code"]

# A sketch keeps the 2**13 lowest hashes: exact up to that cardinality, about 1% error above it.
_SKETCH_LG_NOM_ENTRIES = 13

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of legs divided by this value.
_QUANTILE_ACCURACY = 1000


def approx_distinct_fleet_and_crew(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct aircraft and crew names per departure airport code, monthly and overall.

    The overall counts merge the monthly theta sketches, which depend only on the set of values,
    so duplicates and row order do not affect the estimates.
    """
    monthly_sketches = (
        open_tables(spark, source)
        .read(RAW_LOG)
        .dropna(subset=["from_code", "leg_date"])
        .groupBy("from_code", F.trunc("leg_date", "month").alias("month"))
        .agg(
            F.count("*").alias("legs"),
            _build_theta_sketch("ac").alias("aircraft"),
            F.theta_union(
                _build_theta_sketch("pic"),
                _build_theta_sketch("sic"),
                _SKETCH_LG_NOM_ENTRIES,
            ).alias("crew_names"),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_LG_NOM_ENTRIES)).alias(
            name
        )
        for name in ("aircraft", "crew_names")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("from_code", "period")
        .agg(F.sum("legs").alias("legs"), *estimates)
    )


def _build_theta_sketch(col_name: str) -> Column:
    # Sketches ignore empty strings, which are valid values here, so hash the strings first.
    return F.theta_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _SKETCH_LG_NOM_ENTRIES
    )


def approx_route_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each route's flight time."""
    quantiles = F.percentile_approx(
        "leg_hours", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        open_tables(spark, source)
        .read_where(RAW_LOG, is_positive("leg_hours"))
        .dropna(subset=_ROUTE_COLUMNS)
        .groupBy(_ROUTE_COLUMNS)
        .agg(F.count("*").alias("legs"), quantiles.alias("quantiles"))
        .select(*_ROUTE_COLUMNS, "legs", *quantile_cols)
    )


def approx_frequent_routes(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of the legs with a route.

    An estimate would suffice, but exact counts cost no more: each task pre-aggregates its legs by
    route before the shuffle, and the total is computed from those same counts.
    """
    legs = open_tables(spark, source).read(RAW_LOG).dropna(subset=_ROUTE_COLUMNS)
    route_counts = legs.groupBy(_ROUTE_COLUMNS).agg(F.count("*").alias("legs"))
    return route_counts.filter(
        F.col("legs") * one_in >= route_counts.agg(F.sum("legs")).scalar()
    )
