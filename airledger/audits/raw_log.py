"""Data quality checks for the raw log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.legs import SHEET_KEY_COLUMNS, split_sheet_key
from airledger.functions.numbers import total
from airledger.operators.frames import create_small_df, union_all
from airledger.operators.joins import lookup_join, materialize_for_size_stats
from airledger.operators.ordered import compute_median_stats
from airledger.operators.skew import hot_keys
from airledger.plans.legs import is_settled, with_sheet_key
from airledger.schemas import DATE, DOUBLE, RAW_LOG, SHEET_KEY, STRING
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables


def profile_raw_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute null, blank and exact distinct counts for every column of the raw log.

    A single scan computes the value counts for all columns, and the profile is derived from those.
    """
    unpivot_expr = F.inline(
        F.array(*(_to_typed_value(column) for column in RAW_LOG.columns))
    )
    unpivoted = open_tables(spark, source).read(RAW_LOG).select(unpivot_expr)
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    is_missing = F.isnull("text") & F.isnull("whole") & F.isnull("real")
    return (
        # Placeholder rows keep every column in the result when the log is empty.
        union_all([value_counts, create_small_df(spark, column_name=RAW_LOG.columns)])
        .groupBy("column_name")
        .agg(
            total("count").alias("total_rows"),
            total(F.when(is_missing, F.col("count"))).alias("missing"),
            total(F.when(F.trim("text") == "", F.col("count"))).alias("blank"),
            F.count_if(~is_missing).alias("distinct_values"),
        )
    )


def _to_typed_value(column: str) -> Column:
    """Wrap a column in a struct with one field per type, to avoid comparing values as strings."""
    data_type = RAW_LOG.types[column]
    value = F.unix_date(column) if data_type == DATE else F.col(column)
    target_field = {STRING: "text", DOUBLE: "real"}.get(data_type, "whole")
    fields = (
        (value if field == target_field else F.lit(None)).cast(field_type).alias(field)
        for field, field_type in (
            ("text", "string"),
            ("whole", "long"),
            ("real", "double"),
        )
    )
    return F.struct(F.lit(column).alias("column_name"), *fields)


def duplicate_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate legs in the raw log. A ``versions`` count above 1 indicates a conflict."""
    leg_key = [*SHEET_KEY_COLUMNS, "leg_date", "take_off_utc"]
    legs = open_tables(spark, source).read(RAW_LOG).dropna(subset=leg_key)
    return (
        legs.groupBy(legs.columns)
        .count()
        .groupBy(leg_key)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.min("leg_hours").alias("least_hours"),
            F.max("leg_hours").alias("greatest_hours"),
        )
        .filter(F.col("copies") > 1)
    )


def ambiguous_sheet_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return pages whose sheet key does not parse back into their registration and serial.

    An underscore in either part gives the sheet the wrong aircraft or a truncated serial. If
    ``pages_with_key`` is above 1, the keys collide and different pages are merged into one sheet.
    """
    legs = with_sheet_key(open_tables(spark, source).read(RAW_LOG)).dropna(
        subset=[SHEET_KEY]
    )
    has_underscore = F.col("ac").contains("_") | F.col("fl_serial").contains("_")
    # Pages collide only by splitting a key at different underscores, so window partitions are tiny.
    pages_per_key = F.count("*").over(Window.partitionBy(SHEET_KEY))
    return (
        legs.filter(has_underscore)
        .groupBy(SHEET_KEY, "ac", "fl_serial")
        .agg(F.count("*").alias("legs"))
        .withColumns({**split_sheet_key(SHEET_KEY), "pages_with_key": pages_per_key})
    )


def sheets_straddling_cutoff(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sheets that span the cutoff date, whose later legs an incremental load would miss."""
    before_cutoff = is_settled(settings.cutoff)
    return (
        with_sheet_key(open_tables(spark, source).read(RAW_LOG))
        .dropna(subset=[SHEET_KEY, "leg_date"])
        .groupBy(SHEET_KEY)
        .agg(
            F.count_if(before_cutoff).alias("settled_legs"),
            F.count_if(~before_cutoff).alias("waiting_legs"),
            total(F.when(~before_cutoff, F.col("leg_hours"))).alias("waiting_hours"),
            F.min("leg_date").alias("first_date"),
            F.max("leg_date").alias("last_date"),
        )
        .filter((F.col("settled_legs") > 0) & (F.col("waiting_legs") > 0))
    )


def flight_time_outliers(
    spark: SparkSession, source: Source, *, factor: float = 2.0, min_route_legs: int = 3
) -> DataFrame:
    """Return legs whose flight time is an outlier relative to their route's exact median.

    Args:
        factor: flag legs longer than ``median * factor`` or shorter than ``median / factor``.
        min_route_legs: skip routes with fewer legs, as they have no reliable baseline.
    """
    route_key = ["from_code", "to_code"]
    legs = (
        open_tables(spark, source)
        .read(RAW_LOG)
        .dropna(subset=[*route_key, "leg_hours"])
    )
    route_medians = (
        compute_median_stats(
            legs, route_key, "leg_hours", hot=hot_keys(legs, route_key)
        )
        .filter(F.col("size") >= min_route_legs)
        .select(*route_key, "lower_median", "size")
        .toDF(*route_key, "median_hours", "route_legs")
    )
    hours = F.col("leg_hours")
    median = F.col("median_hours")
    leg_times = legs.select(
        *route_key, "ac", "fl_serial", "leg_date", "take_off_utc", "leg_hours"
    )
    return lookup_join(
        leg_times, materialize_for_size_stats(route_medians), route_key, "inner"
    ).filter((hours > median * factor) | (hours < median / factor))
