"""What was flown for each customer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import coalesce_zero
from airledger.operators.joins import materialize_for_size_stats, salted_join
from airledger.operators.ordered import add_group_aggregates, sum_before
from airledger.operators.skew import hot_keys
from airledger.plans.legs import scan_settled_legs
from airledger.plans.lookups import resolve_airports
from airledger.schemas import RAW_LOG
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables


def top_routes_per_customer(
    spark: SparkSession, source: Source, *, top: int = 3
) -> DataFrame:
    """List each customer's most flown routes by airport id, with their share of its legs."""
    tables = open_tables(spark, source)
    route = ["departure_id", "arrival_id"]
    routes = materialize_for_size_stats(
        resolve_airports(tables.read(RAW_LOG), tables)
        .filter(
            F.isnotnull("customer")
            & F.isnotnull("departure_id")
            & F.isnotnull("arrival_id")
        )
        .groupBy("customer", *route)
        .agg(F.count("*").alias("legs"))
    )
    totals = routes.groupBy("customer").agg(F.sum("legs").alias("all_legs"))
    # Spark applies a limit on a bare row number before the shuffle too, so few routes travel.
    rank = F.row_number().over(
        Window.partitionBy("customer").orderBy(F.desc("legs"), *route)
    )
    share = F.col("legs") / F.col("all_legs")
    return (
        routes.withColumn("route_rank", rank)
        .filter(F.col("route_rank") <= top)
        .join(totals, "customer")
        .select("customer", "route_rank", *route, "legs", share.alias("share"))
    )


def customer_hours_ledger(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each customer's settled legs with the legs and hours flown for them up to each.

    Legs that take off together show the same totals. So totals are run over a customer's distinct
    moments, in slices if it has many, and joined back to the legs.
    """
    legs = (
        scan_settled_legs(open_tables(spark, source), settings.cutoff)
        .filter(F.isnotnull("customer"))
        .select(
            "customer",
            F.struct("leg_date", "take_off_utc").alias("moment"),
            "ac",
            "fl_serial",
            coalesce_zero("leg_hours").alias("leg_hours"),
        )
    )
    moments = legs.groupBy("customer", "moment").agg(
        F.count("*").alias("legs"), F.sum("leg_hours").alias("hours")
    )
    earlier = {"legs_before": sum_before("legs"), "hours_before": sum_before("hours")}
    hot = hot_keys(legs, ["customer"], ["customer", "moment"])
    running = add_group_aggregates(moments, ["customer"], ["moment"], earlier, hot=hot)
    return salted_join(legs, running, ["customer", "moment"], "left", hot).select(
        "customer",
        "moment.*",
        "ac",
        "fl_serial",
        "leg_hours",
        (F.col("legs_before") + F.col("legs")).alias("legs_to_date"),
        (F.col("hours_before") + F.col("hours")).alias("hours_to_date"),
    )
