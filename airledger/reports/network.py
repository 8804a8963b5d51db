"""Route graph reports. Entries are aggregated to one row per route before any iteration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import is_positive, total
from airledger.operators.frames import union_all
from airledger.operators.graph import shortest_paths
from airledger.operators.page_rank import page_rank
from airledger.schemas import ENTRY
from airledger.scratch import materialize
from airledger.sources import Source, open_tables


def airport_importance(
    spark: SparkSession, source: Source, *, damping: float = 0.85
) -> DataFrame:
    """Score airports by PageRank over the flown routes, each weighted by its number of flights."""
    flights = _build_route_edges(open_tables(spark, source).read(ENTRY))
    routes = materialize(
        flights.groupBy("src", "dst").agg(F.count("*").alias("weight")), "routes"
    )
    airport_metrics = [
        routes.select("src", "weight").toDF("airport_id", "departures"),
        routes.select("dst", "weight").toDF("airport_id", "arrivals"),
        page_rank(routes, damping).toDF("airport_id", "score"),
    ]
    return (
        union_all(airport_metrics)
        .groupBy("airport_id")
        .agg(*(total(name).alias(name) for name in ("departures", "arrivals", "score")))
    )


def quickest_routes_from_hub(spark: SparkSession, source: Source) -> DataFrame:
    """Find the minimum hours and fewest legs from the busiest airport to each reachable airport.

    Each route is weighted by its mean flight hours. Dates and ground time are ignored.
    """
    hours_col = "flight_hours_decimal"
    entries_with_hours = (
        open_tables(spark, source).read(ENTRY).filter(is_positive(hours_col))
    )
    flights = _build_route_edges(entries_with_hours)
    routes = materialize(
        flights.groupBy("src", "dst").agg(
            F.avg(hours_col).alias("length"), F.count("*").alias("legs")
        ),
        "routes",
    )
    departure_counts = routes.groupBy("src").agg(F.sum("legs").alias("legs"))
    hub = departure_counts.orderBy(F.desc("legs"), "src").limit(1).select("src")
    return shortest_paths(routes, hub).toDF("airport_id", "least_hours", "fewest_legs")


def _build_route_edges(entries: DataFrame) -> DataFrame:
    flights = entries.withColumnsRenamed({"departure_id": "src", "arrival_id": "dst"})
    return flights.filter(F.col("src") != F.col("dst"))
