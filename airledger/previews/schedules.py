"""The stages between stored schedules and the roster, for explaining what post-processing does."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.ordered import add_group_aggregates, sum_before
from airledger.operators.skew import hot_keys
from airledger.plans.roster import DUTY_DAY_KEY, get_crew_departures
from airledger.plans.schedules import LOCAL_TIMES, complete_schedules, needs_local_times
from airledger.schemas import FLIGHT_AIRPORT, SCHEDULE
from airledger.sources import Source, open_tables


def pending_local_times(spark: SparkSession, source: Source) -> DataFrame:
    """List the schedules whose local times post-processing would rewrite, before and after.

    Both times are rewritten when one is missing. ``loses_time`` warns where that turns a stored
    time into null, because its airport has no known offset.
    """
    tables = open_tables(spark, source)
    old = {f"old_{name}": F.col(name) for name in LOCAL_TIMES}
    pending = tables.read(SCHEDULE).filter(needs_local_times()).withColumns(old)
    etd_lost, eta_lost = (
        F.isnotnull(f"old_{name}") & F.isnull(name) for name in LOCAL_TIMES
    )
    return complete_schedules(pending, tables.read(FLIGHT_AIRPORT)).select(
        "id", *old, *LOCAL_TIMES, (etd_lost | eta_lost).alias("loses_time")
    )


def rank_crew_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Number each crew member's departures of a day by local time, as the roster does."""
    departures = get_crew_departures(open_tables(spark, source).read(SCHEDULE))
    earlier = {"earlier": sum_before(F.lit(1))}
    hot = hot_keys(departures, DUTY_DAY_KEY)
    ranked = add_group_aggregates(
        departures, DUTY_DAY_KEY, ["etd_lt", "schedule_id"], earlier, hot=hot
    )
    return ranked.select(
        *departures.columns, (F.col("earlier") + 1).alias("departure_rank")
    )
