"""Crew audits for misspelled names, duplicate pilot records and double bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import HOUR, epoch_seconds, seconds_between
from airledger.operators.intervals import find_overlapping_pairs
from airledger.operators.joins import join_lookups, lookup_join
from airledger.operators.spelling import find_closest_matches
from airledger.plans.identities import resolve_identity_groups
from airledger.plans.roster import explode_crew_members
from airledger.schemas import PILOT, RAW_LOG, SCHEDULE
from airledger.scratch import materialize
from airledger.sources import Source, open_tables


def suggest_pilot_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a pilot within edit distance 2 for each unmatched crew name, ignoring case."""
    tables = open_tables(spark, source)
    pilots = tables.read(PILOT)
    unmatched = materialize(
        tables.read(RAW_LOG)
        .select(F.explode(F.array("pic", "sic")).alias("name"))
        .dropna()
        .groupBy("name")
        .agg(F.count("*").alias("mentions"))
        .join(pilots.select("name").distinct(), "name", "left_anti")
        .select(
            F.col("name").alias("raw_name"), "mentions", F.lower("name").alias("text")
        ),
        "unlisted-names",
    )
    matches = find_closest_matches(
        unmatched, pilots.select(F.lower("name").alias("text"), "id")
    )
    suggestions = matches.join(
        pilots.toDF("id", "suggested_name", "suggested_dev_id"), "id"
    )
    return lookup_join(unmatched, suggestions, "text").select(
        "raw_name", "mentions", "suggested_name", "suggested_dev_id", "distance"
    )


def pilot_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group pilot rows into connected components linked by shared crew ids or names.

    Names are lowercased and spaces are removed before comparison.
    """
    members = resolve_identity_groups(open_tables(spark, source).read(PILOT))
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_rows"),
        F.count_distinct("dev_id").alias("group_dev_ids"),
    )
    return join_lookups(members, group_sizes).select("id", *group_sizes.columns)


def crew_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of overlapping schedules assigned to the same crew member.

    Schedules with a time of 0 are excluded because the load writes 0 for a missing time.
    """
    schedules = open_tables(spark, source).read(SCHEDULE)
    with_times = schedules.filter((F.col("etd_utc") != 0) & (F.col("eta_utc") != 0))
    start = epoch_seconds("flight_date_lt", "etd_utc")
    end = start + seconds_between("etd_utc", "eta_utc")
    flights = explode_crew_members(with_times).select(
        "crew_id", "id", start.alias("start"), end.alias("end")
    )
    return find_overlapping_pairs(flights, "crew_id", slot_seconds=HOUR)
