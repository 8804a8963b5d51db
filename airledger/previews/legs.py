"""Raw legs as the load sees them, one stage at a time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.times import format_clock_time, format_duration, parse_duration
from airledger.operators.joins import join_lookups, materialize_for_size_stats
from airledger.plans.entries import build_entries, resolve_legs, with_notes
from airledger.plans.legs import filter_year, is_accepted, new_legs, scan_settled_legs
from airledger.plans.lookups import LEG_ID_COLUMNS, build_leg_lookups, resolve_crew
from airledger.schemas import ENTRY, RAW_LOG, SHEET, SHEET_KEY
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables
from airledger.sources.exports import read_exported_sheets

_LEG_COLUMNS = ["ac", "fl_serial", "leg_date", "take_off_utc"]
_KEYED_ROUTE_COLUMNS = [SHEET_KEY, "leg_date", "take_off_utc", "from_code", "to_code"]


def resolve_leg_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Show the aircraft, flight type, crew and airport ids that each raw leg resolves to.

    A leg appears once per combination of matching aircraft and customer rows, as it would load.
    """
    tables = open_tables(spark, source)
    shown = [*_LEG_COLUMNS, "customer", "pic", "sic", "from_code", "to_code"]
    legs = tables.read(RAW_LOG).select(shown)
    return join_lookups(legs, *build_leg_lookups(tables)).select(
        *shown, *LEG_ID_COLUMNS
    )


def unresolved_leg_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Show for each raw leg the notes on its airport and crew values that do not resolve."""
    tables = open_tables(spark, source)
    return with_notes(tables.read(RAW_LOG), tables).select(
        "log_year", *_LEG_COLUMNS, "notes"
    )


def pending_entries(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the entries that the entry job would append, without numbering or writing them."""
    tables = open_tables(spark, source)
    loaded = tables.read_columns(ENTRY, SHEET_KEY)
    sheets = tables.read_columns(SHEET, "id", SHEET_KEY)
    new = new_legs(scan_settled_legs(tables, settings.cutoff), loaded)
    accepted = resolve_legs(new, tables, sheets).filter(is_accepted())
    return build_entries(accepted, settings.creator_id).drop(
        "id", "is_locked", "is_verified"
    )


def legs_with_known_crew(spark: SparkSession, source: Source) -> DataFrame:
    """List the raw legs whose pilot or copilot is a known crew member."""
    tables = open_tables(spark, source)
    return (
        resolve_crew(tables.read(RAW_LOG), tables)
        .dropna(how="all", subset=["pilot_id", "copilot_id"])
        .select(*_LEG_COLUMNS, "pic", "sic", "pilot_id", "copilot_id")
    )


def normalize_block_times(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the block times, which are free text, and print them as durations and clock times."""
    legs = open_tables(spark, source).read(RAW_LOG)
    ends = ("off", "on")
    return (
        legs.select("ac", "leg_date", "block_off_utc", "block_on_utc")
        .withColumns(
            {f"{end}_seconds": parse_duration(f"block_{end}_utc") for end in ends}
        )
        .withColumns({f"{end}_text": format_duration(f"{end}_seconds") for end in ends})
        .withColumns(
            {f"{end}_clock": format_clock_time(f"{end}_seconds") for end in ends}
        )
    )


def new_legs_against_export(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    export_files: str | None = None,
) -> DataFrame:
    """List the settled legs still to load, going by sheet exports instead of the stored tables.

    Args:
        export_files: a path of export files to use instead of the export table.
    """
    tables = open_tables(spark, source)
    legs = scan_settled_legs(tables, settings.cutoff).select(_KEYED_ROUTE_COLUMNS)
    return new_legs(
        legs.filter(F.isnotnull(SHEET_KEY)), read_exported_sheets(tables, export_files)
    )


def year_legs_newest_first(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    year: int | None = None,
) -> DataFrame:
    """List the settled legs of one logbook year, by default the run's, newest first.

    ``date_rank`` is one more than the number of later legs. It comes from counts per day, so the
    only window runs over dates and not over legs.
    """
    settled = scan_settled_legs(open_tables(spark, source), settings.cutoff)
    legs = filter_year(settled, year or settings.run_date.year)
    newest_first = Window.partitionBy("log_year").orderBy(F.desc("leg_date"))
    rank = F.sum("count").over(newest_first) - F.col("count") + 1
    ranks = (
        legs.groupBy("log_year", "leg_date")
        .count()
        .select("leg_date", rank.alias("date_rank"))
    )
    return (
        join_lookups(legs, materialize_for_size_stats(ranks))
        # The second sort key lets a very busy day span several tasks.
        .withColumn("origin", F.spark_partition_id())
        .orderBy(F.desc("leg_date"), "origin")
        .select("date_rank", *_KEYED_ROUTE_COLUMNS, "pic")
    )
