"""Jobs that load from scratch: the initial load, a full refresh, and a replay of past run dates."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import coalesce_zero
from airledger.functions.times import created_timestamp
from airledger.jobs.load import run_load
from airledger.plans.lookups import LEG_ID_COLUMNS
from airledger.plans.roster import DUTY_DAY_KEY, get_crew_departures
from airledger.schemas import ENTRY, ROSTER, SCHEDULE, SHEET, SHEET_KEY
from airledger.scratch import new_scratch_path
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, Warehouse, open_store

# An initial run, a run ten weeks later, and a rerun on that same day.
REPLAY_DATES = (date(2025, 1, 9), date(2025, 3, 20), date(2025, 3, 20))


def first_load_to_roster(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    into: str | None = None,
) -> DataFrame:
    """Load all settled legs into empty tables, and return the roster with first departure times.

    Args:
        into: the directory for the new warehouse; defaults to one in the shared scratch directory.
    """
    store = _create_empty_warehouse(spark, source, into)
    run_load(spark, store, settings)
    departures = get_crew_departures(store.read(SCHEDULE))
    first_departures = departures.groupBy(DUTY_DAY_KEY).agg(
        F.min("etd_lt").alias("first_etd_lt")
    )
    roster = store.read(ROSTER).join(first_departures, DUTY_DAY_KEY)
    return roster.select(*DUTY_DAY_KEY, "first_etd_lt", "base", "status")


def full_refresh(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reload entries, schedules and links from id 1, and return each entry with its schedule.

    Entries reference the existing sheets; no sheet is inserted or deleted.
    """
    store = open_store(spark, source)
    run_load(spark, store, settings, full_refresh=True)
    entry_columns = [
        "id",
        SHEET_KEY,
        "flight_date",
        "flight_hours_decimal",
        "logsheet_id",
        *LEG_ID_COLUMNS,
    ]
    schedule_columns = ["etd_utc", "eta_utc", "etd_lt", "eta_lt", "base_id", "area_id"]
    return (
        store.read(ENTRY)
        .join(store.read(SCHEDULE).select("id", *schedule_columns), "id")
        .select(*entry_columns, *schedule_columns, "is_locked")
    )


def successive_loads(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    run_dates: Sequence[date] = REPLAY_DATES,
    into: str | None = None,
) -> DataFrame:
    """Replay the load on several run dates from empty tables, and show which run loaded each sheet.

    Runs are numbered from 1. A sheet keeps the totals and entries of the run that first loaded it,
    so comparing the result with a single load shows the late-arriving legs incremental runs miss.
    """
    store = _create_empty_warehouse(spark, source, into)
    reports = [
        run_load(spark, store, replace(settings, run_date=run_date))
        for run_date in run_dates
    ]
    run_timestamps = F.array(
        *(created_timestamp(report.run_time) for report in reports)
    )
    first_run = F.min(F.array_position(run_timestamps, F.col("created"))).cast("int")
    sheets = (
        store.read(SHEET)
        .groupBy(SHEET_KEY)
        .agg(first_run.alias("sheet_run"), F.min("total_legs").alias("total_legs"))
    )
    entries = (
        store.read(ENTRY)
        .groupBy(SHEET_KEY)
        .agg(first_run.alias("entry_run"), F.count("*").alias("entries"))
    )
    return sheets.join(entries, SHEET_KEY, "left").withColumn(
        "entries", coalesce_zero("entries")
    )


def _create_empty_warehouse(
    spark: SparkSession, source: Source, root: str | None
) -> Warehouse:
    return Warehouse.create(spark, root or new_scratch_path(spark, "warehouse"), source)
