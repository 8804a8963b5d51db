"""Integrity and reconciliation checks across the stored tables and the raw log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.legs import SHEET_KEY_COLUMNS
from airledger.functions.numbers import nan_to_null, coalesce_zero, total
from airledger.operators.frames import union_all
from airledger.operators.joins import lookup_join
from airledger.plans.legs import get_loaded_keys, scan_settled_legs
from airledger.plans.roster import (
    DUTY_DAY_KEY,
    ON_DUTY_STATUS,
    get_first_departure_per_day,
)
from airledger.schemas import ENTRY, LINK, ROSTER, SCHEDULE, SHEET, SHEET_KEY
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables

# Differences between totals below this threshold are treated as rounding error.
HOURS_TOLERANCE = 0.005

_FAN_OUT_ID_COLUMNS = {
    "aircraft_id": "aircraft",
    "flight_type_id": "customer",
    "logsheet_id": "sheet",
}


def audit_link_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Return ids that lack an entry, a schedule or exactly one self-link, or are cross-linked."""
    tables = open_tables(spark, source)
    is_self_link = F.col("log_entry_id") == F.col("schedule_id")
    occurrences = union_all(
        [
            tables.read(ENTRY).select("id", F.lit("entry").alias("place")),
            tables.read(SCHEDULE).select("id", F.lit("schedule").alias("place")),
            tables.read(LINK).select(
                F.explode(
                    F.array_distinct(F.array("log_entry_id", "schedule_id"))
                ).alias("id"),
                F.when(is_self_link, "own").otherwise("cross").alias("place"),
            ),
        ]
    )
    record_type = F.col("place")
    has_valid_link = (F.col("own_links") == 1) & (F.col("cross_links") == 0)
    return (
        occurrences.groupBy("id")
        .agg(
            F.bool_or(record_type == "entry").alias("has_entry"),
            F.bool_or(record_type == "schedule").alias("has_schedule"),
            F.count_if(record_type == "own").alias("own_links"),
            F.count_if(record_type == "cross").alias("cross_links"),
        )
        .filter(~(F.col("has_entry") & F.col("has_schedule") & has_valid_link))
    )


def duplicate_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return legs stored as multiple entries, with the excess hours the duplicates add to totals.

    ``cause`` names the lookup whose duplicate keys caused the join fan-out, inferred from the ids
    that differ between the entries, or is ``repeated`` if they all match.
    """
    leg_key = [SHEET_KEY, "flight_date", "take_off_utc"]
    hours = coalesce_zero(nan_to_null("flight_hours_decimal"))
    causes = (
        F.when(F.min(id_col) < F.max(id_col), lookup)
        for id_col, lookup in _FAN_OUT_ID_COLUMNS.items()
    )
    return (
        open_tables(spark, source)
        .read(ENTRY)
        .dropna(subset=leg_key)
        .groupBy(leg_key)
        .agg(
            F.count("*").alias("entries"),
            F.min("id").alias("first_id"),
            F.coalesce(*causes, F.lit("repeated")).alias("cause"),
            (F.sum(hours) - F.min_by(hours, "id")).alias("surplus_hours"),
        )
        .filter(F.col("entries") > 1)
    )


def reconcile_sheets_with_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each stored sheet's hours and landings with the totals of its entries."""
    tables = open_tables(spark, source)
    entry_totals = (
        tables.read(ENTRY)
        .groupBy(F.col("logsheet_id").alias("id"))
        .agg(
            F.count("*").alias("entries"),
            total(nan_to_null("flight_hours_decimal")).alias("entry_hours"),
            total("legs").alias("entry_landings"),
        )
    )
    hours = nan_to_null("total_flight_hours_decimal")
    landings = F.col("total_legs")
    hours_match = F.abs(hours - F.col("entry_hours")) < HOURS_TOLERANCE
    outcome = (
        F.when(F.isnull("entries"), "no_entries")
        .when(hours.isNull() | landings.isNull(), "no_totals")
        .when(hours_match & (landings == F.col("entry_landings")), "agrees")
        .otherwise("differs")
    )
    return (
        tables.read(SHEET)
        .join(entry_totals, "id", "left")
        .select(
            "id",
            "total_flight_hours_decimal",
            "total_legs",
            *(coalesce_zero(name).alias(name) for name in entry_totals.columns[1:]),
            outcome.alias("outcome"),
        )
    )


def reconcile_source_with_target(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile raw legs dated before the cutoff with the stored entries, leg by leg.

    A leg without an entry is ``not_loaded`` if the next load will pick it up, or ``skipped`` if its
    sheet already has entries, in which case only ``backfill_skipped_legs`` will load it.
    """
    tables = open_tables(spark, source)
    leg_key = [SHEET_KEY, "flight_date", "take_off_utc"]
    raw_columns = ["leg_date", "take_off_utc", "leg_hours", "landings"]
    raw_legs = scan_settled_legs(
        tables, settings.cutoff, *SHEET_KEY_COLUMNS, *raw_columns
    )
    entries = tables.read_columns(ENTRY, *leg_key, "flight_hours_decimal", "legs")
    combined = union_all(
        [
            raw_legs.select(SHEET_KEY, *raw_columns, F.lit(1)).toDF(
                *leg_key, "raw_hours", "raw_landings", "raw_rows"
            ),
            entries.filter(F.col("flight_date") < settings.cutoff)
            .select(*leg_key, nan_to_null("flight_hours_decimal"), "legs", F.lit(1))
            .toDF(*leg_key, "entry_hours", "entry_landings", "entries"),
        ]
    ).filter(F.isnotnull(SHEET_KEY))
    metrics = [
        "raw_rows",
        "entries",
        "raw_hours",
        "entry_hours",
        "raw_landings",
        "entry_landings",
    ]
    leg_totals = combined.groupBy(leg_key).agg(
        *(total(name).alias(name) for name in metrics)
    )

    loaded_keys = get_loaded_keys(entries).withColumn("is_loaded", F.lit(True))
    hours_match = F.abs(F.col("raw_hours") - F.col("entry_hours")) < HOURS_TOLERANCE
    outcome = (
        F.when(F.col("raw_rows") == 0, "no_source")
        .when(F.isnull("is_loaded"), "not_loaded")
        .when(F.col("entries") == 0, "skipped")
        .when(F.col("entries") != F.col("raw_rows"), "count_differs")
        .when(
            hours_match & (F.col("raw_landings") == F.col("entry_landings")), "agrees"
        )
        .otherwise("figures_differ")
    )
    joined = lookup_join(leg_totals, loaded_keys, SHEET_KEY, keyed_like=combined)
    return joined.select(*leg_key, *metrics, outcome.alias("outcome"))


def roster_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return duty days that a roster rebuild would insert, delete or update (status or base)."""
    tables = open_tables(spark, source)
    rebuilt_roster = get_first_departure_per_day(tables.read(SCHEDULE)).select(
        *DUTY_DAY_KEY, F.struct("base").alias("new")
    )
    # Wrap base in a struct so that min and max do not ignore nulls.
    stored_roster = (
        tables.read(ROSTER)
        .dropna(subset=DUTY_DAY_KEY)
        .groupBy(DUTY_DAY_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            F.every(F.col("status").eqNullSafe(ON_DUTY_STATUS)).alias("all_on_duty"),
            F.min(F.struct("base")).alias("lowest"),
            F.max(F.struct("base")).alias("highest"),
        )
    )
    change_kind = (
        F.when(F.isnull("stored_rows"), "added")
        .when(F.isnull("new"), "erased")
        .when(~F.col("all_on_duty"), "status")
        .when(
            (F.col("lowest") != F.col("new")) | (F.col("highest") != F.col("new")),
            "base",
        )
    )
    return (
        rebuilt_roster.join(stored_roster, DUTY_DAY_KEY, "full")
        .select(
            *DUTY_DAY_KEY,
            change_kind.alias("change_kind"),
            F.col("new.base").alias("new_base"),
            coalesce_zero("stored_rows").alias("stored_rows"),
        )
        .filter(F.isnotnull("change_kind"))
    )
