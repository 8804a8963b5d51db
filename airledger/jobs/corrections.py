"""Propagate leg corrections and withdrawals to all downstream tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import nan_to_null
from airledger.jobs.steps import delete_entries, overwrite_roster
from airledger.operators.frames import union_all
from airledger.operators.joins import lookup_join
from airledger.plans.corrections import (
    CARRIED_COLUMNS,
    apply_entry_corrections,
    apply_schedule_corrections,
    recompute_sheet_totals,
)
from airledger.plans.legs import (
    get_loaded_keys,
    leg_key,
    scan_settled_legs,
    with_sheet_key,
)
from airledger.plans.sheets import ROLLUP_INPUTS
from airledger.plans.versions import (
    get_current_versions,
    journalled_sendings,
    repeated_sendings,
    find_withdrawn_entries,
)
from airledger.schemas import (
    ENTRY,
    FLIGHT_AIRPORT,
    LEG_VERSION,
    RAW_LOG,
    SCHEDULE,
    SHEET,
    SHEET_KEY,
    WITHDRAWN_ENTRY,
)
from airledger.scratch import materialize
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Changeset, Source, Tables, open_store


def apply_leg_corrections(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propagate leg corrections and withdrawals to entries, schedules, sheet totals and roster.

    A leg is *corrected* if it was received in differing versions. Its entries and their schedules
    are updated from the latest version, but only in the columns that differ between versions. The
    entries of a *withdrawn* leg move to ``withdrawn_entry``, and their schedules and links are
    deleted. In both cases, sheet totals are recomputed from deduplicated legs and the roster is
    rebuilt.

    Versions and withdrawals come from the ``raw_leg_version`` journal. Without it, the raw log
    must be Parquet files in arrival order, and a leg is withdrawn if it no longer appears in them.

    Returns one row per changed entry, with the columns that changed.

    Raises:
        ValueError: if there is no journal and the raw log is unordered.
    """
    store = open_store(spark, source)
    current_versions, withdrawn_entries = _get_versions_and_withdrawn_entries(
        store, settings
    )
    revised_legs = current_versions.filter("NOT is_withdrawn AND size(revised) > 0")
    corrected_entries = materialize(
        apply_entry_corrections(store.read(ENTRY), revised_legs, store), "corrected"
    )

    affected_dfs = [
        revised_legs,
        current_versions.filter("is_withdrawn"),
        withdrawn_entries,
    ]
    affected_keys = get_loaded_keys(
        union_all(df.select(SHEET_KEY) for df in affected_dfs)
    )
    legs = scan_settled_legs(store, settings.cutoff, *ROLLUP_INPUTS, "take_off_utc")
    sheet_updates = recompute_sheet_totals(
        store.read(SHEET), materialize(affected_keys, "keys"), legs, current_versions
    )
    sheet_updates = materialize(sheet_updates, "totals")

    changes = Changeset(store)
    report = _build_corrections_report(corrected_entries, withdrawn_entries)
    if not report.isEmpty():
        schedule_updates = apply_schedule_corrections(
            store.read(SCHEDULE), corrected_entries, store.read(FLIGHT_AIRPORT)
        )
        delete_entries(changes, withdrawn_entries.select("id"))
        changes.append(WITHDRAWN_ENTRY, withdrawn_entries)
        changes.update_from(ENTRY, corrected_entries.select("id", *CARRIED_COLUMNS))
        changes.update_from(SCHEDULE, materialize(schedule_updates, "corrected"))
        overwrite_roster(changes)
    if not sheet_updates.isEmpty():
        changes.update_from(SHEET, sheet_updates)
    changes.commit()
    return report


def _get_versions_and_withdrawn_entries(
    tables: Tables, settings: RunSettings
) -> tuple[DataFrame, DataFrame]:
    has_journal = tables.has(LEG_VERSION)
    leg_versions = (journalled_sendings if has_journal else repeated_sendings)(
        tables, settings.cutoff
    )
    current_versions = materialize(get_current_versions(leg_versions), "versions")
    entries = tables.read(ENTRY)
    if has_journal:
        keyed_entries = entries.withColumn("leg", leg_key("flight_date"))
        withdrawn_keys = current_versions.filter("is_withdrawn").select("leg")
        withdrawn_entries = lookup_join(
            keyed_entries, withdrawn_keys, "leg", "left_semi"
        ).drop("leg")
    else:
        withdrawn_keys = find_withdrawn_entries(
            entries, with_sheet_key(tables.read(RAW_LOG)), settings.cutoff
        )
        withdrawn_entries = entries.join(withdrawn_keys, "id", "left_semi")
    return current_versions, materialize(withdrawn_entries, "withdrawn")


def _build_corrections_report(
    corrected_entries: DataFrame, withdrawn_entries: DataFrame
) -> DataFrame:
    hours = nan_to_null("flight_hours_decimal")

    def build_report_rows(entries: DataFrame, action: str, **details) -> DataFrame:
        leg_key_cols = (SHEET_KEY, "flight_date", "take_off_utc")
        detail_cols = (value.alias(name) for name, value in details.items())
        return entries.select(
            "id", F.lit(action).alias("action"), *leg_key_cols, *detail_cols
        )

    change_details = {
        "changed_columns": F.array_join("changed", ","),
        "old_hours": F.col("old_hours"),
    }
    return union_all(
        [
            build_report_rows(
                corrected_entries, "corrected", **change_details, new_hours=hours
            ),
            build_report_rows(withdrawn_entries, "withdrawn", old_hours=hours),
        ]
    )
