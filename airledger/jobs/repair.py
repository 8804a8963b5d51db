"""Idempotent jobs that repair the missing and stale data left by an append-only load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.notes import noted_value
from airledger.functions.numbers import nan_to_null
from airledger.jobs.steps import append_entries, append_sheets
from airledger.operators.joins import (
    join_lookups,
    lookup_join,
    materialize_for_size_stats,
)
from airledger.plans.legs import get_loaded_keys, leg_key, scan_settled_legs
from airledger.plans.lookups import (
    LEG_ID_COLUMNS,
    build_airport_lookups,
    build_crew_lookups,
    deduplicate_sheet_keys,
)
from airledger.plans.schedules import (
    IMPLIED_COLUMNS,
    project_schedule,
    clear_local_times,
)
from airledger.plans.sheets import (
    SHEET_COLUMNS,
    SHEET_FIGURES,
    identify_sheets,
    sheet_totals,
)
from airledger.schemas import AIRCRAFT, ENTRY, RAW_LOG, SCHEDULE, SHEET, SHEET_KEY
from airledger.scratch import materialize
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Changeset, Source, open_store
from airledger.sources.exports import read_exported_sheets

# Maps each id column that can be recovered from the notes to its note label and raw source column.
_NOTE_FIELDS_BY_ID_COLUMN = {
    "departure_id": ("dep_code", "from_code"),
    "arrival_id": ("arr_code", "to_code"),
    "pilot_id": ("pilot", "pic"),
    "copilot_id": ("copilot", "sic"),
}


def upsert_sheet_totals(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert recomputed sheet totals, so that existing sheets include late-arriving legs.

    Each new key is inserted once, using the lowest id listed for its aircraft. Returns
    the whole table, each row marked ``updated``, ``inserted`` or ``kept``.
    """
    store = open_store(spark, source)
    totals = materialize(
        sheet_totals(scan_settled_legs(store, settings.cutoff)), "totals"
    )
    new_sheets = totals.join(get_loaded_keys(store.read(SHEET)), SHEET_KEY, "left_anti")
    aircraft = (
        store.read_or_empty(AIRCRAFT)
        .groupBy("aircraft_registration")
        .agg(F.min("dev_id").alias("dev_id"))
    )
    changes = Changeset(store)
    changes.update_from(SHEET, totals, on=SHEET_KEY)
    batch = append_sheets(
        changes, identify_sheets(new_sheets, aircraft).select(SHEET_COLUMNS)
    )
    changes.commit()

    refreshed_keys = totals.select(SHEET_KEY, F.lit(True).alias("refreshed"))
    is_new = F.col("id") >= batch.first_id
    outcome = (
        F.when(is_new, "inserted").when(F.col("refreshed"), "updated").otherwise("kept")
    )
    return join_lookups(store.read(SHEET), refreshed_keys).select(
        F.when(~is_new, F.col("id")).alias("stored_id"),
        outcome.alias("outcome"),
        SHEET_KEY,
        *SHEET_FIGURES,
    )


def delete_sheets(
    spark: SparkSession, source: Source, *, export_files: str | None = None
) -> DataFrame:
    """Delete sheets that match an export on flight date and key, and return the remaining sheets.

    Args:
        export_files: a path to export files to read instead of the export table.
    """
    store = open_store(spark, source)
    changes = Changeset(store)
    changes.delete(
        SHEET,
        read_exported_sheets(store, export_files).select("flight_date", SHEET_KEY),
    )
    changes.commit()
    return store.read(SHEET).drop("created")


def backfill_skipped_legs(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill late-arriving legs for sheets that already have entries, and return the new entries.

    A leg is late if no entry matches its sheet key, date and take-off time. Existing rows are not
    modified, so post-processing is deferred to the next run.
    """
    store = open_store(spark, source)
    entries = store.read_columns(ENTRY, SHEET_KEY, "flight_date", "take_off_utc")
    legs = scan_settled_legs(store, settings.cutoff).withColumn(
        "leg", leg_key("leg_date")
    )
    existing_keys = entries.select(leg_key("flight_date").alias("leg")).distinct()
    # Anti-join on the keys alone, so that the full leg rows are only joined to the few late keys.
    missing_keys = (
        legs.select("leg")
        .distinct()
        .join(existing_keys, "leg", "left_anti")
        .select("*", "leg.*")
    )
    loaded_sheet_keys = get_loaded_keys(entries)
    late_keys = lookup_join(
        missing_keys, loaded_sheet_keys, SHEET_KEY, "left_semi", keyed_like=legs
    ).select("leg")
    late_legs = lookup_join(
        legs, materialize_for_size_stats(late_keys), "leg", "left_semi"
    ).drop("leg")
    changes = Changeset(store)
    missing_columns = store.absent_columns(RAW_LOG)
    append_entries(
        changes,
        materialize(late_legs, "late-legs"),
        settings.creator_id,
        missing_columns,
    )
    output_columns = [
        "id",
        SHEET_KEY,
        "flight_date",
        "take_off_utc",
        "logsheet_id",
        *LEG_ID_COLUMNS,
    ]
    return (
        changes.commit()
        .rows(ENTRY)
        .select(*output_columns, "flight_hours_decimal", "notes")
    )


def repair_entries_from_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill null airport and crew ids whose raw value in the notes now has a lookup match.

    Returns every entry that has notes, with its four ids after the repair and the number filled.
    """
    store = open_store(spark, source)
    entries_with_notes = store.read(ENTRY).filter(F.isnotnull("notes"))
    raw_values = entries_with_notes.select(
        "id",
        F.struct(*_NOTE_FIELDS_BY_ID_COLUMN).alias("stored"),
        *(
            noted_value("notes", label).alias(raw_column)
            for label, raw_column in _NOTE_FIELDS_BY_ID_COLUMN.values()
        ),
    )
    resolved = join_lookups(
        raw_values, *build_airport_lookups(store), *build_crew_lookups(store)
    )
    filled_flags = [
        (F.isnull(f"stored.{name}") & F.isnotnull(name)).cast("int")
        for name in _NOTE_FIELDS_BY_ID_COLUMN
    ]
    ids = [
        F.coalesce(f"stored.{name}", name).alias(name)
        for name in _NOTE_FIELDS_BY_ID_COLUMN
    ]
    repaired = materialize(
        resolved.select("id", *ids, sum(filled_flags).alias("filled")), "repaired"
    )
    changes = Changeset(store)
    changes.update_from(ENTRY, repaired.filter(F.col("filled") > 0).drop("filled"))
    changes.commit()
    return repaired


def relink_entries_to_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Relink entries with a missing or incorrect sheet id to the first sheet with the same key.

    Returns each affected entry with its problem type and whether a matching sheet was found.
    """
    store = open_store(spark, source)
    sheets = store.read(SHEET)
    entries = (
        store.read(ENTRY)
        .filter(F.isnotnull(SHEET_KEY))
        .select("id", SHEET_KEY, "logsheet_id")
    )
    sheet_lookup = sheets.select(
        F.col("id").alias("logsheet_id"), F.struct(SHEET_KEY).alias("sheet")
    )
    first_ids = deduplicate_sheet_keys(sheets).toDF(SHEET_KEY, "first_sheet_id")

    mismatched = join_lookups(entries, sheet_lookup).filter(
        ~F.col("sheet").eqNullSafe(F.struct(SHEET_KEY))
    )
    problem = (
        F.when(F.isnull("logsheet_id"), "unset")
        .when(F.isnull("sheet"), "dangling")
        .otherwise("other_key")
    )
    report = lookup_join(mismatched, first_ids, SHEET_KEY, keyed_like=entries).select(
        "id",
        problem.alias("problem"),
        F.col("logsheet_id").alias("old_logsheet_id"),
        F.coalesce("first_sheet_id", "logsheet_id").alias("logsheet_id"),
        F.isnotnull("first_sheet_id").alias("relinked"),
    )
    report = materialize(report, "relinked")
    changes = Changeset(store)
    changes.update_from(ENTRY, report.filter("relinked").select("id", "logsheet_id"))
    changes.commit()
    return report


def sync_schedules_from_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert schedules that are missing or differ from their entry, and return the upserted rows.

    Their local times are left null for post-processing to fill. Planned flights, which have no
    entry, are left unchanged.
    """
    store = open_store(spark, source)
    values = F.struct(*IMPLIED_COLUMNS)
    existing = (
        store.read(SCHEDULE)
        .withColumn("flight_time_decimal", nan_to_null("flight_time_decimal"))
        .select("id", values.alias("stored"))
    )
    outcome = F.when(F.isnull("stored"), "inserted").otherwise("updated")
    upserts = materialize(
        project_schedule(store.read(ENTRY))
        .join(existing, "id", "left")
        .filter(~values.eqNullSafe(F.col("stored")))
        .select("id", outcome.alias("outcome"), *IMPLIED_COLUMNS),
        "drifted",
    )
    is_new = F.col("outcome") == "inserted"
    changes = Changeset(store)
    changes.update_from(
        SCHEDULE, clear_local_times(upserts.filter(~is_new).drop("outcome"))
    )
    changes.append(SCHEDULE, upserts.filter(is_new))
    changes.commit()
    return upserts
