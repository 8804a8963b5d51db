"""Deduplication jobs for entries (by leg), sheets (by sheet key) and crew ids (by person)."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import nan_to_null, total
from airledger.jobs.steps import delete_entries, overwrite_roster
from airledger.operators.frames import union_all
from airledger.operators.joins import join_lookups, lookup_join
from airledger.plans.identities import map_retired_crew_ids
from airledger.plans.roster import explode_crew_members
from airledger.schemas import (
    DOUBLE,
    ENTRY,
    LINK,
    PILOT,
    ROSTER,
    SCHEDULE,
    SHEET,
    SHEET_KEY,
)
from airledger.scratch import materialize
from airledger.sources import Changeset, Source, open_store

_CREW_ID_COLUMNS = ["pilot_id", "copilot_id"]


def remove_duplicate_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the first entry of each leg, and delete its duplicates with their schedules and links.

    Entries are duplicates if they have the same non-null sheet key, date and take-off time.
    Returns every original entry with its leg's ``kept_id``, its schedule status and link counts.
    """
    store = open_store(spark, source)
    dedup_keys = [SHEET_KEY, "flight_date", "take_off_utc"]
    entries = store.read_columns(ENTRY, "id", *dedup_keys)
    links = store.read(LINK)
    duplicates = _find_duplicate_ids(entries, dedup_keys)
    changes = Changeset(store)
    deleted_links = delete_entries(changes, duplicates.select("id"))
    changes.commit()

    flagged_links = lookup_join(
        links, deleted_links.withColumn("deleted", F.lit(True)), LINK.columns
    )
    link_counts = (
        flagged_links.select(
            F.explode(F.array_distinct(F.array(*LINK.columns))).alias("id"), "deleted"
        )
        .groupBy("id")
        .agg(F.count("deleted"), F.count_if(F.isnull("deleted")))
        .toDF("id", "links_removed", "links_left")
    )
    scheduled = store.read_columns(SCHEDULE, "id").withColumn(
        "has_schedule", F.lit(True)
    )
    return (
        entries.join(duplicates, "id", "left")
        .selectExpr(
            "id", "coalesce(kept_id, id) AS kept_id", "kept_id IS NOT NULL AS removed"
        )
        .join(scheduled, "id", "left")
        .join(link_counts, "id", "left")
        .fillna({"has_schedule": False, "links_removed": 0, "links_left": 0})
    )


def merge_duplicate_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Merge sheets that share a key into the one with the lowest id, and reassign their entries.

    The retained sheet keeps its values, and missing ones are filled from its duplicates in id
    order. Totals are not summed, because the rows describe the same page. Returns all remaining
    sheets with their counts.
    """
    store = open_store(spark, source)
    sheets = store.read(SHEET)
    entries = store.read_columns(ENTRY, "logsheet_id")
    duplicates = _find_duplicate_ids(sheets, [SHEET_KEY])

    def first_non_null(name: str) -> Column:
        value = nan_to_null(name) if SHEET.types[name] == DOUBLE else F.col(name)
        return F.min_by(value, F.when(value.isNotNull(), F.col("id"))).alias(name)

    id_mapping = duplicates.union(duplicates.select("kept_id", "kept_id").distinct())
    merged = (
        sheets.join(id_mapping, "id")
        .groupBy("kept_id")
        .agg(*map(first_non_null, SHEET.columns[2:]))
    )
    changes = Changeset(store)
    changes.delete(SHEET, duplicates.select("id"))
    changes.update_from(SHEET, merged.withColumnRenamed("kept_id", "id"))
    changes.update(
        ENTRY, ["logsheet_id"], partial(_replace_ids, duplicates, ["logsheet_id"])
    )
    changes.commit()

    entry_counts = entries.groupBy(F.col("logsheet_id").alias("id")).count()
    counts = (
        entry_counts.join(duplicates, "id", "full")
        .groupBy(F.coalesce("kept_id", "id").alias("id"))
        .agg(
            F.count("kept_id").alias("removed_sheets"),
            total("count").alias("entries"),
            total(F.when(F.isnotnull("kept_id"), F.col("count"))).alias(
                "moved_entries"
            ),
        )
    )
    cleaned_doubles = {
        name: nan_to_null(name)
        for name, dtype in SHEET.types.items()
        if dtype == DOUBLE
    }
    remaining = store.read(SHEET).drop("created").withColumns(cleaned_doubles)
    return remaining.join(counts, "id", "left").fillna(0, counts.columns[1:])


def merge_crew_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Give each person one crew id across pilots, entries and schedules, and rebuild the roster.

    Each group from ``pilot_identity_groups`` is one person, whose canonical id is the group's first
    non-null crew id. Returns each remaining crew id with its flights, hours and duty days.
    """
    store = open_store(spark, source)
    entries = store.read_columns(ENTRY, *_CREW_ID_COLUMNS, "flight_hours_decimal")
    id_mapping = materialize(map_retired_crew_ids(store.read(PILOT)), "retired-ids")
    changes = Changeset(store)
    for table, columns in {
        PILOT: ["dev_id"],
        ENTRY: _CREW_ID_COLUMNS,
        SCHEDULE: _CREW_ID_COLUMNS,
    }.items():
        changes.update(table, columns, partial(_replace_ids, id_mapping, columns))
    overwrite_roster(changes)
    changes.commit()

    entries = _replace_ids(
        id_mapping,
        _CREW_ID_COLUMNS,
        entries.withColumn("was", F.struct(*_CREW_ID_COLUMNS)),
    )
    pilot_remapped, copilot_remapped = (
        (F.col(name) == F.col("crew_id")) & (F.col(name) != F.col(f"was.{name}"))
        for name in _CREW_ID_COLUMNS
    )
    one = F.lit(1)
    facts = union_all(
        [
            store.read(PILOT).select(F.col("dev_id").alias("crew_id")),
            id_mapping.select("crew_id", one.alias("retired_ids")),
            explode_crew_members(entries).select(
                "crew_id",
                one.alias("entries"),
                (pilot_remapped | copilot_remapped).cast("int").alias("moved_entries"),
                nan_to_null("flight_hours_decimal").alias("flight_hours"),
            ),
            explode_crew_members(store.read(SCHEDULE)).select(
                "crew_id", one.alias("schedules")
            ),
            store.read(ROSTER).select(
                F.col("pilot").alias("crew_id"), one.alias("duty_days")
            ),
        ]
    )
    metrics = (
        "retired_ids",
        "entries",
        "moved_entries",
        "schedules",
        "flight_hours",
        "duty_days",
    )
    valid_facts = facts.filter(F.isnotnull("crew_id"))
    return valid_facts.groupBy("crew_id").agg(
        *(total(name).alias(name) for name in metrics)
    )


def _find_duplicate_ids(rows: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Map each duplicate's ``id`` to the lowest id for its key (``kept_id``). Skips null keys."""
    keyed_rows = rows.select("id", *dedup_keys).dropna()
    groups = keyed_rows.groupBy(*dedup_keys).agg(
        F.min("id").alias("kept_id"), F.count("*").alias("rows")
    )
    duplicate_groups = materialize(groups.filter("rows > 1"), "duplicates")
    duplicates = lookup_join(keyed_rows, duplicate_groups, dedup_keys, "inner").filter(
        "id > kept_id"
    )
    return materialize(duplicates.select("id", "kept_id"), "duplicates")


def _replace_ids(
    replacements: DataFrame, columns: Sequence[str], rows: DataFrame
) -> DataFrame:
    """Remap the ids in ``columns`` using the (old id, new id) pairs in ``replacements``."""
    lookups = (replacements.toDF(name, f"_new_{name}") for name in columns)
    replaced = {name: F.coalesce(f"_new_{name}", name) for name in columns}
    return join_lookups(rows, *lookups).withColumns(replaced).select(rows.columns)
