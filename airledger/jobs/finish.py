"""Standalone jobs for the later load stages: schedules, links, flags and roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import raised_flag
from airledger.functions.times import format_duration
from airledger.jobs.steps import (
    RECORD_FLAGS,
    lock_and_verify,
    overwrite_roster,
    post_process,
)
from airledger.operators.frames import union_all
from airledger.plans.entries import filter_latest_batch
from airledger.plans.roster import ROSTER_COLUMNS, find_new_duty_days
from airledger.plans.schedules import (
    IMPLIED_COLUMNS,
    get_linked_ids,
    build_self_links,
    project_schedule,
)
from airledger.schemas import ENTRY, LINK, ROSTER, SCHEDULE, SHEET, Table
from airledger.scratch import materialize
from airledger.sources import Changeset, Source, open_store


def load_schedules_and_links(spark: SparkSession, source: Source) -> DataFrame:
    """Append a schedule and a link for each unscheduled entry from the latest load date.

    Returns the new schedules, with their UTC times also formatted as strings.
    """
    store = open_store(spark, source)
    candidate_schedules = project_schedule(filter_latest_batch(store.read(ENTRY)))
    new_schedules = materialize(
        candidate_schedules.join(store.read(SCHEDULE), "id", "left_anti"), "schedules"
    )
    unlinked_schedules = new_schedules.join(
        get_linked_ids(store.read(LINK)), "id", "left_anti"
    )
    changes = Changeset(store)
    changes.append(SCHEDULE, new_schedules)
    changes.append(LINK, build_self_links(unlinked_schedules))
    time_cols = IMPLIED_COLUMNS[:3]
    other_cols = IMPLIED_COLUMNS[3:]
    formatted_time_cols = [
        format_duration(f"{prefix}_utc").alias(f"{prefix}_text")
        for prefix in ("etd", "eta")
    ]
    return (
        changes.commit()
        .rows(SCHEDULE)
        .select("id", *time_cols, *formatted_time_cols, *other_cols)
    )


def post_process_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Populate local times, base, area and status, set the flags and rebuild the roster.

    Returns all schedules after the update.
    """
    store = open_store(spark, source)
    changes = Changeset(store)
    post_process(changes)
    changes.commit()
    return store.read(SCHEDULE)


def lock_and_verify_records(spark: SparkSession, source: Source) -> DataFrame:
    """Lock all entries and verify all entries and sheets; return each record's updated flags."""
    store = open_store(spark, source)

    def build_flag_report(record_kind: str, table: Table) -> DataFrame:
        flags = RECORD_FLAGS[table]
        updated_flags = [raised_flag(flag).alias(flag) for flag in flags]
        is_changed = F.struct(*updated_flags) != F.struct(*flags)
        return store.read(table).select(
            F.lit(record_kind).alias("record_kind"),
            "id",
            *updated_flags,
            is_changed.alias("changed"),
        )

    report = union_all(
        [build_flag_report("entry", ENTRY), build_flag_report("sheet", SHEET)]
    )
    changes = Changeset(store)
    lock_and_verify(changes)
    changes.commit()
    return report


def rebuild_duty_roster(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite the roster with one row per crew member and duty day, and return it."""
    changes = Changeset(open_store(spark, source))
    overwrite_roster(changes)
    return changes.commit().rows(ROSTER).select(ROSTER_COLUMNS)


def top_up_duty_roster(spark: SparkSession, source: Source) -> DataFrame:
    """Append missing duty days to the roster and return them. Planners' rows are preserved."""
    store = open_store(spark, source)
    changes = Changeset(store)
    changes.append(ROSTER, find_new_duty_days(store.read(SCHEDULE), store.read(ROSTER)))
    return changes.commit().rows(ROSTER).select(ROSTER_COLUMNS)


def resume_stopped_load(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill missing schedules and links for all entries, then post-process.

    Recovers from a partial load by a loader that commits per table and stopped after the entries.
    Returns the entries that were missing either, with their schedule's final times and base.
    """
    store = open_store(spark, source)
    scheduled_ids = store.read(SCHEDULE).select(
        "id", F.lit(False).alias("schedule_added")
    )
    linked_ids = get_linked_ids(store.read(LINK)).withColumn("link_added", F.lit(False))
    incomplete_entries = materialize(
        store.read(ENTRY)
        .select("id")
        .join(scheduled_ids, "id", "left")
        .join(linked_ids, "id", "left")
        .fillna(True)
        .filter(F.col("schedule_added") | F.col("link_added")),
        "unfinished",
    )
    unscheduled_entries = store.read(ENTRY).join(
        incomplete_entries.filter("schedule_added"), "id", "left_semi"
    )
    changes = Changeset(store)
    changes.append(SCHEDULE, project_schedule(unscheduled_entries))
    changes.append(LINK, build_self_links(incomplete_entries.filter("link_added")))
    post_process(changes)
    changes.commit()
    output_cols = [
        "id",
        "flight_date_lt",
        "etd_utc",
        "eta_utc",
        "etd_lt",
        "eta_lt",
        "base_id",
    ]
    return incomplete_entries.join(store.read(SCHEDULE).select(output_cols), "id")
