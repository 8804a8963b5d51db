"""Reusable job steps. Each stages its changes in a changeset without committing them."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import raised_flag
from airledger.operators.frames import align_to_schema
from airledger.operators.ids import Batch, assign_ids, highest_id
from airledger.operators.joins import lookup_join
from airledger.plans.entries import build_entries, resolve_legs
from airledger.plans.legs import is_accepted
from airledger.plans.roster import ROSTER_INPUTS, build_duty_roster
from airledger.plans.schedules import (
    POST_PROCESSED_COLUMNS,
    POST_PROCESSING_INPUTS,
    complete_schedules,
    build_self_links,
    project_schedule,
)
from airledger.schemas import (
    ENTRY,
    FLIGHT_AIRPORT,
    LINK,
    REJECTED_LEG,
    ROSTER,
    SCHEDULE,
    SHEET,
    SHEET_KEY,
    STREAMED_ENTRY,
    WITHDRAWN_ENTRY,
    Table,
)
from airledger.scratch import materialize
from airledger.sources import Changeset

# Columns in other tables that reference each kind of id. New ids also start above these values, so
# that a dangling reference never resolves to an unrelated new row.
_SHEET_ID_REFERENCES = [
    (table, "logsheet_id") for table in (ENTRY, STREAMED_ENTRY, WITHDRAWN_ENTRY)
]
_ENTRY_ID_REFERENCES = [
    *((table, "id") for table in (SCHEDULE, STREAMED_ENTRY, WITHDRAWN_ENTRY)),
    *((LINK, column) for column in LINK.columns),
]

RECORD_FLAGS = {ENTRY: ["is_locked", "is_verified"], SHEET: ["is_verified"]}


def get_max_sheet_id(changes: Changeset) -> int:
    return _get_max_id(changes, SHEET, _SHEET_ID_REFERENCES)


def get_max_entry_id(changes: Changeset) -> int:
    return _get_max_id(changes, ENTRY, _ENTRY_ID_REFERENCES)


def _get_max_id(
    changes: Changeset, parent_table: Table, references: list[tuple[Table, str]]
) -> int:
    max_referenced_ids = (
        changes.highest(table, name)
        for table, name in references
        if changes.store.has(table)
    )
    return highest_id(changes.highest(parent_table, "id"), *max_referenced_ids)


def append_sheets(changes: Changeset, sheets: DataFrame) -> Batch:
    """Assign ids to new sheets and append them as unverified."""
    batch = assign_ids(sheets, after=get_max_sheet_id(changes))
    if batch.count:
        changes.append(SHEET, batch.rows.withColumn("is_verified", F.lit(0)))
    return batch


def append_entries(
    changes: Changeset,
    legs: DataFrame,
    creator_id: int,
    missing_columns: Iterable[str],
    leg_counts: DataFrame | None = None,
) -> Batch:
    """Append entries for keyed legs, each with a schedule and a link that share its id.

    Returns the resolved legs with their validation result. Rejected legs get no id and are
    excluded from the batch count.

    Args:
        missing_columns: optional columns absent from the legs' source, which are left unset.
        leg_counts: the ``count`` of legs per sheet key, if every key is known to have a sheet.
    """
    resolved = resolve_legs(
        legs, changes.store, changes.read(SHEET, "id", SHEET_KEY), leg_counts
    )
    batch = assign_ids(resolved, after=get_max_entry_id(changes), where=is_accepted())
    if batch.count:
        entries = build_entries(batch.rows.filter(is_accepted()), creator_id)
        changes.append(ENTRY, entries.drop(*missing_columns))
        changes.append(SCHEDULE, project_schedule(entries))
        changes.append(LINK, build_self_links(entries))
    return batch


def delete_entries(changes: Changeset, ids: DataFrame) -> DataFrame:
    """Delete entries by ``id``, cascading to their schedules and to links matching on either side.

    Returns the distinct deleted links.
    """
    links = changes.read(LINK)
    entry_links, schedule_links = (
        lookup_join(links, ids.toDF(join_key), join_key, "left_semi")
        for join_key in LINK.columns
    )
    deleted_links = materialize(
        entry_links.unionByName(schedule_links).distinct(), "deleted-links"
    )
    changes.delete(LINK, deleted_links)
    changes.delete(SCHEDULE, ids)
    changes.delete(ENTRY, ids)
    return deleted_links


def append_new_rejects(changes: Changeset, rejects: DataFrame) -> None:
    """Append the rejected legs that earlier runs have not already recorded."""
    rejects = align_to_schema(rejects, REJECTED_LEG.types)
    if changes.store.has(REJECTED_LEG):
        rejects = rejects.exceptAll(changes.store.read(REJECTED_LEG))
    changes.append(REJECTED_LEG, rejects)


def lock_and_verify(changes: Changeset) -> None:
    """Lock every entry, and mark every entry and sheet verified."""
    for table, flags in RECORD_FLAGS.items():
        changes.update(table, flags, partial(_with_flags_set, flags=flags))


def _with_flags_set(rows: DataFrame, flags: list[str]) -> DataFrame:
    return rows.withColumns({flag: raised_flag(flag) for flag in flags})


def overwrite_roster(changes: Changeset) -> None:
    """Overwrite the roster, including rows added by planners, with one built from the schedules."""
    changes.replace(ROSTER, build_duty_roster(changes.read(SCHEDULE, *ROSTER_INPUTS)))


def post_process(changes: Changeset) -> None:
    """Finalise a load: complete the schedules, set the flags and rebuild the roster."""
    transform = partial(complete_schedules, airports=changes.read(FLIGHT_AIRPORT))
    changes.update(
        SCHEDULE, POST_PROCESSED_COLUMNS, transform, using=POST_PROCESSING_INPUTS
    )
    lock_and_verify(changes)
    overwrite_roster(changes)
