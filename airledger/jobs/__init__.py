"""Jobs that modify the stored tables. Each publishes all of its changes in a single commit.

A ``Warehouse`` or ``Database`` source is modified in place. A Parquet directory path is treated as
read-only: the job writes modified copies of its tables to the shared directory.
"""

from airledger.jobs.corrections import apply_leg_corrections
from airledger.jobs.finish import (
    load_schedules_and_links,
    lock_and_verify_records,
    post_process_schedules,
    rebuild_duty_roster,
    resume_stopped_load,
    top_up_duty_roster,
)
from airledger.jobs.load import (
    incremental_load,
    load_deliveries,
    load_entries,
    load_sheets,
    run_load,
)
from airledger.jobs.merges import (
    merge_crew_identities,
    merge_duplicate_sheets,
    remove_duplicate_entries,
)
from airledger.jobs.reload import first_load_to_roster, full_refresh, successive_loads
from airledger.jobs.repair import (
    backfill_skipped_legs,
    delete_sheets,
    relink_entries_to_sheets,
    repair_entries_from_notes,
    sync_schedules_from_entries,
    upsert_sheet_totals,
)

__all__ = [
    "apply_leg_corrections",
    "backfill_skipped_legs",
    "delete_sheets",
    "first_load_to_roster",
    "full_refresh",
    "incremental_load",
    "load_deliveries",
    "load_entries",
    "load_schedules_and_links",
    "load_sheets",
    "lock_and_verify_records",
    "merge_crew_identities",
    "merge_duplicate_sheets",
    "post_process_schedules",
    "rebuild_duty_roster",
    "relink_entries_to_sheets",
    "remove_duplicate_entries",
    "repair_entries_from_notes",
    "resume_stopped_load",
    "run_load",
    "successive_loads",
    "sync_schedules_from_entries",
    "top_up_duty_roster",
    "upsert_sheet_totals",
]
