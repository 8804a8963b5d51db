"""Read-only previews of the data at each stage of the load."""

from airledger.previews.legs import (
    legs_with_known_crew,
    new_legs_against_export,
    normalize_block_times,
    pending_entries,
    resolve_leg_ids,
    unresolved_leg_notes,
    year_legs_newest_first,
)
from airledger.previews.schedules import pending_local_times, rank_crew_departures
from airledger.previews.sheets import (
    build_all_sheets,
    loaded_keys_via_sheet,
    pending_sheets,
    preview_sheets,
)

__all__ = [
    "build_all_sheets",
    "legs_with_known_crew",
    "loaded_keys_via_sheet",
    "new_legs_against_export",
    "normalize_block_times",
    "pending_entries",
    "pending_local_times",
    "pending_sheets",
    "preview_sheets",
    "rank_crew_departures",
    "resolve_leg_ids",
    "unresolved_leg_notes",
    "year_legs_newest_first",
]
