"""Read-only data quality checks. Each returns its findings as a DataFrame for review."""

from airledger.audits.continuity import (
    hobbs_continuity_breaks,
    leg_handover_breaks,
    missing_sheet_serials,
)
from airledger.audits.crew import (
    crew_double_bookings,
    pilot_identity_groups,
    suggest_pilot_matches,
)
from airledger.audits.lookups import (
    audit_lookup_conflicts,
    audit_orphan_airports,
    audit_unknown_aircraft,
    audit_unresolved_airports,
    lookup_miss_counts,
)
from airledger.audits.raw_log import (
    ambiguous_sheet_keys,
    duplicate_legs,
    flight_time_outliers,
    profile_raw_columns,
    sheets_straddling_cutoff,
)
from airledger.audits.stored import (
    audit_link_integrity,
    duplicate_entries,
    reconcile_sheets_with_entries,
    reconcile_source_with_target,
    roster_changes,
)

__all__ = [
    "ambiguous_sheet_keys",
    "audit_link_integrity",
    "audit_lookup_conflicts",
    "audit_orphan_airports",
    "audit_unknown_aircraft",
    "audit_unresolved_airports",
    "crew_double_bookings",
    "duplicate_entries",
    "duplicate_legs",
    "flight_time_outliers",
    "hobbs_continuity_breaks",
    "leg_handover_breaks",
    "lookup_miss_counts",
    "missing_sheet_serials",
    "pilot_identity_groups",
    "profile_raw_columns",
    "reconcile_sheets_with_entries",
    "reconcile_source_with_target",
    "roster_changes",
    "sheets_straddling_cutoff",
    "suggest_pilot_matches",
]
