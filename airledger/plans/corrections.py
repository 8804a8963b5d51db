"""Propagate leg corrections to stored entries, schedules and sheets.

Only values derived from a revised raw column are updated. Other stored values are preserved because
they may have been entered from paper records or corrected manually.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.notes import revised_notes
from airledger.functions.numbers import nan_to_null, coalesce_zero
from airledger.operators.joins import (
    join_lookups,
    lookup_join,
    materialize_for_size_stats,
)
from airledger.plans.entries import ENTRY_NAMES, build_entries
from airledger.plans.legs import leg_key
from airledger.plans.lookups import build_airport_lookups, build_crew_lookups
from airledger.plans.schedules import (
    complete_schedules,
    project_schedule,
    clear_local_times,
)
from airledger.plans.sheets import ROLLUP_INPUTS, sheet_totals
from airledger.schemas import CUSTOMER, DOUBLE, ENTRY, OPTIONAL_LEG_TYPES, SHEET_KEY
from airledger.sources.tables import Tables

# Maps each correctable entry column to its raw source column.
_RAW_INPUTS = {
    "flight_type_id": "customer",
    "pilot_id": "pic",
    "copilot_id": "sic",
    "departure_id": "from_code",
    "arrival_id": "to_code",
    **{
        name: raw
        for raw, name in ENTRY_NAMES.items()
        if raw not in ("fl_serial", "leg_date")
    },
    "is_refueled": "refuelling",
    **{name: name for name in OPTIONAL_LEG_TYPES if name != "take_off_utc"},
}
CARRIED_COLUMNS = [*_RAW_INPUTS, "notes"]

# Maps each correctable schedule column to the entry column it is copied from.
_ENTRY_INPUTS = {
    "eta_utc": "land_utc",
    "flight_time_decimal": "flight_hours_decimal",
    **{
        name: name
        for name in (
            "flight_type_id",
            "departure_id",
            "arrival_id",
            "pilot_id",
            "copilot_id",
        )
    },
    "notes": "notes",
}
# Maps each post-processed schedule column to the entry columns it is derived from.
_DERIVED_FROM = {
    "etd_lt": ["departure_id"],
    "eta_lt": ["arrival_id", "land_utc"],
    "base_id": ["departure_id"],
    "area_id": ["departure_id"],
}


def apply_entry_corrections(
    entries: DataFrame, corrected_legs: DataFrame, tables: Tables
) -> DataFrame:
    """Apply ``corrected_legs`` and return the modified entries with their ``changed`` column names.

    As in a load, a corrected name or code that fails to resolve produces a null id and a note. The
    stored flight type is preserved if the customer has no flight type or more than one.
    """
    unambiguous_types = (
        tables.read(CUSTOMER)
        .groupBy("customer")
        .agg(
            F.when(F.min("dev_id") == F.max("dev_id"), F.min("dev_id")).alias(
                "flight_type_id"
            )
        )
    )
    resolved = join_lookups(
        corrected_legs,
        unambiguous_types,
        *build_crew_lookups(tables),
        *build_airport_lookups(tables),
    )
    rebuilt = build_entries(resolved, 0, "leg", "revised").select(
        "leg", "revised", F.struct(*CARRIED_COLUMNS).alias("fresh")
    )
    stored = entries.withColumn("leg", leg_key("flight_date"))

    updates = {
        name: F.expr(f"if(array_contains(revised, '{raw}'), fresh.{name}, {name})")
        for name, raw in _RAW_INPUTS.items()
    }
    updates["flight_type_id"] = F.coalesce(updates["flight_type_id"], "flight_type_id")
    updates["notes"] = revised_notes("notes", "fresh.notes", "revised")

    def name_if_changed(name: str) -> Column:
        old, new = F.col(name), updates[name]
        if ENTRY.types[name] == DOUBLE:
            old, new = nan_to_null(old), nan_to_null(new)
        return F.when(~new.eqNullSafe(old), name)

    changed_columns = F.array_compact(F.array(*map(name_if_changed, updates)))
    old_hours = nan_to_null("flight_hours_decimal")
    return (
        lookup_join(stored, materialize_for_size_stats(rebuilt), "leg", "inner")
        .withColumns({**updates, "changed": changed_columns, "old_hours": old_hours})
        .filter(F.size("changed") > 0)
        .drop("leg", "revised", "fresh")
    )


def apply_schedule_corrections(
    schedules: DataFrame, entries: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the correctable schedule columns, updated from ``apply_entry_corrections`` output."""

    def update_if_changed(
        name: str, new: Column, old: Column, inputs: list[str]
    ) -> Column:
        return (
            F.when(F.arrays_overlap("changed", F.lit(inputs)), new)
            .otherwise(old)
            .alias(name)
        )

    projected = project_schedule(entries, "changed").select(
        "id", "changed", F.struct(*_ENTRY_INPUTS).alias("implied")
    )
    updated = schedules.join(projected, "id").withColumns(
        {
            name: update_if_changed(
                name, F.col(f"implied.{name}"), F.col(name), [source]
            )
            for name, source in _ENTRY_INPUTS.items()
        }
    )
    cleared = clear_local_times(updated.withColumn("stored", F.struct(*_DERIVED_FROM)))
    derived_columns = (
        update_if_changed(name, F.col(name), F.col(f"stored.{name}"), inputs)
        for name, inputs in _DERIVED_FROM.items()
    )
    return complete_schedules(cleared, airports).select(
        "id", *_ENTRY_INPUTS, *derived_columns
    )


def recompute_sheet_totals(
    sheets: DataFrame,
    sheet_keys: DataFrame,
    legs: DataFrame,
    current_versions: DataFrame,
) -> DataFrame:
    """Recompute totals for ``sheet_keys`` and return those that differ from the stored ``sheets``.

    Each of the settled ``legs`` is counted once, using its row in ``current_versions`` if present.
    Withdrawn legs are excluded. A stored date or meter reading is preserved if no remaining leg
    provides one.
    """
    projection = legs.select(
        SHEET_KEY, *ROLLUP_INPUTS, leg_key("leg_date").alias("leg")
    )
    sheet_legs = materialize_for_size_stats(
        lookup_join(projection, sheet_keys, SHEET_KEY, "left_semi")
    )
    unversioned = lookup_join(
        sheet_legs, current_versions.select("leg"), "leg", "left_anti"
    )
    versioned = lookup_join(
        current_versions.filter("NOT is_withdrawn"), sheet_keys, SHEET_KEY, "left_semi"
    )
    active_legs = unversioned.drop("leg").unionByName(
        versioned.select(SHEET_KEY, *ROLLUP_INPUTS)
    )
    totals = sheet_keys.join(sheet_totals(active_legs), SHEET_KEY, "left")
    totals = totals.select(SHEET_KEY, F.struct("*").alias("new"))

    min_max_columns = ("flight_date", "hobbs_start", "hobbs_end")
    sum_columns = ("total_flight_hours_decimal", "total_legs")
    updates = {name: F.coalesce(f"new.{name}", name) for name in min_max_columns}
    updates |= {name: coalesce_zero(f"new.{name}") for name in sum_columns}
    projection = [value.alias(name) for name, value in updates.items()]
    return (
        lookup_join(sheets, materialize_for_size_stats(totals), SHEET_KEY, "inner")
        .filter(F.struct(*projection) != F.struct(*updates))
        .select("id", *projection)
    )
