"""The load: raw legs to sheets, entries, schedules, links and roster, in one commit."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import total
from airledger.jobs.intake import read_extract
from airledger.jobs.steps import (
    append_entries,
    append_sheets,
    append_new_rejects,
    post_process,
)
from airledger.operators.skew import can_broadcast
from airledger.plans.entries import has_short_lists
from airledger.plans.legs import is_accepted, new_legs, scan_settled_legs
from airledger.plans.sheets import (
    HAS_ENTRY,
    ROLLUP_INPUTS,
    SHEET_COLUMNS,
    new_sheets,
    sheet_census,
)
from airledger.previews.dry_run import count_pending, dry_run_counts
from airledger.reports import sheet_load_status
from airledger.schemas import (
    AIRCRAFT,
    AIRPORT,
    CUSTOMER,
    ENTRY,
    FLIGHT_AIRPORT,
    LINK,
    LOADED_TABLES,
    PILOT,
    RAW_LOG,
    REJECTED_LEG,
    SCHEDULE,
    SHEET,
    SHEET_KEY,
    Table,
)
from airledger.scratch import materialize
from airledger.session import default_settings, run_concurrently
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Changeset, Frames, Source, Store, Tables, open_store

log = logging.getLogger(__name__)

_ENTRY_INPUT_TABLES = (
    AIRCRAFT,
    CUSTOMER,
    PILOT,
    AIRPORT,
    FLIGHT_AIRPORT,
    SHEET,
    ENTRY,
    SCHEDULE,
    LINK,
)
# Legs are slow to sort and write for their size. In Spark's tasks of 64 MB, most cores would wait
# for the last few.
_LOAD_SPARK_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a run: the rows it added per table or, for a dry run, what it found."""

    status: str
    run_time: datetime
    counts: dict[str, int]


class _SourceBatch(NamedTuple):
    """Settled legs, and the optional columns that their source lacks."""

    legs: DataFrame
    undelivered: frozenset[str]


def run_load(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    dry_run: bool = False,
    full_refresh: bool = False,
    from_extract: bool = False,
) -> LoadReport:
    """Run the whole load and report the rows it added to each table.

    The sheet job goes first, so that entries can point to their new sheets. All tables change in
    one commit: a run that fails or is stopped changes nothing, and is simply started again. A
    large raw log is read twice: to total its sheets, and to pick out the new legs.

    Args:
        dry_run: only count what would be loaded, and write nothing.
        full_refresh: discard and reload all entries, schedules and links, and add no sheets.
        from_extract: take the legs from ``extract_settled_legs`` instead of the raw log.
    """
    store = open_store(spark, source)
    changes = Changeset(store)
    try:
        _validate_input_schemas(store, (RAW_LOG, *_ENTRY_INPUT_TABLES))
        if dry_run:
            status, counts = "dry_run", _get_pending_counts(
                store, settings, full_refresh, from_extract
            )
        else:
            delivery = _read_source_batch(store, settings, from_extract)
            with default_settings(spark, _LOAD_SPARK_CONF):
                _plan_load(changes, delivery, settings, full_refresh)
            commit = changes.commit()
            written = (*LOADED_TABLES, REJECTED_LEG)
            status, counts = "success", {
                table.name: commit.count(table) for table in written
            }
    except Exception:
        log.error("The load for %s failed", settings.run_date)
        raise
    log.info("The load for %s ended with %s: %s", settings.run_date, status, counts)
    return LoadReport(status, changes.run_time, counts)


def incremental_load(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the whole load, and return how far each sheet key has got in the final tables."""
    store = open_store(spark, source)
    run_load(spark, store, settings)
    return sheet_load_status(spark, store)


def load_sheets(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    from_extract: bool = False,
) -> DataFrame:
    """Roll settled legs up into sheets, append those not stored yet, and return them."""
    store = open_store(spark, source)
    changes = Changeset(store)
    _add_sheets(
        changes,
        sheet_census(_read_settled_legs(store, settings, from_extract, *ROLLUP_INPUTS)),
    )
    return changes.commit().rows(SHEET).select("id", *SHEET_COLUMNS)


def load_entries(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    from_extract: bool = False,
) -> DataFrame:
    """Append entries, schedules and links for the legs of new sheets, and return the entries.

    Legs without a sheet key or a flight type are kept as rejects. Post-processing follows unless
    no leg was new.
    """
    store = open_store(spark, source)
    return _load_entries(
        store, [_read_source_batch(store, settings, from_extract)], settings
    )


def load_deliveries(
    spark: SparkSession,
    source: Source,
    deliveries: Sequence[DataFrame],
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """``load_entries`` for several deliveries of legs, in order, instead of the raw log.

    Each may have its columns in any order, lack optional ones and carry unknown ones. If one lacks
    a required column, none is loaded.
    """
    settled = [
        _read_source_batch(Frames(spark, {RAW_LOG: legs}), settings, False)
        for legs in deliveries
    ]
    return _load_entries(open_store(spark, source), settled, settings)


def _get_pending_counts(
    store: Store, settings: RunSettings, full_refresh: bool, from_extract: bool
) -> dict[str, int]:
    if from_extract:
        legs = read_extract(store, settings.cutoff)
        return (
            count_pending(store, legs, settings.cutoff, full_refresh).first().asDict()
        )
    return (
        dry_run_counts(store.spark, store, settings, full_refresh=full_refresh)
        .first()
        .asDict()
    )


def _plan_load(
    changes: Changeset,
    delivery: _SourceBatch,
    settings: RunSettings,
    full_refresh: bool,
) -> None:
    census = None
    if full_refresh:
        for table in (LINK, SCHEDULE, ENTRY):
            changes.clear(table)
    else:
        census = _compute_sheet_stats(changes, delivery.legs)
        _add_sheets(changes, census)
    if _add_entries(changes, delivery, settings, census) or full_refresh:
        post_process(changes)


def _compute_sheet_stats(changes: Changeset, legs: DataFrame) -> DataFrame:
    """The legs' sheet census. That of a large log is written down, and tells what is stored."""
    if can_broadcast(legs):
        return sheet_census(legs)
    sheets = changes.read(SHEET, "id", SHEET_KEY)
    entries = changes.read(ENTRY, SHEET_KEY)
    return materialize(
        sheet_census(legs, has_sheet=sheets, has_entry=entries), "sheet-census"
    )


def _load_entries(
    store: Store, deliveries: list[_SourceBatch], settings: RunSettings
) -> DataFrame:
    _validate_input_schemas(store, _ENTRY_INPUT_TABLES)
    changes = Changeset(store)
    had_new_legs = [
        _add_entries(changes, delivery, settings) for delivery in deliveries
    ]
    if any(had_new_legs):
        post_process(changes)
    return changes.commit().rows(ENTRY).drop("created", "is_locked", "is_verified")


def _validate_input_schemas(store: Store, tables: Sequence[Table]) -> None:
    """Fail on a missing or mistyped column before any work is done."""
    run_concurrently(store.spark, [partial(store.check, table) for table in tables])


def _read_settled_legs(
    tables: Tables, settings: RunSettings, from_extract: bool, *columns: str
) -> DataFrame:
    if from_extract:
        return read_extract(tables, settings.cutoff)
    return scan_settled_legs(tables, settings.cutoff, *columns)


def _read_source_batch(
    tables: Tables, settings: RunSettings, from_extract: bool
) -> _SourceBatch:
    return _SourceBatch(
        _read_settled_legs(tables, settings, from_extract),
        tables.absent_columns(RAW_LOG),
    )


def _add_sheets(changes: Changeset, census: DataFrame) -> None:
    stored = changes.read(SHEET, "id", SHEET_KEY)
    batch = append_sheets(changes, new_sheets(census, changes.read(AIRCRAFT), stored))
    log.info("Sheets: %d existing, %d new", stored.count(), batch.count)


def _add_entries(
    changes: Changeset,
    delivery: _SourceBatch,
    settings: RunSettings,
    census: DataFrame | None = None,
) -> bool:
    """Add the entries and rejects of new legs, and tell whether any keyed leg was new."""
    read_once = census is not None and has_short_lists(changes.store)
    loaded = changes.read(ENTRY, SHEET_KEY)
    new_keys = _get_new_key_counts(census)
    new = new_legs(delivery.legs, loaded, census, new_keys, read_once=read_once)
    if new_keys is None:
        # Lookups can multiply a leg, so each gets a number by which it is counted once.
        new = new.withColumn("leg", F.monotonically_increasing_id())
        batch = append_entries(
            changes, new, settings.creator_id, delivery.undelivered, census
        )
        new_count = (
            batch.rows.filter(F.isnotnull(SHEET_KEY)).select("leg").distinct().count()
        )
    else:
        batch = append_entries(
            changes, new, settings.creator_id, delivery.undelivered, new_keys
        )
        new_count = (
            new_keys.filter(F.isnotnull(SHEET_KEY)).agg(total("count")).first()[0]
        )
    append_new_rejects(changes, batch.rows.filter(~is_accepted()))
    log.info(
        "%d new legs give %d entries and as many schedules and links",
        new_count,
        batch.count,
    )
    return new_count > 0


def _get_new_key_counts(census: DataFrame | None) -> DataFrame | None:
    """The ``count`` of legs per sheet key that has no entry; None if the census does not tell."""
    if census is None or HAS_ENTRY not in census.columns:
        return None
    return materialize(
        census.filter(~F.col(HAS_ENTRY)).select(SHEET_KEY, "count"), "new-keys"
    )
