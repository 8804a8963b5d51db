"""Select the raw legs to load and classify why the others are excluded."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.legs import sheet_key
from airledger.operators.joins import flag_new_keys, lookup_join
from airledger.operators.skew import can_broadcast
from airledger.plans.lookups import get_customers_with_flight_type
from airledger.schemas import RAW_LOG, SHEET_KEY
from airledger.scratch import materialize
from airledger.sources.tables import Tables

NO_DATE = "no_date"
UNSETTLED = "unsettled"
NO_SHEET_KEY = "no_sheet_key"
ALREADY_LOADED = "already_loaded"
NO_FLIGHT_TYPE = "no_flight_type"
ACCEPTED = "accepted"
VERDICTS = (NO_DATE, UNSETTLED, NO_SHEET_KEY, ALREADY_LOADED, NO_FLIGHT_TYPE, ACCEPTED)

# Legs with these verdicts cannot be loaded until they are corrected.
QUARANTINE_VERDICTS = (NO_DATE, NO_SHEET_KEY, NO_FLIGHT_TYPE)


def is_settled(cutoff: date) -> Column:
    """Return a predicate for legs dated before ``cutoff``. It is null if the date is null."""
    return F.col("leg_date") < cutoff


def with_sheet_key(legs: DataFrame) -> DataFrame:
    """Prepend the sheet key column, which is null if any of its components is null."""
    return legs.select(sheet_key().alias(SHEET_KEY), "*")


def leg_key(date_column: str) -> Column:
    """Return the composite key of a leg: sheet key, date and take-off time.

    The key is a struct, so joins match even when the take-off time is null on both sides.
    """
    return F.struct(SHEET_KEY, F.col(date_column).alias("day"), "take_off_utc")


def scan_settled_legs(tables: Tables, cutoff: date, *columns: str) -> DataFrame:
    """Read settled legs with their sheet key and the given ``columns`` (all by default).

    The cutoff filter is pushed down to the source.
    """
    return with_sheet_key(tables.read_where(RAW_LOG, is_settled(cutoff), *columns))


def filter_year(legs: DataFrame, year: int) -> DataFrame:
    """Filter legs by logbook year, which may differ from the year of the leg date."""
    return legs.filter(F.col("log_year") == year)


def get_loaded_keys(stored: DataFrame) -> DataFrame:
    """Return the distinct non-null sheet keys of a stored table."""
    return stored.select(SHEET_KEY).filter(F.isnotnull(SHEET_KEY)).distinct()


def new_legs(
    legs: DataFrame,
    loaded: DataFrame,
    key_counts: DataFrame | None = None,
    new_keys: DataFrame | None = None,
    *,
    read_once: bool = False,
) -> DataFrame:
    """Return the legs whose sheet key is null or not present in ``loaded``.

    New legs are detected per sheet because legs have no primary key. Once a sheet has an entry, its
    late-arriving legs are not considered new; ``jobs.backfill_skipped_legs`` handles those.

    For a large log, the result is materialized so downstream steps do not rescan the full history.

    Args:
        key_counts: the precomputed ``count`` of legs per sheet key, if available.
        new_keys: the keys in ``key_counts`` that are missing from ``loaded``, if available.
        read_once: skip materialization because only one step will read the result.
    """
    flagged = flag_new_keys(legs, loaded, SHEET_KEY, "_new", key_counts, new_keys)
    new_legs = flagged.filter("_new").drop("_new")
    return (
        new_legs
        if read_once or can_broadcast(legs)
        else materialize(new_legs, "new-legs", bulky=True)
    )


def load_verdict(
    has_flight_type: Column, is_new: Column | bool = True, cutoff: date | None = None
) -> Column:
    """Return the first reason to exclude a leg from a load, or ``ACCEPTED`` if there is none.

    Requires the sheet key column. Without a cutoff, all legs are treated as settled.
    """
    return (
        F.when(F.isnull("leg_date"), NO_DATE)
        .when(~is_settled(cutoff) if cutoff else F.lit(False), UNSETTLED)
        .when(F.isnull(SHEET_KEY), NO_SHEET_KEY)
        .when(~F.lit(is_new), ALREADY_LOADED)
        .when(~has_flight_type, NO_FLIGHT_TYPE)
        .otherwise(ACCEPTED)
    )


def is_accepted() -> Column:
    """Return a predicate for legs whose ``verdict`` column is ``ACCEPTED``."""
    return F.col("verdict") == ACCEPTED


def with_verdicts(
    legs: DataFrame, entries: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Add the load ``verdict`` column to legs of any date. Requires the sheet key column."""
    mapped_customers = get_customers_with_flight_type(customers).withColumn(
        "_typed", F.lit(True)
    )
    flagged = flag_new_keys(legs, entries, SHEET_KEY, "_new")
    return lookup_join(flagged, mapped_customers, "customer", keyed_like=legs).select(
        *legs.columns,
        load_verdict(F.isnotnull("_typed"), F.col("_new"), cutoff).alias("verdict"),
    )
