"""A compact Bloom filter for detecting new sheets without scanning the entry table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.bloom import FILTER_TYPES, build_filter, probe_filter
from airledger.plans.legs import scan_settled_legs
from airledger.schemas import ENTRY, SHEET_KEY, Table
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Changeset, Source, open_store

LOADED_KEY_FILTER = Table("loaded_key_filter", FILTER_TYPES)


def approx_loaded_key_screen(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    reuse_summary: bool = False,
) -> DataFrame:
    """Write a Bloom filter of loaded sheet keys and probe it with the keys of pre-cutoff legs.

    If ``maybe_loaded`` is false, the sheet is definitely new. Only the remaining sheets, which may
    be false positives, need to be checked against the entry table.

    Args:
        reuse_summary: reuse the stored filter; only valid if no load has run since it was written.
    """
    store = open_store(spark, source)
    if not (reuse_summary and store.has(LOADED_KEY_FILTER)):
        changes = Changeset(store)
        changes.replace(LOADED_KEY_FILTER, build_filter(store.read(ENTRY), SHEET_KEY))
        changes.commit()
    sheets = (
        scan_settled_legs(store, settings.cutoff)
        .filter(F.isnotnull(SHEET_KEY))
        .groupBy(SHEET_KEY)
        .agg(F.count("*").alias("legs"))
    )
    return probe_filter(
        sheets, SHEET_KEY, store.read(LOADED_KEY_FILTER), "maybe_loaded"
    )
