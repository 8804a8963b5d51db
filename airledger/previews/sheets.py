"""Previews of the sheets that the load would build and the sheet keys already loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import round_measure
from airledger.operators.frames import align_to_schema
from airledger.plans.legs import get_loaded_keys, scan_settled_legs
from airledger.plans.sheets import (
    ROLLUP_INPUTS,
    identify_sheets,
    new_sheets,
    rollup_sheets,
    sheet_totals,
)
from airledger.schemas import (
    AIRCRAFT,
    BIGINT,
    DATE,
    DOUBLE,
    ENTRY,
    INT,
    SHEET,
    SHEET_KEY,
    STRING,
    TIMESTAMP,
)
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Source, open_tables

# Full sheet schema of the operations system, in column order. The load populates only a subset.
FULL_SHEET_TYPES = {
    "id": BIGINT,
    "doc_img": STRING,
    "flight_date": DATE,
    "hobbs_start": DOUBLE,
    "hobbs_end": DOUBLE,
    "total_flight_hours_decimal": DOUBLE,
    "legs_start": BIGINT,
    "legs_end": BIGINT,
    "total_legs": BIGINT,
    "created": TIMESTAMP,
    "updated": TIMESTAMP,
    "is_verified": INT,
    "status": INT,
    "created_by_id": BIGINT,
    "updated_by_id": BIGINT,
    "verified_by_id": BIGINT,
    "raw_serial_number": STRING,
    SHEET_KEY: STRING,
    "aircraft_registration": STRING,
    "aircraft_id": BIGINT,
}


def build_all_sheets(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate all settled legs into sheets with the full schema and unrounded Hobbs readings."""
    tables = open_tables(spark, source)
    hours_col = "total_flight_hours_decimal"
    totals = rollup_sheets(scan_settled_legs(tables, settings.cutoff, *ROLLUP_INPUTS))
    sheets = identify_sheets(
        totals.withColumn(hours_col, round_measure(hours_col)), tables.read(AIRCRAFT)
    )
    return align_to_schema(sheets, FULL_SHEET_TYPES)


def preview_sheets(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    *,
    rows: int = 5
) -> DataFrame:
    """Return totals for the first ``rows`` sheets in key order, as a spot check before a load."""
    legs = scan_settled_legs(
        open_tables(spark, source), settings.cutoff, *ROLLUP_INPUTS
    )
    return sheet_totals(legs).orderBy(SHEET_KEY).limit(rows)


def pending_sheets(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sheets that the sheet job would append, without assigning ids or writing."""
    tables = open_tables(spark, source)
    legs = scan_settled_legs(tables, settings.cutoff, *ROLLUP_INPUTS)
    stored_keys = tables.read_columns(SHEET, SHEET_KEY)
    return new_sheets(sheet_totals(legs), tables.read(AIRCRAFT), stored_keys)


def loaded_keys_via_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return the keys of the sheets referenced by an entry's ``logsheet_id``.

    ``on_entry`` is false if no entry has the sheet key itself, so its legs would be loaded again.
    """
    tables = open_tables(spark, source)
    entries = tables.read(ENTRY)
    referenced_ids = entries.select(F.col("logsheet_id").alias("id")).distinct()
    sheet_keys = get_loaded_keys(
        tables.read(SHEET).join(referenced_ids, "id", "left_semi")
    )
    entry_keys = get_loaded_keys(entries).withColumn("on_entry", F.lit(True))
    return sheet_keys.join(entry_keys, SHEET_KEY, "left").fillna(False)
