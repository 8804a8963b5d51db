"""Load status per sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import nan_to_null, total
from airledger.plans.schedules import get_linked_ids
from airledger.schemas import ENTRY, LINK, SCHEDULE, SHEET, SHEET_KEY
from airledger.sources import Source, open_tables


def sheet_load_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count sheets and entries per sheet key, with locked, scheduled and linked entry counts."""
    tables = open_tables(spark, source)
    schedules = tables.read(SCHEDULE).select("id", F.isnotnull("etd_lt").alias("timed"))
    linked_ids = get_linked_ids(tables.read(LINK)).withColumn("linked", F.lit(True))
    per_sheet = (
        tables.read(ENTRY)
        .join(schedules, "id", "left")
        .join(linked_ids, "id", "left")
        .groupBy(F.col("logsheet_id").alias("id"))
        .agg(
            F.count("*").alias("entries"),
            F.sum(nan_to_null("flight_hours_decimal")).alias("entry_hours"),
            F.count_if(F.col("is_locked") == 1).alias("locked_entries"),
            F.count("timed").alias("scheduled_entries"),
            F.count_if("timed").alias("timed_entries"),
            F.count("linked").alias("linked_entries"),
        )
    )
    return (
        tables.read(SHEET)
        .filter(F.isnotnull(SHEET_KEY))
        .join(per_sheet, "id", "left")
        .groupBy(SHEET_KEY)
        .agg(
            F.count("*").alias("sheets"),
            F.count_if(F.col("is_verified") == 1).alias("verified_sheets"),
            *(total(name).alias(name) for name in per_sheet.columns[1:]),
        )
    )
