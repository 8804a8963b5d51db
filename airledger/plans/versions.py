"""Resolve the current state of legs that were resubmitted or withdrawn."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.legs import split_sheet_key
from airledger.functions.times import time_of_day
from airledger.operators.joins import lookup_join, materialize_for_size_stats
from airledger.plans.legs import is_settled, leg_key, with_sheet_key
from airledger.schemas import LEG_VERSION, RAW_LOG, SHEET_KEY
from airledger.sources.tables import Tables


def journalled_sendings(tables: Tables, cutoff: date) -> DataFrame:
    """Read settled submissions from the journal, with ``leg``, ``arrival`` and ``is_withdrawn``."""
    journal = tables.read_where(LEG_VERSION, is_settled(cutoff))
    return _with_leg_key(journal.withColumnRenamed("arrival_no", "arrival"))


def repeated_sendings(tables: Tables, cutoff: date) -> DataFrame:
    """Read all submissions of settled legs that appear more than once in the raw log.

    This is the raw-log counterpart of ``journalled_sendings``. The raw log has no withdrawals and
    must be in ingestion order. Duplicates are detected by leg key, so only those rows are read in
    full.
    """
    legs = _with_leg_key(tables.read_in_order(RAW_LOG).filter(is_settled(cutoff)))
    duplicate_keys = materialize_for_size_stats(
        legs.groupBy("leg").count().filter(F.col("count") > 1).select("leg")
    )
    return lookup_join(legs, duplicate_keys, "leg", "left_semi").withColumn(
        "is_withdrawn", F.lit(False)
    )


def get_current_versions(submissions: DataFrame) -> DataFrame:
    """Return the current raw values, ``is_withdrawn`` and ``revised`` column names per ``leg``.

    Versions are ordered by when they were first received, so replaying an old version does not
    revert a correction or a withdrawal. A new version reinstates a withdrawn leg.
    """
    is_withdrawn = F.col("is_withdrawn")
    arrival_order = F.when(is_withdrawn, F.max("arrival")).otherwise(F.min("arrival"))
    version_columns = ["is_withdrawn", SHEET_KEY, *RAW_LOG.columns]

    def name_if_revised(name: str) -> Column:
        # Wrap the value in a struct so that min and max do not ignore nulls.
        value = F.when(~is_withdrawn, F.struct(name))
        return F.when(F.min(value) != F.max(value), name)

    return (
        submissions.groupBy("leg", *version_columns)
        .agg(arrival_order.alias("arrival"))
        .groupBy("leg")
        .agg(
            F.max_by(F.struct(*version_columns), "arrival").alias("last"),
            F.array_compact(F.array(*map(name_if_revised, RAW_LOG.columns))).alias(
                "revised"
            ),
        )
        .select("leg", "last.*", "revised")
    )


def find_withdrawn_entries(
    entries: DataFrame, full_log: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ids of entries with no exact or partial key match in the raw log.

    An entry is only considered if it has a take-off time and the log has settled legs for its sheet
    and date, all of which also have a take-off time.

    Without a journal, a withdrawal can only be inferred from a missing leg, but most legs that
    appear missing are still present with one mistyped value. ``full_log`` is therefore searched for
    partial matches before an entry is treated as withdrawn. It must have the sheet key column and
    include undated, unsettled and null-key legs.
    """
    sheet_day_key = [SHEET_KEY, "flight_date"]
    settled_legs = full_log.filter(is_settled(cutoff)).select(
        SHEET_KEY, F.col("leg_date").alias("flight_date"), "take_off_utc"
    )
    eligible_days = (
        settled_legs.groupBy(sheet_day_key)
        .agg(F.every(F.isnotnull("take_off_utc")).alias("timed"))
        .filter("timed")
    )
    registration = split_sheet_key(SHEET_KEY)["aircraft_registration"]
    timed_entries = entries.filter(F.isnotnull("take_off_utc")).select(
        "id",
        *settled_legs.columns,
        _partial_key_hashes(registration, "raw_serial_number", "flight_date").alias(
            "traces"
        ),
    )
    unmatched = lookup_join(
        timed_entries,
        settled_legs.dropna().distinct(),
        settled_legs.columns,
        "left_anti",
    )
    candidates = materialize_for_size_stats(
        lookup_join(
            unmatched,
            eligible_days,
            sheet_day_key,
            "left_semi",
            keyed_like=timed_entries,
        )
    )

    candidate_hashes = candidates.select("id", F.explode("traces").alias("trace"))
    log_hashes = full_log.select(
        F.explode(_partial_key_hashes("ac", "fl_serial", "leg_date")).alias("trace")
    )
    matched_hashes = lookup_join(
        log_hashes, candidate_hashes.select("trace").distinct(), "trace", "left_semi"
    ).distinct()
    partial_matches = lookup_join(
        candidate_hashes, matched_hashes, "trace", "left_semi"
    )
    return candidates.join(partial_matches, "id", "left_anti").select("id")


def _with_leg_key(df: DataFrame) -> DataFrame:
    """Add the ``leg`` key, dropping rows with a null sheet key or take-off time."""
    keyed_df = with_sheet_key(df).dropna(subset=[SHEET_KEY, "take_off_utc"])
    return keyed_df.withColumn("leg", leg_key("leg_date"))


def _partial_key_hashes(
    registration: Column | str, serial_column: str, date_column: str
) -> Column:
    """Return an array of partial key hashes for typo-tolerant matching.

    At least one hash still matches if the date, year, registration or serial is mistyped.
    """
    take_off = time_of_day("take_off_utc")
    return F.array(
        F.xxhash64(SHEET_KEY, take_off),
        F.xxhash64(registration, date_column, take_off),
        F.xxhash64(serial_column, date_column, take_off, time_of_day("land_utc")),
    )
