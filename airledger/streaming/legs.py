"""Streaming jobs that deduplicate incoming legs or load them as logbook entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.legs import SHEET_KEY_COLUMNS, row_hash
from airledger.jobs.steps import get_max_entry_id
from airledger.operators.frames import union_all
from airledger.operators.ids import assign_ids
from airledger.plans.entries import build_entries, resolve_legs
from airledger.plans.legs import is_accepted, new_legs, with_sheet_key
from airledger.plans.lookups import LEG_ID_COLUMNS
from airledger.schemas import (
    BINARY,
    ENTRY,
    RAW_LOG,
    REJECTED_LEG,
    SHEET,
    SHEET_KEY,
    STREAMED_ENTRY,
    Table,
)
from airledger.scratch import materialize, new_scratch_path
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Changeset, Tables
from airledger.streaming.feed import DEFAULT_STREAM, Feed, StreamSettings

UNIQUE_LEG = Table(
    "unique_leg", {**RAW_LOG.types, "fingerprint": BINARY}, partition_by="leg_date"
)

_STORED_ROWS_PER_BUCKET = 250_000


def stream_dedupe_legs(
    spark: SparkSession, folder: str, stream: StreamSettings = DEFAULT_STREAM
) -> DataFrame:
    """Append incoming legs, dropping exact duplicates regardless of how late they arrive.

    Batches are deduplicated against the target table, so no streaming state accumulates. A
    duplicate has the same date as its original, so only the batch's date partitions are read.
    """
    feed = Feed(spark, folder, stream)

    def append_unique_legs(changes: Changeset, batch_df: DataFrame) -> None:
        legs_df = batch_df.distinct().withColumn("fingerprint", row_hash(RAW_LOG.types))
        existing_df = feed.store.read_near(UNIQUE_LEG, batch_df)
        changes.append(
            UNIQUE_LEG, legs_df.join(existing_df, "fingerprint", "left_anti")
        )

    output_columns = [
        *SHEET_KEY_COLUMNS,
        "leg_date",
        "take_off_utc",
        "from_code",
        "to_code",
        "leg_hours",
    ]
    return feed.run(feed.read(RAW_LOG), UNIQUE_LEG, append_unique_legs).select(
        output_columns
    )


def stream_entry_load(
    spark: SparkSession,
    folder: str,
    stream: StreamSettings = DEFAULT_STREAM,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load incoming legs as entries and quarantine those missing a date, key or type.

    There is no settling delay. Sheets already in the stored entry table are skipped, but entries
    written by this stream don't mark a sheet as loaded, so its legs may span any number of batches.
    Each entry references the first stored sheet with its key, if any. The stored tables are read
    once, when the stream starts.
    """
    feed = Feed(spark, folder, stream)
    key_index = _SheetKeyIndex(feed.store)
    last_id = get_max_entry_id(Changeset(feed.store))

    def append_entries(changes: Changeset, batch_df: DataFrame) -> None:
        nonlocal last_id
        legs_df = with_sheet_key(batch_df)
        key_counts_df = materialize(legs_df.groupBy(SHEET_KEY).count(), "key-counts")
        stored_keys_df = key_index.of(key_counts_df.select(SHEET_KEY))
        new_legs_df = new_legs(
            legs_df, stored_keys_df.filter("is_loaded"), key_counts_df
        )
        numbered = assign_ids(
            resolve_legs(new_legs_df, feed.store, stored_keys_df),
            last_id,
            where=is_accepted(),
        )
        last_id += numbered.count
        entries_df = build_entries(
            numbered.rows.filter(is_accepted()), settings.creator_id
        )
        changes.append(STREAMED_ENTRY, entries_df)
        changes.append(REJECTED_LEG, numbered.rows.filter(~is_accepted()))

    result_df = feed.run(feed.read(RAW_LOG), STREAMED_ENTRY, append_entries)
    return result_df.select(
        "id", SHEET_KEY, "flight_date", "take_off_utc", *LEG_ID_COLUMNS, "notes"
    )


class _SheetKeyIndex:
    """Maps each stored sheet key to its lowest sheet ``id`` and ``is_loaded`` (has entries) flag.

    The index is written once, in hash buckets of a fixed target size, so a batch reads at most one
    bucket per key regardless of how much history is stored.
    """

    def __init__(self, tables: Tables) -> None:
        loaded_keys_df = tables.read(ENTRY).select(
            SHEET_KEY, F.lit(True).alias("is_loaded")
        )
        all_keys_df = union_all(
            [loaded_keys_df, tables.read_or_empty(SHEET).select(SHEET_KEY, "id")]
        )
        num_buckets = all_keys_df.count() // _STORED_ROWS_PER_BUCKET + 1
        self._bucket = F.pmod(F.hash(SHEET_KEY), F.lit(num_buckets))
        index_df = (
            all_keys_df.groupBy(SHEET_KEY)
            .agg(F.min("id").alias("id"), F.bool_or("is_loaded").alias("is_loaded"))
            .withColumn("bucket", self._bucket)
        )
        index_path = new_scratch_path(tables.spark, "stored-keys")
        index_df.repartition("bucket").write.partitionBy("bucket").parquet(index_path)
        self._keys = tables.spark.read.schema(index_df.schema).parquet(index_path)

    def of(self, keys_df: DataFrame) -> DataFrame:
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        ]
        candidates_df = self._keys.filter(F.col("bucket").isin(buckets))
        return materialize(
            candidates_df.join(keys_df, SHEET_KEY, "left_semi"), "stored-keys"
        )
