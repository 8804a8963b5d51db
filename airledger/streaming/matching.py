"""Streaming reconciliation of logbook entries against flight schedules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.operators.frames import union_all
from airledger.plans.schedules import project_schedule
from airledger.schemas import BIGINT, DATE, ENTRY, SCHEDULE, STRING, Table
from airledger.scratch import materialize
from airledger.sources import Changeset
from airledger.streaming.feed import DEFAULT_STREAM, Feed, StreamSettings

_COMPARED_COLUMNS = ["flight_date_lt", "etd_utc", "aircraft_id", "pilot_id"]
_COMPARED_SCHEMA = StructType([SCHEDULE.schema[name] for name in _COMPARED_COLUMNS])

SCHEDULE_MATCH = Table(
    "schedule_match",
    {
        "id": BIGINT,
        "outcome": STRING,
        "flight_date": DATE,
        "entry": _COMPARED_SCHEMA,
        "schedule": _COMPARED_SCHEMA,
    },
    key=("id",),
    partition_by="id",
    ids_per_partition=2**20,
)


def stream_entry_schedule_match(
    spark: SparkSession, folder: str, stream: StreamSettings = DEFAULT_STREAM
) -> DataFrame:
    """Track for each ID whether both its entry and schedule have arrived and whether they agree.

    A stream-stream outer join emits an unmatched row only after the watermark passes, and never
    revises it. Here the row is emitted immediately and updated when its match arrives. Unmatched
    rows are stored in the target table, so the query is stateless.
    """
    feed = Feed(spark, folder, stream)

    def reconcile_batch(changes: Changeset, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "arrivals")
        candidates_df = feed.store.read_near(SCHEDULE_MATCH, batch_df)
        existing_df = candidates_df.join(batch_df, "id", "left_semi").select(
            batch_df.columns
        )
        changes.delete(SCHEDULE_MATCH, existing_df.select("id"))
        changes.append(
            SCHEDULE_MATCH, _compute_match_outcomes(batch_df.unionByName(existing_df))
        )

    comparison_struct = F.struct(*_COMPARED_COLUMNS)
    combined_df = union_all(
        [
            project_schedule(feed.read(ENTRY)).select(
                "id", comparison_struct.alias("entry")
            ),
            feed.read(SCHEDULE).select("id", comparison_struct.alias("schedule")),
        ]
    )
    return feed.run(combined_df, SCHEDULE_MATCH, reconcile_batch).drop(
        "entry", "schedule"
    )


def _compute_match_outcomes(combined_df: DataFrame) -> DataFrame:
    entry = F.col("entry")
    schedule = F.col("schedule")
    outcome = (
        F.when(schedule.isNull(), "entry_only")
        .when(entry.isNull(), "schedule_only")
        .when(entry == schedule, "agrees")
        .otherwise("differs")
    )
    pairs_df = combined_df.groupBy("id").agg(
        F.max(entry).alias("entry"), F.max(schedule).alias("schedule")
    )
    flight_date = F.coalesce(entry, schedule)["flight_date_lt"]
    return pairs_df.withColumns({"outcome": outcome, "flight_date": flight_date})
