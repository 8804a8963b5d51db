"""Streaming jobs that incrementally update the duty roster and crew duty periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import floor_div, nan_to_null, total
from airledger.functions.times import DAY, HOUR, epoch_seconds
from airledger.operators.frames import union_all
from airledger.plans.roster import (
    DUTY_DAY_KEY,
    get_first_departure_per_day,
    explode_crew_members,
)
from airledger.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    ENTRY,
    INT,
    SCHEDULE,
    TIMESTAMP,
    Table,
)
from airledger.scratch import materialize
from airledger.sources import Changeset
from airledger.streaming.feed import DEFAULT_STREAM, Feed, StreamSettings

# A gap longer than this between consecutive take-offs starts a new duty period.
REST_SECONDS = 8 * HOUR

LIVE_ROSTER = Table(
    "live_roster",
    {
        "pilot": BIGINT,
        "duty_date": DATE,
        "schedule_id": BIGINT,
        "first_etd_lt": BIGINT,
        "base": BIGINT,
        "status": INT,
    },
    partition_by="duty_date",
)
DUTY_PERIOD = Table(
    "duty_period",
    {
        "crew_id": BIGINT,
        "first_take_off": TIMESTAMP,
        "last_take_off": TIMESTAMP,
        "entries": BIGINT,
        "flight_hours": DOUBLE,
        "filed_under": TIMESTAMP,
    },
    partition_by="filed_under",
)


def stream_duty_roster(
    spark: SparkSession, folder: str, stream: StreamSettings = DEFAULT_STREAM
) -> DataFrame:
    """Upsert each duty day's first departure from the schedule stream, including late data."""
    feed = Feed(spark, folder, stream)
    return feed.upsert(
        get_first_departure_per_day(feed.read(SCHEDULE)), LIVE_ROSTER, DUTY_DAY_KEY
    )


def stream_crew_duty_periods(
    spark: SparkSession, folder: str, stream: StreamSettings = DEFAULT_STREAM
) -> DataFrame:
    """Sessionize each crew member's take-offs into duty periods as entries arrive.

    A late entry can merge two periods written long ago. Spark's session windows can't retract
    rows, so each batch is instead merged with its crew members' stored periods and replaces the
    affected ones. Periods are partitioned by start date, except for the few longer than a day,
    which go in the null partition. A batch reads only that partition and the dates around its
    take-offs.
    """
    feed = Feed(spark, folder, stream)

    def merge_periods(changes: Changeset, batch_df: DataFrame) -> None:
        intervals_df = materialize(
            _aggregate_rest_slots(batch_df).withColumn("is_new", F.lit(True)), "spells"
        )
        candidates_df = feed.store.read_near(
            DUTY_PERIOD, _get_neighbour_partitions(intervals_df)
        )
        existing_df = candidates_df.join(
            intervals_df, "crew_id", "left_semi"
        ).withColumn("is_new", F.lit(False))
        affected_df = materialize(
            _filter_affected_periods(union_all([intervals_df, existing_df])), "spells"
        )
        replaced_df = affected_df.filter("NOT is_new")
        changes.delete(
            DUTY_PERIOD,
            replaced_df.select("crew_id", "first_take_off"),
            near=replaced_df,
        )
        duration = F.unix_seconds("last_take_off") - F.unix_seconds("first_take_off")
        partition_value = F.when(duration <= DAY, F.col("first_take_off"))
        changes.append(
            DUTY_PERIOD,
            _aggregate_duty_totals(affected_df, "period").withColumn(
                "filed_under", partition_value
            ),
        )

    take_offs_df = explode_crew_members(feed.read(ENTRY)).select(
        "crew_id",
        epoch_seconds("flight_date", "take_off_utc").alias("take_off"),
        nan_to_null("flight_hours_decimal").alias("flight_hours"),
    )
    periods_df = feed.run(
        take_offs_df.filter(F.isnotnull("take_off")), DUTY_PERIOD, merge_periods
    )
    return periods_df.drop("filed_under")


def _aggregate_rest_slots(take_offs_df: DataFrame) -> DataFrame:
    """Pre-aggregate take-offs into fixed time slots of ``REST_SECONDS``.

    Take-offs in one slot always belong to the same duty period. This leaves at most three rows per
    crew member per day for the downstream window functions.
    """
    take_off_ts = F.timestamp_seconds("take_off")
    intervals_df = take_offs_df.withColumns(
        {
            "slot": floor_div("take_off", REST_SECONDS),
            "first_take_off": take_off_ts,
            "last_take_off": take_off_ts,
            "entries": F.lit(1),
        }
    )
    return _aggregate_duty_totals(intervals_df, "slot")


def _get_neighbour_partitions(intervals_df: DataFrame) -> DataFrame:
    """Return the partitions that may hold a period within ``REST_SECONDS`` of an interval.

    These are the null partition and the dates from two days before its start to one day after.
    """
    start_seconds = F.unix_seconds("first_take_off")
    partition_values = [
        F.timestamp_seconds(start_seconds + offset * DAY) for offset in (-2, -1, 0, 1)
    ]
    return intervals_df.select(
        F.explode(F.array(F.lit(None), *partition_values)).alias("filed_under")
    )


def _filter_affected_periods(intervals_df: DataFrame) -> DataFrame:
    """Assign each interval a ``period`` number and keep the periods containing a new interval."""
    crew_window = Window.partitionBy("crew_id").orderBy("first_take_off", "is_new")
    previous_take_off = F.max("last_take_off").over(
        crew_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = F.unix_seconds("first_take_off") - F.unix_seconds(previous_take_off)
    return (
        intervals_df.withColumn("after_rest", gap_seconds > REST_SECONDS)
        .withColumn("period", F.count_if("after_rest").over(crew_window))
        .withColumn(
            "touched", F.max("is_new").over(Window.partitionBy("crew_id", "period"))
        )
        .filter("touched")
    )


def _aggregate_duty_totals(intervals_df: DataFrame, group_column: str) -> DataFrame:
    return (
        intervals_df.groupBy("crew_id", group_column)
        .agg(
            F.min("first_take_off").alias("first_take_off"),
            F.max("last_take_off").alias("last_take_off"),
            F.sum("entries").alias("entries"),
            total("flight_hours").alias("flight_hours"),
        )
        .drop(group_column)
    )
