"""Interval joins and sliding window counts in whole seconds, partitioned into time buckets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import floor_div
from airledger.operators.joins import shuffle_join

# Size of the time bucket that one window partition covers, in spans.
_SPANS_PER_BUCKET = 24


def find_overlapping_pairs(
    intervals: DataFrame, group_col: str, slot_seconds: int
) -> DataFrame:
    """Find pairs of overlapping intervals (``id``, ``start``, ``end``) within each group.

    Two intervals overlap when the later one starts inside the other. So each start is compared
    only with the intervals that cover its own time slot, and each pair is found exactly once.
    Set ``slot_seconds`` to roughly the typical interval length.

    Returns the group column, ``first_id`` (the lower ID), ``second_id`` and ``overlap_seconds``.
    """
    valid_intervals = intervals.filter(F.col("end") > F.col("start"))
    interval = F.struct("start", "id", "end")
    first_slot = floor_div("start", slot_seconds)
    last_slot = floor_div(F.col("end") - 1, slot_seconds)
    start_slots = valid_intervals.select(
        group_col, first_slot.alias("slot"), interval.alias("later")
    )
    covered_slots = valid_intervals.select(
        group_col,
        F.explode(F.sequence(first_slot, last_slot)).alias("slot"),
        interval.alias("earlier"),
    )
    return (
        shuffle_join(start_slots, covered_slots, [group_col, "slot"])
        .filter(
            (F.col("earlier") < F.col("later"))
            & (F.col("later.start") < F.col("earlier.end"))
        )
        .select(
            group_col,
            F.least("earlier.id", "later.id").alias("first_id"),
            F.greatest("earlier.id", "later.id").alias("second_id"),
            (F.least("earlier.end", "later.end") - F.col("later.start")).alias(
                "overlap_seconds"
            ),
        )
    )


def count_events_in_window(
    events: DataFrame, group_col: str, span_seconds: int
) -> DataFrame:
    """Count a group's ``events`` at each ``moment`` and in the span starting there (``in_span``).

    A span includes its start and excludes its end. Events are pre-aggregated per second, and each
    window partition holds one of a group's time buckets plus one span of lookahead.
    """
    bucket_seconds = span_seconds * _SPANS_PER_BUCKET
    event_bucket = floor_div("moment", bucket_seconds)
    first_bucket = floor_div(F.col("moment") - span_seconds + 1, bucket_seconds)
    window = Window.partitionBy(group_col, "stretch").orderBy("moment")
    # Two running totals take one pass each, whereas a sliding frame is re-summed for every row.
    total_at_end, total_at_start = (
        F.sum("events").over(window.rangeBetween(Window.unboundedPreceding, offset))
        for offset in (span_seconds - 1, 0)
    )
    return (
        events.groupBy(group_col, "moment")
        .agg(F.count("*").alias("events"))
        .withColumn("stretch", F.explode(F.sequence(first_bucket, event_bucket)))
        .withColumn("in_span", total_at_end - total_at_start + F.col("events"))
        .filter(F.col("stretch") == event_bucket)
        .drop("stretch")
    )
