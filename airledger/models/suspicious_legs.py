"""Rank legs by anomalies in their meter readings, times, fuel and load.

Each signal is a metric that varies little across an aircraft's valid legs. Its baseline is the
median and interdecile range, both of which are robust to the outliers being detected.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.legs import SHEET_KEY_COLUMNS, fuel_burn, passenger_count
from airledger.functions.numbers import is_finite, coalesce_zero
from airledger.functions.times import HOUR, seconds_between, time_of_day
from airledger.operators.joins import join_lookups
from airledger.operators.ordered import add_global_aggregates, sum_before
from airledger.schemas import RAW_LOG
from airledger.scratch import materialize
from airledger.sources import Source, open_tables

# Weight of the fleet prior in an aircraft's baseline, as a number of observations.
_FLEET_PRIOR_WEIGHT = 10
_DECILES = [0.1, 0.5, 0.9]
_PERCENTILE_ACCURACY = 100
# Interdecile range of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_STANDARD_PERSON_KG = 75


def score_suspicious_legs(
    spark: SparkSession, source: Source, *, review_beyond: float = 6.0
) -> DataFrame:
    """Score every raw leg against its aircraft's baseline, and rank the legs for review.

    ``review_rank`` 1 is the most suspicious, and ``main_signal`` is the most anomalous signal. An
    aircraft's baseline shifts smoothly from the fleet's to its own as its leg count grows. Null
    signals contribute 0, and a leg with an infinite reading gets an infinite score.

    Args:
        review_beyond: a leg ``needs_review`` if any signal's robust z-score exceeds this threshold.
    """
    signals = _signals()
    output_cols = [
        *SHEET_KEY_COLUMNS,
        "leg_date",
        "take_off_utc",
        "from_code",
        "to_code",
        "leg_hours",
    ]
    signal_cols = (
        value.cast("double").alias(name) for name, (value, _) in signals.items()
    )
    legs = open_tables(spark, source).read(RAW_LOG).select(*output_cols, *signal_cols)

    aircraft_stats = materialize(
        legs.groupBy("ac").agg(
            *(_decile_summary(name).alias(f"own_{name}") for name in signals)
        ),
        "norms",
    )
    fleet_stats = legs.agg(
        *(_decile_summary(name)["deciles"] for name in signals)
    ).first()
    z_scores = {
        name: _robust_z_score(name, fleet_deciles or [0.0] * len(_DECILES), min_scale)
        for (name, (_, min_scale)), fleet_deciles in zip(signals.items(), fleet_stats)
    }

    named_scores = (
        F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
        for name in signals
    )
    top_signal = F.greatest(*named_scores)
    # Use a heavy-tailed negative log-likelihood, so that several anomalous signals outrank one.
    anomaly_score = sum(2 * F.log(F.hypot(F.col(name), 1.0)) for name in signals)
    scored_df = (
        join_lookups(legs, aircraft_stats)
        .withColumns(z_scores)
        .select(
            *output_cols,
            anomaly_score.alias("score"),
            top_signal["name"].alias("main_signal"),
            (top_signal["size"] > review_beyond).alias("needs_review"),
        )
    )
    return _add_review_rank(materialize(scored_df, "scored-legs"))


def _signals() -> dict[str, tuple[Column, float]]:
    """Return each signal's expression and minimum scale, roughly its rounding precision."""
    hours = F.col("leg_hours")
    # Child counts are often left blank when zero, but adult count and cargo weight are required.
    occupants = F.when(F.isnotnull("adult"), passenger_count() + coalesce_zero("crew"))
    load_kg = occupants * _STANDARD_PERSON_KG + F.col("kg")
    seconds_outside_day = sum(
        F.abs(coalesce_zero(F.col(time_col) - time_of_day(time_col)))
        for time_col in ("take_off_utc", "land_utc")
    )
    return {
        "hours": (hours, 0.2),
        "meter_against_hours": (
            F.col("end_hobbs") - F.col("start_hobbs") - hours,
            0.05,
        ),
        "clock_against_hours": (
            seconds_between("take_off_utc", "land_utc") / HOUR - hours,
            0.05,
        ),
        "tach_against_hours": (F.col("tach_time") - hours, 0.1),
        "time_outside_day": (seconds_outside_day / HOUR, 2.0),
        "meter_reading": (F.col("start_hobbs"), 10.0),
        "fuel_per_hour": (F.try_divide(fuel_burn(), hours), 5.0),
        "empty_weight": (
            F.col("total_weight_kg") - F.col("fuel_depart") - load_kg,
            50.0,
        ),
        "load": (load_kg, 100.0),
    }


def _decile_summary(signal: str) -> Column:
    """Aggregate a signal's finite values into a count and approximate p10, p50 and p90."""
    finite_value = F.when(is_finite(signal), F.col(signal))
    deciles = F.percentile_approx(finite_value, _DECILES, _PERCENTILE_ACCURACY)
    return F.struct(F.count(finite_value).alias("values"), deciles.alias("deciles"))


def _robust_z_score(
    signal: str, fleet_deciles: list[float], min_scale: float
) -> Column:
    """Return a signal's absolute robust z-score against the blended aircraft and fleet baseline."""
    aircraft_stats = F.col(f"own_{signal}")
    weight = coalesce_zero(
        aircraft_stats["values"] / (aircraft_stats["values"] + _FLEET_PRIOR_WEIGHT)
    )
    p10, median, p90 = (
        weight * coalesce_zero(aircraft_stats["deciles"][i])
        + (1 - weight) * fleet_decile
        for i, fleet_decile in enumerate(fleet_deciles)
    )
    scale = F.greatest((p90 - p10) / _NORMAL_INTERDECILE_RANGE, F.lit(min_scale))
    # NaN can only come from arithmetic on infinite readings.
    return F.nanvl(
        coalesce_zero(F.abs(F.col(signal) - median) / scale), F.lit(math.inf)
    )


def _add_review_rank(scored_df: DataFrame) -> DataFrame:
    """Add ``review_rank``, which is one more than the number of legs with a higher score."""
    counts = scored_df.groupBy("score").count()
    cumulative_counts = add_global_aggregates(
        counts, [F.desc("score")], {"higher": sum_before("count")}
    )
    ranks = cumulative_counts.select(
        "score", (F.col("higher") + 1).alias("review_rank")
    )
    return join_lookups(scored_df, ranks).select("review_rank", *scored_df.columns)
