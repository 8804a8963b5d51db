"""Tests for model accuracy on held-out data and for edge-case handling."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger import models
from airledger.schemas import CUSTOMER, ENTRY, RAW_LOG
from airledger.sources import Frames, ParquetFolder
from tests.logbooks import march, write_logbook
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_records,
    run_sql,
    collect_tuples,
)

TRAINING_HOURS_SQL = """
SELECT flight_hours_decimal AS hours FROM logbook_entry
WHERE flight_date < DATE '2024-09-16' AND isfinite(hours) AND hours > 0 AND hours <= 24
"""
TRAINING_TYPES_SQL = """
SELECT kind FROM raw_flight_log
JOIN (SELECT customer, min(dev_id) AS kind FROM flight_customer GROUP BY ALL) USING (customer)
WHERE kind IS NOT NULL AND leg_date < DATE '2025-02-01'
"""


def test_predicted_hours_beat_training_median_baseline(spark, sample):
    train_hours = run_sql(sample, TRAINING_HOURS_SQL)["hours"].to_numpy()
    result = models.predict_leg_hours(spark, sample).toPandas()
    assert (
        len(result) + len(train_hours)
        == ParquetFolder(spark, sample).read(ENTRY).count()
    )
    mae = (result.actual_hours - result.predicted_hours).abs().mean()
    assert mae < 0.6 * (result.actual_hours - np.median(train_hours)).abs().mean()


def test_hours_prediction_handles_edge_cases_without_target_leakage(
    spark, awkward, as_if_large
):
    result = models.predict_leg_hours(spark, awkward, train_before=march(10))
    assert all(0 < hours <= 24 for hours in collect_column(result, "predicted_hours"))
    masked_hours = F.when(
        F.col("flight_date") < march(10), F.col("flight_hours_decimal")
    ).otherwise(9.0)
    entries = (
        ParquetFolder(spark, awkward)
        .read(ENTRY)
        .withColumn("flight_hours_decimal", masked_hours)
    )
    masked_result = models.predict_leg_hours(
        spark, Frames(spark, {ENTRY: entries}), train_before=march(10)
    )
    assert_same_rows(masked_result.drop("actual_hours"), result.drop("actual_hours"))


def test_predicted_types_beat_majority_class_baseline(spark, sample):
    train_counts = Counter(run_sql(sample, TRAINING_TYPES_SQL)["kind"].to_pylist())
    result = collect_tuples(
        models.predict_flight_type(spark, sample), "actual_type", "predicted_type"
    )
    assert (
        len(result) + train_counts.total()
        == ParquetFolder(spark, sample).read(RAW_LOG).count()
    )
    assert {predicted for _, predicted in result} <= set(train_counts)
    labeled = [
        (actual, predicted) for actual, predicted in result if actual is not None
    ]
    [(majority_class, _)] = train_counts.most_common(1)
    gain = sum(
        (actual == predicted) - (actual == majority_class)
        for actual, predicted in labeled
    )
    assert gain / len(labeled) > 0.4


def test_type_prediction_handles_edge_cases_without_customer_leakage(spark, awkward):
    tables = ParquetFolder(spark, awkward)
    result = models.predict_flight_type(spark, tables).drop("customer", "actual_type")
    assert set(collect_column(result, "predicted_type")) <= set(
        run_sql(awkward, TRAINING_TYPES_SQL)["kind"].to_pylist()
    )
    masked_customer = F.when(F.col("leg_date") < date(2025, 2, 1), F.col("customer"))
    legs = tables.read(RAW_LOG).withColumn("customer", masked_customer).repartition(3)
    masked_tables = Frames(spark, {RAW_LOG: legs, CUSTOMER: tables.read(CUSTOMER)})
    assert_same_rows(
        models.predict_flight_type(spark, masked_tables).select(result.columns), result
    )


def test_type_prediction_handles_zero_or_one_training_class(spark, worked):
    assert set(
        collect_column(models.predict_flight_type(spark, worked), "predicted_type")
    ) == {None}
    result = models.predict_flight_type(spark, worked, train_before=march(2))
    assert collect_column(result, "predicted_type") == [1] * 4


@pytest.mark.parametrize("logbook", ["sample", "awkward"])
def test_forecast_covers_every_airport_and_day_and_beats_seasonal_naive(
    spark, request, logbook
):
    source_dir = request.getfixturevalue(logbook)
    start_date = date(2025, 2, 26)
    legs = (
        ParquetFolder(spark, source_dir)
        .read(RAW_LOG)
        .select("from_code", "leg_date")
        .dropna()
    )
    departures = Counter(collect_tuples(legs))
    codes = sorted({code for code, day in departures if day < start_date})
    days = [start_date + timedelta(offset) for offset in range(14)]
    result = collect_tuples(models.forecast_airport_departures(spark, source_dir))
    assert [row[:3] for row in result] == [
        (c, day, departures[c, day]) for c in codes for day in days
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in result)
    if logbook == "sample":
        last_week = {
            day: start_date - timedelta(7 - offset % 7)
            for offset, day in enumerate(days)
        }
        naive_sse = sum(
            (actual - departures[code, last_week[day]]) ** 2
            for code, day, actual, _ in result
        )
        assert (
            sum((actual - forecast) ** 2 for *_, actual, forecast in result)
            < 0.6 * naive_sse
        )


def test_usage_clusters_are_compact_and_converged(spark, sample):
    result = models.cluster_aircraft_usage(spark, sample).toPandas()
    features = result[["entries", "mean_hours", "mean_cargo"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result.usage_group).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.usage_group]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * (scaled_features.to_numpy() ** 2).sum()


def test_identical_aircraft_share_a_cluster_with_fewer_points_than_clusters(
    spark, tmp_path
):
    entries = [
        {
            "id": id_,
            "aircraft_id": aircraft,
            "flight_hours_decimal": hours,
            "cargo_kg": math.nan,
        }
        for id_, (aircraft, hours) in enumerate(
            [(1, 2.0), (2, 2.0), (3, None), (None, 1.0)]
        )
    ]
    source_dir = write_logbook(tmp_path, {ENTRY: entries})
    first, second, third = collect_tuples(
        models.cluster_aircraft_usage(spark, source_dir)
    )
    assert (first[:4], third[:4]) == ((1, 1, 2.0, 0.0), (3, 1, 0.0, 0.0))
    assert first[4] == second[4] != third[4]


def test_injected_anomalies_rank_first_and_report_main_signal(spark, tmp_path):
    rng = random.Random(6)
    legs = []
    for i in range(400):
        hours = round(rng.uniform(0.5, 1.5), 1)
        start_hobbs = 5000.0 + i
        burn_rate = 100 if i % 2 else 400
        legs.append(
            {
                "ac": "QA-A" if i % 2 else "QA-B",
                "fl_serial": str(i),
                "leg_hours": hours,
                "start_hobbs": start_hobbs,
                "end_hobbs": start_hobbs + hours,
                "take_off_utc": 84_000,
                "land_utc": (84_000 + round(hours * 3600)) % 86_400,
                "fuel_depart": 900.0,
                "fuel_return": 900 - hours * burn_rate * rng.uniform(0.97, 1.03),
                "adult": rng.randrange(8),
                "kg": 20.0,
            }
        )
    # Inject synthetic anomalies. The fuel burn rate would be normal for the other aircraft.
    legs[11]["fuel_return"] = 900 - legs[11]["leg_hours"] * 400
    legs[12]["end_hobbs"] += 10
    legs[13]["kg"] = 9000.0
    legs[14] |= {"ac": "rarely seen", "land_utc": 30_000}
    scored_df = models.score_suspicious_legs(
        spark, write_logbook(tmp_path, {RAW_LOG: legs})
    )
    assert collect_tuples(
        scored_df.where("review_rank <= 4"), "fl_serial", "main_signal"
    ) == [
        ("11", "fuel_per_hour"),
        ("12", "meter_against_hours"),
        ("13", "load"),
        ("14", "clock_against_hours"),
    ]
    assert scored_df.where("needs_review").count() == 4


def test_edge_case_legs_get_finite_scores_and_consistent_ranks(spark, awkward):
    scored_rows = collect_records(models.score_suspicious_legs(spark, awkward))
    scores = [row["score"] for row in scored_rows]
    assert len(scored_rows) == ParquetFolder(spark, awkward).read(RAW_LOG).count()
    assert all(0 <= score < math.inf for score in scores)
    assert all(
        row["review_rank"] == 1 + sum(s > row["score"] for s in scores)
        for row in scored_rows
    )


def test_scores_do_not_saturate_and_infinite_readings_rank_first(spark, tmp_path):
    # Synthetic cargo outliers at 2,000 and 100,000 deviations from normal, and beyond.
    cargo = {"heavy": 2e5, "heavier": 1e7, "absurd": 1e300, "infinite": math.inf}
    legs = [{"ac": "QA-A", "fl_serial": "sound", "adult": 1, "kg": 0.0}] * 100
    legs += [legs[0] | {"fl_serial": serial, "kg": kg} for serial, kg in cargo.items()]
    legs += [
        legs[0]
        | {"fl_serial": "undefined", "start_hobbs": math.inf, "end_hobbs": math.inf}
    ]
    scored_df = models.score_suspicious_legs(
        spark, write_logbook(tmp_path, {RAW_LOG: legs}), review_beyond=5_000
    )
    assert sorted(
        set(collect_tuples(scored_df, "review_rank", "fl_serial", "needs_review"))
    ) == [
        (1, "infinite", True),
        (1, "undefined", True),
        (3, "absurd", True),
        (4, "heavier", True),
        (5, "heavy", False),
        (6, "sound", False),
    ]


def test_scores_change_smoothly_with_aircraft_sample_size(spark, tmp_path):
    legs = [{"ac": "fleet", "leg_hours": 1.0}] * 3_000
    for count in range(27, 34):
        legs += [{"ac": str(count), "leg_hours": 3.0}] * count
    scored_df = models.score_suspicious_legs(
        spark, write_logbook(tmp_path, {RAW_LOG: legs})
    )
    scores = [
        score for _, score in sorted(set(collect_tuples(scored_df, "ac", "score")))[:-1]
    ]
    assert len(scores) == 7
    assert all(
        0 < previous - current < 0.05 for previous, current in zip(scores, scores[1:])
    )


@pytest.mark.parametrize("name", models.__all__)
def test_model_returns_no_rows_for_empty_input(spark, empty, name):
    assert collect_records(getattr(models, name)(spark, empty)) == []
