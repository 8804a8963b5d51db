"""Predict flight type from a leg's payload, for legs whose customer is unknown.

The model is naive Bayes, so training is count-based and independent of row order. Payload features
are hashed into a fixed-size vector. Aircraft cardinality grows with the fleet, so per-aircraft
counts are kept in a separate lookup table and joined in.
"""

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import coalesce_zero
from airledger.operators.joins import join_lookups, materialize_for_size_stats
from airledger.schemas import CUSTOMER, RAW_LOG
from airledger.sources import Source, open_tables

_HASH_BUCKETS = 2**13
# Most buckets stay empty, so the default smoothing of 1 would outweigh a small training set.
_SMOOTHING = 0.1


def predict_flight_type(
    spark: SparkSession, source: Source, *, train_before: date = date(2025, 2, 1)
) -> DataFrame:
    """Train on labelled legs before ``train_before`` and predict the flight type of all other legs.

    The customer only supplies the ``actual_type`` label and is not a feature. The prediction is
    null if the training set is empty.
    """
    tables = open_tables(spark, source)
    customer_types = (
        tables.read(CUSTOMER)
        .groupBy("customer")
        .agg(F.min("dev_id").alias("actual_type"))
    )
    features = _categorical_features()
    legs = join_lookups(tables.read(RAW_LOG), customer_types).withColumns(features)
    is_training = F.isnotnull("actual_type") & (F.col("leg_date") < train_before)
    inference_df = legs.filter(~is_training.eqNullSafe(True))

    predictions = _predict_flight_types(
        legs.filter(is_training), inference_df, list(features)
    )
    output_cols = [
        "ac",
        "fl_serial",
        "leg_date",
        "take_off_utc",
        "customer",
        "actual_type",
    ]
    return predictions.select(
        *output_cols, F.col("proposal").cast("long").alias("predicted_type")
    )


def _categorical_features() -> dict[str, Column]:
    """Return a leg's categorical features. Null features are ignored in the prediction."""
    features = {
        # Passengers and cargo share the same payload capacity, so they form one crossed feature.
        "payload": F.struct("adult", _log_bucket("kg", 1.5)),
        "children": F.col("child"),
        "infants": F.col("infant"),
        "landings": F.col("landings"),
    }
    return {f"{name}_trait": value.cast("string") for name, value in features.items()}


def _log_bucket(col_name: str, scale: float) -> Column:
    """Bucket a column on a logarithmic scale."""
    return F.floor(F.log1p(col_name) * scale)


def _predict_flight_types(
    train_df: DataFrame, inference_df: DataFrame, feature_cols: list[str]
) -> DataFrame:
    indexer = StringIndexer(
        inputCol="actual_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if not indexer.labels:
        return inference_df.withColumn("proposal", F.lit(None))
    labelled_df = indexer.transform(train_df)
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    model = Pipeline(stages=[hasher, NaiveBayes(smoothing=_SMOOTHING)]).fit(labelled_df)
    priors = list(map(math.exp, model.stages[-1].pi))
    label_counts = F.array(
        *(F.count_if(F.col("label") == label) for label in range(len(priors)))
    )
    aircraft_counts = materialize_for_size_stats(
        labelled_df.groupBy("ac").agg(label_counts.alias("flown"))
    )

    # Smooth each aircraft's counts with one pseudo-count, split by the fleet-wide class priors.
    scores = F.array(
        *(
            F.col("by_load")[label]
            + F.log1p(coalesce_zero(F.col("flown")[label]) / prior)
            for label, prior in enumerate(priors)
        )
    )
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    return (
        model.transform(join_lookups(inference_df, aircraft_counts))
        .withColumn("by_load", vector_to_array(F.col("rawPrediction")))
        .withColumn("scores", scores)
        .withColumn("proposal", F.element_at(F.lit(indexer.labels), best_position))
    )
