"""Aircraft fuel burn regression and usage clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.legs import fuel_burn
from airledger.functions.numbers import is_positive, nan_to_null, coalesce_zero
from airledger.schemas import ENTRY, RAW_LOG
from airledger.scratch import materialize
from airledger.session import run_concurrently
from airledger.sources import Source, open_tables

# Relative tolerance for floating-point rounding error when summing doubles.
_EPSILON = 1e-14

_USAGE_FEATURES = ["entries", "mean_hours", "mean_cargo"]


def fit_fuel_burn(
    spark: SparkSession, source: Source, *, max_hours: float = 4.0, min_legs: int = 10
) -> DataFrame:
    """Fit each aircraft's fuel burn per hour and fixed burn per leg by least squares.

    All regressions run in one aggregation, since their sums of squares can be merged across tasks.

    Args:
        max_hours: longer legs are excluded as data entry errors.
        min_legs: aircraft with fewer valid legs are omitted.
    """
    hours, burn = F.col("leg_hours"), F.col("burn")
    slope = F.regr_slope(burn, hours)
    ss_total = F.regr_syy(burn, hours)
    raw_ss_residual = ss_total - slope * F.regr_sxy(burn, hours)
    ss_residual = F.when(
        raw_ss_residual > _EPSILON * ss_total, raw_ss_residual
    ).otherwise(0)
    return (
        open_tables(spark, source)
        .read(RAW_LOG)
        .withColumn("burn", fuel_burn())
        .filter(
            F.isnotnull("ac") & (hours > 0) & (hours <= max_hours) & is_positive(burn)
        )
        .groupBy("ac")
        .agg(
            F.count("*").alias("legs"),
            slope.alias("burn_per_hour"),
            F.regr_intercept(burn, hours).alias("burn_per_leg"),
            F.sqrt(ss_residual / F.count("*")).alias("rmse"),
            (F.min(hours) < F.max(hours)).alias("hours_vary"),
        )
        .filter((F.col("legs") >= min_legs) & F.col("hours_vary"))
        .drop("hours_vary")
    )


def cluster_aircraft_usage(
    spark: SparkSession, source: Source, *, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Cluster aircraft with k-means on entry count, mean flight hours and mean cargo weight.

    Args:
        n_init: number of seeded initializations; the model with the lowest training cost is used.
    """
    usage = materialize(
        open_tables(spark, source)
        .read_where(ENTRY, F.isnotnull("aircraft_id"))
        .groupBy("aircraft_id")
        .agg(
            F.count("*").alias("entries"),
            F.avg(coalesce_zero(nan_to_null("flight_hours_decimal"))).alias(
                "mean_hours"
            ),
            F.avg(coalesce_zero(nan_to_null("cargo_kg"))).alias("mean_cargo"),
        ),
        "usage",
    )
    if usage.isEmpty():
        return usage.withColumn("usage_group", F.lit(0))
    features = usage.withColumn(
        "features", _standardize_features(usage, _USAGE_FEATURES)
    )
    k_means = partial(
        KMeans, k=n_clusters, maxIter=100, tol=1e-3, predictionCol="usage_group"
    )
    models = run_concurrently(
        spark, [partial(k_means(seed=seed).fit, features) for seed in range(n_init)]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )


def _standardize_features(df: DataFrame, columns: list[str]) -> Column:
    """Return the columns as a vector scaled to zero mean and unit variance. Constant columns become 0."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    scaled = (
        (F.col(name) - mean) / stddev if stddev > _EPSILON * abs(mean) else F.lit(0.0)
        for name, (mean, stddev) in zip(columns, stats)
    )
    return array_to_vector(F.array(*scaled))
