"""Predict flight time from route and aircraft.

Log flight hours are modelled as a fleet-wide intercept plus one effect each for the aircraft, the
two airports and the route. Each effect is the mean residual after the earlier effects, shrunk
towards 0 when it is based on few flights. An unseen route therefore falls back on its airport and
aircraft effects. The effects are stored as lookup tables and grow with the fleet.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import coalesce_zero
from airledger.operators.joins import join_lookups
from airledger.schemas import ENTRY
from airledger.scratch import materialize
from airledger.sources import Source, open_tables

MIN_HOURS = 1 / 60
MAX_HOURS = 24

# In fitting order: the columns that share an effect, and its prior weight (the number of flights
# at which the observed effect is shrunk by half).
_EFFECTS = [(["aircraft_id"], 5), (["departure_id", "arrival_id"], 8), (["route"], 0.1)]


@dataclass(frozen=True)
class LegHoursModel:
    """A fleet-wide intercept (``level``) and one value-to-effect lookup table per column."""

    level: float
    effects: list[DataFrame]

    @classmethod
    def fit(cls, flights: DataFrame, hours_col: str) -> "LegHoursModel":
        """Fit on flights with positive hours, pre-aggregating by aircraft and airports."""
        flight_stats = materialize(
            flights.groupBy("aircraft_id", "departure_id", "arrival_id").agg(
                F.count("*").alias("flights"),
                F.sum(F.log(hours_col)).alias("log_total"),
            ),
            "flight-cells",
        )
        intercept = flight_stats.agg(F.sum("log_total") / F.sum("flights")).first()[0]
        model = cls(intercept or 0.0, [])
        for columns, prior_weight in _EFFECTS:
            residual = F.col("log_total") - F.col("flights") * F.col("log_hours")
            effect_df = materialize(
                model._with_log_hours(flight_stats)
                .withColumn("value", F.explode(F.array(*columns)))
                .groupBy("value")
                .agg(
                    (F.sum(residual) / (F.sum("flights") + prior_weight)).alias(
                        "effect"
                    )
                ),
                "effect",
            )
            lookups = [effect_df.toDF(column, f"{column}_effect") for column in columns]
            model = cls(model.level, model.effects + lookups)
        return model

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add a ``predicted_hours`` column, which is never null."""
        hours = F.least(
            F.greatest(F.exp("log_hours"), F.lit(MIN_HOURS)), F.lit(MAX_HOURS)
        )
        predictions = self._with_log_hours(flights)
        return predictions.select(*flights.columns, hours.alias("predicted_hours"))

    def _with_log_hours(self, flights: DataFrame) -> DataFrame:
        joined_df = join_lookups(
            flights.withColumn("route", _route_key()), *self.effects
        )
        effects = (coalesce_zero(lookup.columns[1]) for lookup in self.effects)
        return joined_df.withColumn("log_hours", sum(effects, F.lit(self.level)))


def _route_key() -> Column:
    """Return the sorted airport pair, if both are known. Flight time is similar in each direction."""
    airport_cols = ("departure_id", "arrival_id")
    pair = F.struct(
        F.least(*airport_cols).alias("low"), F.greatest(*airport_cols).alias("high")
    )
    return F.when(F.isnotnull("departure_id") & F.isnotnull("arrival_id"), pair)


def predict_leg_hours(
    spark: SparkSession, source: Source, *, train_before: date = date(2024, 9, 16)
) -> DataFrame:
    """Train on entries before ``train_before`` and predict flight hours for all other entries.

    Entries with missing or out-of-range hours are excluded from training and always predicted.
    """
    hours = F.col("flight_hours_decimal")
    valid_hours = F.when((hours > 0) & (hours <= MAX_HOURS), hours)
    entries = (
        open_tables(spark, source).read(ENTRY).withColumn("actual_hours", valid_hours)
    )
    is_training = F.isnotnull("actual_hours") & (F.col("flight_date") < train_before)
    model = LegHoursModel.fit(entries.filter(is_training), "actual_hours")
    inference_df = entries.filter(~is_training.eqNullSafe(True))
    return model.predict(inference_df).select("id", "actual_hours", "predicted_hours")
