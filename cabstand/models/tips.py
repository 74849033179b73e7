"""Predict whether a trip paid by card will receive a high tip."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, floor, isnan, lit, log

from cabstand.models.linear import LinearScore, fit_linear
from cabstand.schema import RIDE_KEY, ROUTE
from cabstand.trips.features import rounded_tip_percentage

CARD_PAYMENT_TYPE = 1
HIGH_TIP_PERCENT = 20

_NUMERIC_FEATURES = ("log_fare", "is_weekend")
_CATEGORICAL_FEATURES = (*ROUTE, "vendorid", "time_of_day")
_UNTRAINED = LinearScore(intercept=0.0)
_FARE_BINS_PER_LOG_UNIT = 5


def card_trips(valid: DataFrame) -> DataFrame:
    """Add the binary label `generous`, keeping only trips with a known tip (card payments)."""
    tip = col("tip_amount")
    card_trips_df = valid.filter(
        (col("payment_type") == CARD_PAYMENT_TYPE) & tip.isNotNull() & ~isnan(tip)
    )
    return card_trips_df.withColumns(
        {
            "generous": (rounded_tip_percentage() >= HIGH_TIP_PERCENT).cast("int"),
            "log_fare": log("fare_amount"),
        }
    )


@dataclass(frozen=True)
class TipModel:
    """Logistic regression on fare, pickup and dropoff zones, vendor, time of day and weekend flag."""

    log_odds: LinearScore

    @classmethod
    def fit(cls, card_trips_df: DataFrame) -> TipModel:
        fare_bin = floor(col("log_fare") * _FARE_BINS_PER_LOG_UNIT).alias("fare_cell")
        label = col("generous").alias("label")
        binned_df = card_trips_df.groupBy(
            *_CATEGORICAL_FEATURES, "is_weekend", fare_bin, label
        ).agg(avg("log_fare").alias("log_fare"), count("*").alias("weight"))
        regression = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-5)
        return cls(
            fit_linear(binned_df, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, regression)
            or _UNTRAINED
        )

    def predict(self, card_trips_df: DataFrame) -> DataFrame:
        """Return each trip's ride key, fare, label and positive-class `probability`."""
        probability = 1 / (1 + exp(-col("score")))
        return self.log_odds.apply(card_trips_df).select(
            *RIDE_KEY, "fare_amount", "generous", probability.alias("probability")
        )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration metrics (mean probability and observed positive rate)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="generous", numBins=0
    )
    return predictions.agg(
        count("*").alias("test_trips"),
        lit(evaluator.evaluate(predictions)).alias("auc"),
        avg("probability").alias("mean_probability"),
        avg("generous").alias("generous_share"),
    )
