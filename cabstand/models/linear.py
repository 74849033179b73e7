"""Linear models over numeric features and categorical features of any cardinality, such as zones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from cabstand.functions.numbers import or_zero
from cabstand.operators.joins import lookup_join
from cabstand.parallel import run_concurrently
from cabstand.scratch import materialize

# Weight of the prior, in trips, that shrinks each category's mean towards the global mean.
PRIOR_TRIPS = 20


@dataclass(frozen=True)
class LinearScore:
    """An intercept plus a weighted sum of columns.

    Categorical features are target encoded (Micci-Barreca, 2001): the `effects` tables hold each
    category's smoothed mean label minus the global mean. Unseen categories are encoded as zero.
    """

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)
    effects: Mapping[str, DataFrame] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the linear predictor as the `score` column."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        encoded_df = _fill_missing_effects(df, self.effects)
        return encoded_df.select(
            *df.columns, sum(terms, lit(self.intercept)).alias("score")
        )


def fit_linear(
    binned_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    estimator: Estimator,
) -> LinearScore | None:
    """Fit an MLlib linear `estimator` to bins with a mean `label` and a `weight`; None if empty."""
    binned_df = materialize(binned_df)
    label, weight = col("label"), col("weight")
    global_mean = binned_df.agg(F.sum(label * weight) / F.sum(weight)).first()[0]
    if global_mean is None:
        return None
    effect = F.sum((label - global_mean) * weight) / (F.sum(weight) + PRIOR_TRIPS)
    effect_dfs = [
        binned_df.groupBy(name).agg(effect.alias(f"{name}_effect"))
        for name in categorical_cols
    ]
    materialized_dfs = run_concurrently(
        binned_df.sparkSession, (partial(materialize, df) for df in effect_dfs)
    )
    effects = dict(zip(categorical_cols, materialized_dfs))
    feature_cols = [*numeric_cols, *(f"{name}_effect" for name in categorical_cols)]
    features = array_to_vector(array(*feature_cols)).alias("features")
    train_df = _fill_missing_effects(binned_df, effects).select(features, label, weight)
    model = estimator.setWeightCol("weight").fit(train_df)
    return LinearScore(
        model.intercept,
        dict(zip(feature_cols, map(float, model.coefficients))),
        effects,
    )


def _fill_missing_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    for name, effect_df in effects.items():
        df = lookup_join(df, effect_df, [name], "left")
    return df.withColumns(
        {f"{name}_effect": or_zero(f"{name}_effect") for name in effects}
    )
