"""Logistic regression with weights stored in a table and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, exp, lit, when

from shelfline.session import create_local_dataframe, materialize
from shelfline.sources.table import Table

INTERCEPT = "intercept"
REGULARISATION = 1e-3


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


def fit(
    df: DataFrame, features: Mapping[str, Column], label_column: str, table: Table
) -> None:
    """Fit the model, treating null features as 0, and overwrite ``table`` with its weights.

    If either class is absent, fall back to an intercept-only model of the smoothed positive rate.
    """
    training_df = materialize(
        df.select(
            col(label_column).cast("double").alias("label"),
            array(*map(_to_double_or_zero, features.values())).alias("features"),
        )
    )
    positives, negatives = training_df.agg(
        *(count_if(col("label") == value) for value in (1, 0))
    ).first()
    if positives and negatives:
        estimator = LogisticRegression(
            family="binomial", regParam=REGULARISATION, tol=1e-5
        )
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        weights = [
            (INTERCEPT, model.intercept),
            *zip(features, model.coefficients, strict=True),
        ]
    else:
        weights = [(INTERCEPT, math.log((positives + 1) / (negatives + 1)))]
    table.replace(
        create_local_dataframe(
            table.spark, weights, "feature string, weight double"
        ).coalesce(1)
    )


def predict_probability(features: Mapping[str, Column], table: Table) -> Column:
    """Return the stored model's predicted probability as a column that is never null."""
    weights = dict(table.read().collect())
    logit = lit(weights.pop(INTERCEPT))
    for name, weight in weights.items():
        logit += weight * _to_double_or_zero(features[name])
    return 1 / (1 + exp(-logit))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a feature to a range to limit the influence of outliers. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)
