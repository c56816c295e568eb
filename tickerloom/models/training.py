"""Shared training utilities for the supervised models."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, num_features: int, path: str
) -> None:
    """Fit on `features` vectors of size `num_features` and their `label`, and save the model to a new `path`.

    A new store may have no training data yet. In that case, fit on a placeholder row so the model predicts 0.
    """
    if train_df.isEmpty():
        zero_vector = array_to_vector(array_repeat(lit(0.0), num_features))
        train_df = train_df.sparkSession.range(1).select(
            zero_vector.alias("features"), lit(0.0).alias("label")
        )
    estimator.fit(train_df).save(path)
