"""Logistic regression shared by the repurchase, cancellation and stockout predictions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.filesystem import FileSystem

REGULARIZATION = 0.002


def fit_unless_saved(
    df: DataFrame, features: Sequence[Column], label_column: str, model_path: str
) -> None:
    """Fit and save a classifier for the boolean ``label_column``, unless ``model_path`` exists."""
    fs = FileSystem(df.sparkSession, model_path)
    if fs.exists(model_path):
        return
    training_df = df.select(
        _assemble_features(features), F.col(label_column).cast("double").alias("label")
    )
    # Add one all-zero example per class as a weak prior, so single-class or empty training data
    # does not cause an error or probabilities of exactly 0 or 1.
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        _assemble_features([F.lit(0)] * len(features)),
        F.col("id").cast("double").alias("label"),
    )
    estimator = LogisticRegression(family="binomial", regParam=REGULARIZATION, tol=1e-5)
    temp_path = f"{model_path}.{uuid.uuid4().hex}.tmp"
    estimator.fit(training_df.unionByName(prior_df)).save(temp_path)
    fs.rename(temp_path, model_path)


def score(df: DataFrame, features: Sequence[Column], model_path: str) -> DataFrame:
    """Score each row with the saved model, adding the positive-class ``probability``."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = model.transform(df.select("*", _assemble_features(features)))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _assemble_features(features: Sequence[Column]) -> Column:
    """Assemble the features into a vector, replacing nulls with 0."""
    values = (F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    return array_to_vector(F.array(*values)).alias("features")
