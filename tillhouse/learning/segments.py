"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import create_literal_df, materialize, run_concurrently

RFM_COLUMNS = ("recency_days", "frequency", "monetary")

# k-means can converge to a poor local optimum (e.g. a centroid on an outlier), so keep the best fit.
SEEDS = (1, 2, 3, 4)


def fit_segments(buyers: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each segment's centroid (``centre``) and the log features' ``mean`` and ``scale``.

    Buyers with identical features are fitted as one weighted point. If there are at most
    ``num_segments`` distinct points, each becomes its own segment.
    """
    log_features = [F.log1p(name) for name in RFM_COLUMNS]
    buyer_count, means, stddevs = buyers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    centroids = (
        _fit_centroids(buyers, _standardize_features(means, stddevs), num_segments)
        if buyer_count
        else []
    )
    return create_literal_df(
        buyers.sparkSession,
        [
            (segment, centroid, means, stddevs)
            for segment, centroid in enumerate(centroids)
        ],
        "segment int, centre array<double>, mean array<double>, scale array<double>",
    )


def assign_segments(buyers: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each buyer the ``segment`` of the nearest centroid from ``fit_segments``."""
    candidates = []
    for segment, centroid, means, stddevs in segments.collect():
        squared_distance = sum(
            (value - coord) ** 2
            for value, coord in zip(_standardize_features(means, stddevs), centroid)
        )
        candidates.append(
            F.struct(
                squared_distance.alias("distance"), F.lit(segment).alias("segment")
            )
        )
    nearest = F.array_min(
        F.array(*candidates).cast("array<struct<distance double, segment int>>")
    )
    return buyers.withColumn("segment", nearest["segment"])


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(RFM_COLUMNS, means, stddevs)
    ]


def _fit_centroids(
    buyers: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    points = materialize(
        buyers.groupBy(F.array(*features).alias("point")).count(), "buyer-points"
    )
    if len(sample_rows := points.limit(num_segments + 1).collect()) <= num_segments:
        return sorted(row.point for row in sample_rows)
    training_df = points.withColumn("features", array_to_vector("point"))

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments, seed=seed, initSteps=4, maxIter=50, tol=0.005
        )
        return estimator.setWeightCol("count").fit(training_df)

    models = run_concurrently(
        buyers.sparkSession, {f"seed {seed}": partial(fit, seed) for seed in SEEDS}
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
