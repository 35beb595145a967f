"""Behavioural segmentation of buyers using k-means on recency, frequency and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.actions import run_concurrently, persisted
from meristem.analytics.customers import compute_rfm_metrics

_MEASURES = ("recency_days", "frequency", "revenue")
_POINTS_PER_TASK = 50_000
_KMEANS_INITIALIZATIONS = (
    ("k-means||", 1),
    ("k-means||", 2),
    ("random", 3),
    ("random", 4),
)


def segment_buyers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each buyer a ``segment``, numbered from 0 by ascending revenue.

    K-means takes dozens of passes, so it runs on the distinct points, weighted by buyer count.
    The buyers are then scanned once more to assign each to the nearest centroid.
    """
    buyers = compute_rfm_metrics(orders)
    features = _standardize_log_features(buyers)
    centroids = sorted(
        _find_centroids(buyers, features, num_segments),
        key=lambda centroid: centroid[::-1],
    )
    distances = [
        F.struct(
            sum((x - c) * (x - c) for x, c in zip(features, centroid)).alias(
                "distance"
            ),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    ]
    return buyers.withColumn("segment", F.array_min(F.array(*distances))["segment"])


def _standardize_log_features(buyers: DataFrame) -> list[Column]:
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES]
    stats = buyers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]


def _find_centroids(
    buyers: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    points = buyers.groupBy(F.array(*features).alias("point")).agg(
        F.count("*").alias("buyers")
    )
    with persisted(points):
        num_points = points.count()
        if num_points <= num_segments:
            return [row.point for row in points.collect()] or [[0.0] * len(features)]
        return _fit_kmeans(points, num_points // _POINTS_PER_TASK + 1, num_segments)


def _fit_kmeans(
    points: DataFrame, num_partitions: int, num_segments: int
) -> list[list[float]]:
    # Partition and sort by the points alone so that seeded initialization is reproducible.
    partitioned_points = (
        points.repartition(num_partitions, F.col("point").cast("array<float>"))
        .sortWithinPartitions("point")
        .select(array_to_vector(F.col("point")).alias("features"), "buyers")
    )

    def fit_candidate(initialization: tuple[str, int]):
        init_mode, seed = initialization
        estimator = KMeans(
            k=num_segments,
            initMode=init_mode,
            seed=seed,
            maxIter=100,
            tol=2e-3,
            weightCol="buyers",
        )
        model = estimator.fit(partitioned_points)
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return (
            num_empty_clusters,
            model.summary.trainingCost,
            [c.tolist() for c in model.clusterCenters()],
        )

    with persisted(partitioned_points):
        _, _, centroids = min(
            run_concurrently(
                points.sparkSession, fit_candidate, _KMEANS_INITIALIZATIONS
            )
        )
    return centroids
