"""K-means clustering of customers on RFM metrics, for comparison with the rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.rfm import METRICS
from tillhouse.functions.draws import DEFAULT_SEED
from tillhouse.sources.scratch import materialize

FEATURE_COLUMNS = [f"z_{name}" for name in METRICS]

# With very few distinct points, random initialization can leave a cluster empty.
_MAX_ATTEMPTS = 20


def standardize(metrics: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed metric, or 0 if the metric is constant."""
    log_metrics = {
        feature: F.log1p(name) for feature, name in zip(FEATURE_COLUMNS, METRICS)
    }
    stats = metrics.agg(
        *(
            F.struct(
                F.avg(value), F.when(F.min(value) < F.max(value), F.stddev_pop(value))
            )
            for value in log_metrics.values()
        )
    ).first()
    return metrics.withColumns(
        {
            feature: (value - mean) / stddev if stddev else F.lit(0.0)
            for (feature, value), (mean, stddev) in zip(log_metrics.items(), stats)
        }
    )


def cluster_customers(
    metrics: DataFrame, num_clusters: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add z-scores, a zero-based k-means ``cluster``, and the ``distance`` to its centroid.

    Clusters are never empty, so their number is capped at the number of distinct points.
    """
    points = standardize(materialize(metrics))
    distinct_points = (
        points.select(*FEATURE_COLUMNS).distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_points) <= num_clusters:
        sorted_points = F.lit(sorted(map(list, distinct_points))).cast(
            "array<array<double>>"
        )
        cluster_id = F.array_position(sorted_points, F.array(*FEATURE_COLUMNS)) - 1
        clustered = points.withColumn("cluster", cluster_id.cast("int"))
    else:
        clustered = _fit_kmeans(points, num_clusters, seed)

    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(name).alias(f"_{name}") for name in FEATURE_COLUMNS)
    )
    distance = F.sqrt(
        sum(F.pow(F.col(name) - F.col(f"_{name}"), 2) for name in FEATURE_COLUMNS)
    )
    # The centroids are safe to broadcast: there is only one row per cluster.
    with_centroids = clustered.join(F.broadcast(centroids), "cluster")
    return with_centroids.select(*clustered.columns, distance.alias("distance"))


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    vectors = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(points)
    kmeans = KMeans(k=num_clusters, predictionCol="cluster", maxIter=50, tol=0.01)
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(vectors).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )
