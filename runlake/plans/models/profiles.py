"""Clustering of tasks by duration and reliability, for setting timeouts and retry policies per cluster."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.entities import SUCCESS_OR_FAILED_STATUSES, FAILED
from runlake.functions.measures import all_not_null, safe_divide
from runlake.functions.times import seconds_between
from runlake.session import reliable_checkpoint

_FEATURES = ("log_seconds", "failure_rate", "retry_rate")
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12
# A poor random initialization can leave a cluster empty.
_MAX_INITIALIZATIONS = 5


def cluster_task_profiles(
    task_runs: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return one row per task with its mean log duration, failure rate, retry rate and k-means ``cluster``.

    Features are scaled to unit variance first, so that none dominates because of its scale.
    """
    seconds = seconds_between("started_at", "completed_at").cast("double")
    profiles = reliable_checkpoint(
        task_runs.filter(
            all_not_null("task_id")
            & F.col("status").isin(*SUCCESS_OR_FAILED_STATUSES)
            & (seconds >= 0)
        )
        .groupBy("task_id")
        .agg(
            F.avg(F.log1p(seconds)).alias("log_seconds"),
            safe_divide(F.count_if(F.col("status") == FAILED), F.count("*")).alias(
                "failure_rate"
            ),
            safe_divide(
                F.count_if(F.col("number_of_attempts") > 1), F.count("*")
            ).alias("retry_rate"),
        )
    )
    stddevs = profiles.agg(*map(F.stddev_pop, _FEATURES)).first()
    scaled_features = [
        F.col(name) / stddev
        for name, stddev in zip(_FEATURES, stddevs)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="cluster",
    )
    for attempt in range(_MAX_INITIALIZATIONS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if (
            sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
            or not model.summary.trainingCost
        ):
            break
    return model.transform(features_df).drop("features")
