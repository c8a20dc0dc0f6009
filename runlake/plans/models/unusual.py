"""Anomaly scores for runs, relative to the other runs of the same pipeline."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import FAILED
from runlake.functions.measures import all_not_null, null_if_negative, valid_row_count
from runlake.functions.times import seconds_between
from runlake.operators.joins import null_safe_join, salted_join
from runlake.session import reliable_checkpoint

_PIPELINE_KEY = ["pipeline_id"]
# Minimum scale per feature. Without it, any change in a pipeline with zero spread would get an infinite score.
_MIN_FEATURE_SCALES = {
    "wait": 0.25,
    "duration": 0.1,
    "retries": 0.35,
    "failed_tasks": 0.35,
    "task_mix": 0.35,
    "operations": 0.1,
    "rows": 0.25,
}
_FEATURES = list(_MIN_FEATURE_SCALES)
_NORMAL_IQR = 1.349
# Z-scores are clipped to this magnitude when estimating covariance, so outliers cannot mask themselves.
_Z_SCORE_CLIP = 3.0
# Shrinkage prior: features are treated as mostly uncorrelated until a pipeline has about this many runs.
_PRIOR_RUNS = 20
_MIN_PRIOR_WEIGHT = 0.05


def unusual_run_scores(
    runs: DataFrame, task_runs: DataFrame, operations: DataFrame
) -> DataFrame:
    """Return one row per run with its anomaly ``score``, top contributing feature and per-feature z-scores.

    Z-scores are in robust standard deviations from the pipeline's median; null features get a z-score of 0.
    The score is their Mahalanobis distance, so it also rises when normally correlated features diverge,
    such as in a long run that affected few rows. A typical run scores about 2.
    """
    z_scores = reliable_checkpoint(
        _robust_z_scores(
            reliable_checkpoint(_build_features(runs, task_runs, operations))
        )
    )
    clipped = F.transform(
        "z",
        lambda z: F.least(F.greatest(z, F.lit(-_Z_SCORE_CLIP)), F.lit(_Z_SCORE_CLIP)),
    )
    n_features = len(_FEATURES)
    moments_sql = ", ".join(
        f"avg(z[{min(i, j)}] * z[{max(i, j)}])"
        for i in range(n_features)
        for j in range(n_features)
    )
    precision_matrices = (
        z_scores.withColumn("z", clipped)
        .groupBy(*_PIPELINE_KEY)
        .agg(
            F.count("*").alias("peer_runs"),
            F.expr(f"array({moments_sql})").alias("moments"),
        )
        .select(
            *_PIPELINE_KEY,
            "peer_runs",
            _precision_matrix(F.col("moments"), F.col("peer_runs")).alias("precision"),
        )
    )

    def compute_contribution(z: Column, row: Column) -> Column:
        terms = F.zip_with(
            F.slice("precision", row * n_features + 1, F.lit(n_features)),
            "z",
            lambda p, z_j: p * z_j,
        )
        return z * _array_sum(terms)

    top_position = F.array_position("contributions", F.array_max("contributions")).cast(
        "int"
    )
    return (
        salted_join(
            z_scores,
            precision_matrices,
            _PIPELINE_KEY,
            spread_by="id",
            nulls_match=True,
        )
        .withColumn("contributions", F.transform("z", compute_contribution))
        .select(
            "id",
            *_PIPELINE_KEY,
            "peer_runs",
            F.sqrt(_array_sum(F.col("contributions"))).alias("score"),
            F.when(
                F.array_max("contributions") > 0,
                F.element_at(F.lit(_FEATURES), top_position),
            ).alias("main_reason"),
            *(
                F.col("z")[index].alias(f"{name}_deviation")
                for index, name in enumerate(_FEATURES)
            ),
        )
    )


def _build_features(
    runs: DataFrame, task_runs: DataFrame, operations: DataFrame
) -> DataFrame:
    """Build the log1p-transformed features of each run."""
    run_id = F.col("pipeline_run_id").alias("id")
    task_totals = task_runs.groupBy(run_id).agg(
        F.sum(null_if_negative(F.col("number_of_attempts").cast("double") - 1)).alias(
            "retries"
        ),
        F.count_if(F.col("status") == FAILED).alias("failed_tasks"),
    )
    operation_totals = operations.groupBy(run_id).agg(
        F.count("*").alias("operations"),
        F.sum(valid_row_count().cast("double")).alias("rows"),
    )
    feature_exprs = {
        "wait": null_if_negative(seconds_between("created_at", "started_at")),
        "duration": null_if_negative(seconds_between("started_at", "completed_at")),
        "task_mix": F.col("task_mix"),
    }
    return (
        runs.join(task_totals, "id", "left")
        .join(operation_totals, "id", "left")
        .join(_task_mix_distance(runs, task_runs), "id", "left")
        .select(
            "id",
            *_PIPELINE_KEY,
            *(
                F.log1p(feature_exprs.get(n, F.coalesce(n, F.lit(0)))).alias(n)
                for n in _FEATURES
            ),
        )
    )


def _task_mix_distance(runs: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Compute the squared distance between each run's binary task vector and its pipeline's task frequencies.

    The distance expands to the sum of all squared frequencies plus one term per task in the run, so absent
    tasks never have to be materialized.
    """
    run_tasks = task_runs.where(all_not_null("task_id")).select(
        F.col("pipeline_run_id").alias("id"), "task_id"
    )
    run_keys = runs.select("id", *_PIPELINE_KEY)
    tasks = reliable_checkpoint(
        salted_join(
            run_tasks.distinct(),
            run_keys,
            ["id"],
            spread_by="task_id",
            how="inner",
            keys_from=run_tasks,
        )
    )
    run_counts = runs.groupBy(*_PIPELINE_KEY).agg(F.count("*").alias("runs"))
    task_counts = tasks.groupBy(*_PIPELINE_KEY, "task_id").agg(
        F.count("*").cast("double").alias("uses")
    )
    pipeline_stats = null_safe_join(
        run_counts,
        task_counts.groupBy(*_PIPELINE_KEY).agg(
            F.sum(F.col("uses") ** 2).alias("squares")
        ),
        _PIPELINE_KEY,
    )
    run_stats = (
        salted_join(
            tasks,
            task_counts,
            [*_PIPELINE_KEY, "task_id"],
            spread_by="id",
            nulls_match=True,
        )
        .groupBy("id")
        .agg(F.count("*").alias("tasks"), F.sum("uses").alias("uses"))
    )
    distance = (
        F.col("squares") / F.col("runs") ** 2
        + F.col("tasks")
        - 2 * F.col("uses") / F.col("runs")
    )
    with_run_stats = run_keys.join(run_stats, "id", "left").fillna(0, ["tasks", "uses"])
    joined = salted_join(
        with_run_stats,
        pipeline_stats,
        _PIPELINE_KEY,
        spread_by="id",
        nulls_match=True,
        keys_from=runs,
    )
    return joined.select("id", distance.alias("task_mix"))


def _robust_z_scores(features: DataFrame) -> DataFrame:
    quartiles = features.groupBy(*_PIPELINE_KEY).agg(
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(
                f"{name}_quartiles"
            )
            for name in _FEATURES
        )
    )

    def standardize(name: str) -> Column:
        q1, median, q3 = (F.col(f"{name}_quartiles")[index] for index in range(3))
        scale = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_FEATURE_SCALES[name]))
        return F.coalesce((F.col(name) - median) / scale, F.lit(0.0))

    with_quartiles = salted_join(
        features, quartiles, _PIPELINE_KEY, spread_by="id", nulls_match=True
    )
    return with_quartiles.select(
        "id", *_PIPELINE_KEY, F.array(*map(standardize, _FEATURES)).alias("z")
    )


def _precision_matrix(moments: Column, run_count: Column) -> Column:
    """Shrink each pipeline's second-moment matrix toward the identity and invert it. Matrices are flat arrays."""

    @F.pandas_udf("array<double>")
    def invert(matrices: pd.Series, counts: pd.Series) -> pd.Series:
        n_features = len(_FEATURES)
        shrinkage = np.maximum(
            _PRIOR_RUNS / (counts.to_numpy() + _PRIOR_RUNS), _MIN_PRIOR_WEIGHT
        )[:, None, None]
        regularized = (1 - shrinkage) * np.stack(matrices).reshape(
            -1, n_features, n_features
        ) + shrinkage * np.eye(n_features)
        return pd.Series(list(np.linalg.inv(regularized).reshape(len(matrices), -1)))

    return invert(moments, run_count)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
