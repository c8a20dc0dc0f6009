"""Models that predict task run failure and pipeline run duration at creation time.

Both models use only features that are available at creation time, which prevents target leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.entities import SUCCESS_OR_FAILED_STATUSES, FAILED, SUCCESS
from runlake.functions.measures import all_not_null
from runlake.functions.times import seconds_between
from runlake.operators.joins import salted_join
from runlake.plans.models.effects import EffectsModel, fit_effects

_FAILURE_GROUPINGS = (
    ("integration",),
    ("task_id",),
    ("task_id", "env_name"),
    ("task_id", "pipeline_version_number"),
)
_DURATION_GROUPINGS = (
    ("pipeline_id",),
    ("env_name",),
    ("pipeline_id", "pipeline_version_number"),
)
# Clip probabilities away from 0 and 1: historical data can never prove that a failure is impossible or certain.
_MIN_PROBABILITY = 1e-6


def task_outcomes(task_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return successful and failed task runs with the ``failed`` label and their creation-time features."""
    labeled_task_runs = task_runs.filter(
        all_not_null("created_at") & F.col("status").isin(*SUCCESS_OR_FAILED_STATUSES)
    )
    run_features = runs.select(
        F.col("id").alias("pipeline_run_id"), "env_name", "pipeline_version_number"
    )
    return salted_join(
        labeled_task_runs, run_features, ["pipeline_run_id"], spread_by="id"
    ).select(
        "id",
        "created_at",
        "integration",
        "task_id",
        "env_name",
        "pipeline_version_number",
        (F.col("status") == FAILED).alias("failed"),
    )


def fit_failure_model(outcomes: DataFrame, folder: str) -> None:
    fit_effects(
        outcomes.withColumn("failed", F.col("failed").cast("double")),
        "failed",
        _FAILURE_GROUPINGS,
        folder,
    )


def with_failure_probability(task_runs: DataFrame, folder: str) -> DataFrame:
    """Add ``probability`` using the model saved in ``folder``. Expects the columns returned by ``task_outcomes``."""
    clipped = F.least(
        F.greatest("prediction", F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    scored = EffectsModel.load(task_runs.sparkSession, folder).predict(task_runs)
    return scored.withColumn("probability", clipped).drop("prediction")


def run_durations(runs: DataFrame) -> DataFrame:
    """Return successful runs with a positive duration, adding ``actual_seconds``."""
    seconds = seconds_between("started_at", "completed_at").cast("double")
    successful_runs = runs.filter(
        (F.col("run_status") == SUCCESS) & all_not_null("created_at")
    )
    return successful_runs.filter(
        F.col("started_at") < F.col("completed_at")
    ).withColumn("actual_seconds", seconds)


def fit_duration_model(durations: DataFrame, folder: str) -> None:
    """Fit the model on log durations, since environment and version effects are multiplicative, not additive."""
    training_df = durations.withColumn("log_seconds", F.log("actual_seconds"))
    fit_effects(training_df, "log_seconds", _DURATION_GROUPINGS, folder)


def with_predicted_duration(runs: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_seconds`` using the model saved in ``folder``."""
    scored = EffectsModel.load(runs.sparkSession, folder).predict(runs)
    return scored.withColumn("predicted_seconds", F.exp("prediction")).drop(
        "prediction"
    )
