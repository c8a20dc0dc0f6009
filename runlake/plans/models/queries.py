"""Entry points that run the models on a folder of exports. Predictions are made on held-out rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.entities import OPERATIONS, PIPELINE_RUNS, TASK_RUNS
from runlake.functions.times import timestamp_ntz_literal
from runlake.plans.defaults import LAST_KNOWN_DAY, TRAIN_BEFORE
from runlake.plans.models import forecast, predictions, profiles, topics, unusual
from runlake.session import reliable_checkpoint, new_scratch_path
from runlake.sources.exports import Exports


def predict_task_failure(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit and save a model on task runs created before ``train_before``; predict failure probability for the rest."""
    exports = Exports(spark, data_dir)
    model_dir = new_scratch_path(spark, "task-failure-model")
    outcomes = reliable_checkpoint(
        predictions.task_outcomes(
            exports.table(TASK_RUNS), exports.table(PIPELINE_RUNS)
        )
    )
    is_training = F.col("created_at") < timestamp_ntz_literal(train_before)
    predictions.fit_failure_model(outcomes.filter(is_training), model_dir)
    scored = predictions.with_failure_probability(
        outcomes.filter(~is_training), model_dir
    )
    return scored.select("id", "failed", "probability")


def predict_run_duration(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit and save a model on successful runs created before ``train_before``; predict duration for the rest."""
    model_dir = new_scratch_path(spark, "run-duration-model")
    durations = predictions.run_durations(Exports(spark, data_dir).table(PIPELINE_RUNS))
    is_training = F.col("created_at") < timestamp_ntz_literal(train_before)
    predictions.fit_duration_model(durations.filter(is_training), model_dir)
    scored = predictions.with_predicted_duration(
        durations.filter(~is_training), model_dir
    )
    return scored.select("id", "actual_seconds", "predicted_seconds")


def forecast_daily_operations(
    spark: SparkSession,
    data_dir: str,
    *,
    last_known_day: date = LAST_KNOWN_DAY,
    half_life_weeks: float = forecast.HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast each account's daily operation count for the next week, alongside the actual counts."""
    operations = Exports(spark, data_dir).table(OPERATIONS)
    return forecast.forecast_daily_operations(
        operations, last_known_day, half_life_weeks
    )


def cluster_task_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tasks into five clusters by duration and reliability."""
    return profiles.cluster_task_profiles(Exports(spark, data_dir).table(TASK_RUNS))


def failure_message_topics(
    spark: SparkSession, data_dir: str, *, most_topics: int = topics.MAX_TOPICS
) -> DataFrame:
    """Assign a topic to each failed task run and operation."""
    exports = Exports(spark, data_dir)
    return topics.failure_message_topics(
        exports.table(TASK_RUNS), exports.table(OPERATIONS), most_topics
    )


def unusual_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's anomaly score within its pipeline, combining timing, retries, task mix and row volume."""
    return unusual.unusual_run_scores(*Exports(spark, data_dir).tables().values())
