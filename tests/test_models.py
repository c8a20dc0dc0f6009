"""Tests for model accuracy on holdout data, data leakage and edge-case input."""

import itertools
import random
import string
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from runlake.plans.defaults import LAST_KNOWN_DAY, TRAIN_BEFORE
from runlake.plans.models import forecast, profiles, queries, topics, unusual
from tests.support.build import timestamp_at, make_df, read_export, write_exports
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def compute_roc_auc(is_positive, scores):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def build_holdout_with_baseline(pdf, predictions_pdf, key_col, target_col):
    """Return holdout rows with their predictions and a baseline: the mean training target for each key."""
    train_pdf = pdf[pdf.created_at < TRAIN_BEFORE]
    holdout_pdf = pdf[pdf.created_at >= TRAIN_BEFORE]
    assert sorted(predictions_pdf.id) == sorted(holdout_pdf.id)
    baseline = (
        holdout_pdf[key_col]
        .map(train_pdf.groupby(key_col)[target_col].mean())
        .fillna(train_pdf[target_col].mean())
    )
    return holdout_pdf.assign(baseline=baseline).merge(predictions_pdf, on="id")


def test_failure_model_auc_and_brier_score_are_comparable_to_per_task_baseline(
    spark, large_sample_dir
):
    pdf = table(large_sample_dir, "task_runs").query("status in ['SUCCESS', 'FAILED']")
    predictions_pdf = queries.predict_task_failure(spark, large_sample_dir).toPandas()
    pdf = build_holdout_with_baseline(
        pdf.assign(truth=pdf.status == "FAILED"), predictions_pdf, "task_id", "truth"
    )
    assert (pdf.failed == pdf.truth).all()
    assert (
        compute_roc_auc(pdf.truth, pdf.probability)
        >= compute_roc_auc(pdf.truth, pdf.baseline) - 0.02
    )
    assert ((pdf.probability - pdf.truth) ** 2).mean() <= 1.02 * (
        (pdf.baseline - pdf.truth) ** 2
    ).mean()


def test_duration_model_beats_per_pipeline_mean_baseline(spark, large_sample_dir):
    pdf = table(large_sample_dir, "pipeline_runs").query(
        "run_status == 'SUCCESS' and started_at < completed_at"
    )
    predictions_pdf = queries.predict_run_duration(spark, large_sample_dir).toPandas()
    seconds = (pdf.completed_at - pdf.started_at).dt.total_seconds()
    pdf = build_holdout_with_baseline(
        pdf.assign(truth=np.log(seconds)), predictions_pdf, "pipeline_id", "truth"
    )
    assert np.allclose(np.log(pdf.actual_seconds), pdf.truth)
    assert (np.log(pdf.predicted_seconds) - pdf.truth).abs().mean() < 0.9 * (
        pdf.baseline - pdf.truth
    ).abs().mean()


def test_future_data_does_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    def perturb_holdout_rows(table_name, get_overrides):
        rows = read_export(awkward_dir, table_name)
        return [
            (
                row | get_overrides(row)
                if (row["created_at"] or datetime.min) >= TRAIN_BEFORE
                else row
            )
            for row in rows
        ]

    def delay_completion(run):
        has_positive_duration = (
            run["started_at"]
            and run["completed_at"]
            and run["started_at"] < run["completed_at"]
        )
        return (
            {"completed_at": run["completed_at"] + timedelta(days=1)}
            if has_positive_duration
            else {}
        )

    flipped_status = {"SUCCESS": "FAILED", "FAILED": "SUCCESS"}
    operations = [
        row for row in read_export(awkward_dir, "operations") if row["started_at"]
    ]
    perturbed_dir = write_exports(
        tmp_path,
        task_runs=perturb_holdout_rows(
            "task_runs",
            lambda row: {"status": flipped_status.get(row["status"]), "message": "x"},
        ),
        pipeline_runs=perturb_holdout_rows("pipeline_runs", delay_completion),
        operations=[
            row for row in operations if row["started_at"].date() <= LAST_KNOWN_DAY
        ],
    )
    for query, columns in [
        (queries.predict_task_failure, ["id", "probability"]),
        (queries.predict_run_duration, ["id", "predicted_seconds"]),
        (queries.forecast_daily_operations, ["account_id", "day", "forecast"]),
    ]:
        predictions = collect_sorted_tuples(query(spark, awkward_dir), *columns)
        assert predictions and all(0 <= row[-1] < np.inf for row in predictions)
        assert_same_rows(
            collect_sorted_tuples(query(spark, perturbed_dir), *columns), predictions
        )


def test_duration_model_predicts_default_without_training_rows(spark, awkward_dir):
    predictions_df = queries.predict_run_duration(
        spark, awkward_dir, train_before=datetime(2000, 1, 1)
    )
    assert set(collect_sorted_tuples(predictions_df, "predicted_seconds")) == {(1.0,)}


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    operations_pdf = table(large_sample_dir, "operations")
    counts = (
        operations_pdf.groupby(["account_id", operations_pdf.started_at.dt.date])
        .size()
        .to_dict()
    )
    rows = queries.forecast_daily_operations(spark, large_sample_dir).collect()
    assert len(rows) == 7 * len(
        {account for account, day in counts if day <= LAST_KNOWN_DAY}
    )
    assert all(row.actual == counts.get((row.account_id, row.day), 0) for row in rows)
    baseline_error = sum(
        abs(row.actual - counts.get((row.account_id, row.day - timedelta(days=7)), 0))
        for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < 0.9 * baseline_error


def test_forecast_captures_weekly_seasonality_and_uses_observed_level_for_new_account(
    spark,
):
    mondays = [
        ("weekly", datetime(2025, 1, 6) + timedelta(weeks=week)) for week in range(7)
    ]
    starts = [
        *mondays,
        *[("new", datetime(2025, 2, 20))] * 3,
        ("too late", datetime(2025, 2, 21)),
    ]
    operations_df = make_df(
        spark,
        "operations",
        [{"account_id": account, "started_at": ts} for account, ts in starts],
    )
    rows = collect_sorted_tuples(
        forecast.forecast_daily_operations(operations_df, date(2025, 2, 20)),
        "account_id",
        "day",
        "forecast",
    )
    assert [row[2] for row in rows] == [3] * 7 + [0, 0, 0, 1, 0, 0, 0]


@pytest.mark.parametrize(("half_life_weeks", "expected"), [(3, 1), (50, 4)])
def test_forecast_applies_time_decay_over_full_history(
    spark, half_life_weeks, expected
):
    # Four operations a day for half a year, then one a day for the last six weeks.
    starts = [
        datetime(2025, 2, 20) - timedelta(days=days_ago)
        for days_ago in range(220)
        for _ in range(1 if days_ago < 42 else 4)
    ]
    operations_df = make_df(
        spark, "operations", [{"account_id": "a", "started_at": ts} for ts in starts]
    )
    forecast_df = forecast.forecast_daily_operations(
        operations_df, date(2025, 2, 20), half_life_weeks
    )
    assert collect_sorted_tuples(forecast_df, "forecast") == [(expected,)] * 7


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_task_clusters_are_compact_and_converged(spark, request, folder):
    pdf = queries.cluster_task_profiles(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = pdf[["log_seconds", "failure_rate", "retry_rate"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() < 0.3 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("statuses", [["SUCCESS", "SUCCESS"], ["SUCCESS", "FAILED"]])
def test_clustering_handles_constant_features_and_fewer_tasks_than_clusters(
    spark, statuses
):
    timestamps = {"started_at": timestamp_at(0), "completed_at": timestamp_at(1)}
    rows = [
        timestamps | {"task_id": str(i), "status": status}
        for i, status in enumerate(statuses)
    ]
    clustered = profiles.cluster_task_profiles(
        make_df(spark, "task_runs", rows)
    ).collect()
    expected = [
        (str(n), float(np.log(61)), float(status == "FAILED"), 0.0)
        for n, status in enumerate(statuses)
    ]
    assert_same_rows([row[:-1] for row in clustered], expected)
    assert len({row.cluster for row in clustered}) == len(set(statuses))


def test_failure_messages_with_same_cause_share_a_topic(spark):
    # These messages and stack traces are synthetic.
    templates_by_cause = {
        "memory": [
            "Out of memory on worker {}",
            "Worker {} ran OUT OF MEMORY",
            "out of memory: worker 'w{}'",
        ],
        "lock": [
            "Lock wait exceeded by session {}",
            "Session {}: lock wait exceeded",
            "lock wait too long, session {}",
        ],
        "login": [
            "Credentials have expired ({})",
            "Expired credentials in 'vault{}'",
            "credentials expired {}",
        ],
    }
    rng = random.Random(0)
    rows = [
        {
            "id": f"{cause}-{i}",
            "status": "FAILED",
            "message": rng.choice(templates).format(i),
            "external_message": rng.choice(
                [None, "at jobs/load.py\n" * 2000, "at tools/copy.py"]
            ),
        }
        for cause, templates in templates_by_cause.items()
        for i in range(40)
    ]
    no_message_df = make_df(
        spark,
        "operations",
        [{"id": "silent", "operation_status": "FAILED"}, {"id": "passed"}],
    )
    result = topics.failure_message_topics(
        make_df(spark, "task_runs", rows), no_message_df
    ).collect()
    cause_topics = {(row.id.split("-")[0], row.topic) for row in result}
    assert len(result) == 121 and ("silent", None) in cause_topics
    assert len(cause_topics) == len({topic for _, topic in cause_topics}) == 4
    assert all(
        "memory" in row.topic_words for row in result if row.id.startswith("memory")
    )


def test_common_causes_keep_distinct_topics_despite_many_rare_words(spark):
    # These messages and stack traces are synthetic.
    trace = " ".join(
        f"q{''.join(letters)}"
        for letters in itertools.product(string.ascii_lowercase, repeat=3)
    )
    messages = {
        "memory": "worker ran out of memory",
        "credentials": "credentials have expired",
    }
    rows = [
        {"id": f"{word}-{n}", "message": message}
        for word, message in messages.items()
        for n in range(500)
    ]
    rows += [
        {
            "id": f"crash-{n}",
            "message": f"crash {'x' * (n + 2)}",
            "external_message": trace,
        }
        for n in range(4)
    ]
    failed_df = make_df(
        spark, "task_runs", [row | {"status": "FAILED"} for row in rows]
    )
    result = topics.failure_message_topics(
        failed_df, make_df(spark, "operations", [])
    ).collect()
    labelled = {
        (row.id.split("-")[0], row.topic, row.topic_words)
        for row in result
        if not row.id.startswith("crash")
    }
    assert len({topic for _, topic, _ in labelled}) == 2 and all(
        word in label for word, _, label in labelled
    )


def test_injected_anomalies_get_highest_scores(spark):
    rng = random.Random(0)
    runs = []
    task_runs = []
    operations = []

    def add_run(run_id, minutes, rows_affected, tasks="abc", attempts=1):
        timestamps = {
            "created_at": timestamp_at(0),
            "started_at": timestamp_at(1),
            "completed_at": timestamp_at(1 + minutes),
        }
        runs.append({"id": run_id, "pipeline_id": "p"} | timestamps)
        foreign_key = {"pipeline_run_id": run_id}
        task_runs.extend(
            foreign_key | {"task_id": task, "number_of_attempts": Decimal(attempts)}
            for task in tasks
        )
        operations.append(foreign_key | {"rows_affected": Decimal(rows_affected)})

    for i in range(400):
        duration_minutes = 10 * 3 ** rng.uniform(-1, 1)
        add_run(f"usual-{i}", duration_minutes, int(1000 * duration_minutes))
    add_run("slow", 3000, 10_000)
    add_run("retried", 10, 10_000, attempts=5)
    add_run("other-tasks", 10, 10_000, tasks="xyz")
    add_run("long-for-its-rows", 28, 3500)
    runs.append({"id": "bare"})
    tables = {"pipeline_runs": runs, "task_runs": task_runs, "operations": operations}
    scored = unusual.unusual_run_scores(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    ).collect()
    reasons = {row.id: row.main_reason for row in scored if row.score > 4}
    assert len(scored) == len(runs)
    assert reasons.pop("long-for-its-rows") in ("duration", "rows")
    assert reasons == {
        "slow": "duration",
        "retried": "retries",
        "other-tasks": "task_mix",
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_task_failure,
        queries.predict_run_duration,
        queries.forecast_daily_operations,
        queries.cluster_task_profiles,
        queries.failure_message_topics,
        queries.unusual_run_scores,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_anomaly_scores_and_topics_cover_all_edge_case_rows(spark, awkward_dir):
    scores = collect_sorted_tuples(
        queries.unusual_run_scores(spark, awkward_dir), "id", "score"
    )
    assert [run_id for run_id, _ in scores] == sorted(
        table(awkward_dir, "pipeline_runs").id
    )
    assert all(0 <= score < np.inf for _, score in scores)
    statuses = [
        *table(awkward_dir, "task_runs").status,
        *table(awkward_dir, "operations").operation_status,
    ]
    assert queries.failure_message_topics(spark, awkward_dir).count() == statuses.count(
        "FAILED"
    )
