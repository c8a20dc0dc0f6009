"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import pytest

from runlake.plans.reports import queries
from tests.support.compare import connect

DATA_DIR_FIXTURES = ["large_sample_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_quantiles_have_small_rank_error(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = connect(folder).sql("""
        SELECT integration, operation_type, list(operation_duration) FROM operations
        WHERE isfinite(operation_duration) AND operation_duration >= 0 GROUP BY ALL
    """)
    durations = {row[:2]: row[2] for row in exact.fetchall()}
    estimates = queries.approx_duration_quantiles(spark, folder).collect()
    assert len(estimates) == len(durations)
    for row in estimates:
        values = durations[row[:2]]
        assert row.operations == len(values) and min(
            values
        ) <= row.p50 <= row.p95 <= row.p99 <= max(values)
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_weekly_distinct_counts_are_within_five_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = connect(folder).sql("""
        SELECT integration, day, count(*),
               count(DISTINCT (account_id, operation_name)) FILTER (account_id || operation_name IS NOT NULL),
               count(DISTINCT pipeline_run_id)
        FROM (SELECT DISTINCT integration, started_at::DATE AS day FROM operations) JOIN operations USING (integration)
        WHERE started_at::DATE BETWEEN day - 6 AND day
        GROUP BY ALL
    """)
    weekly_counts = {row[:2]: row[2:] for row in exact.fetchall()}
    estimates = queries.approx_active_assets(spark, folder).collect()
    assert len(estimates) == len(weekly_counts)
    for row in estimates:
        operation_count, *distinct_counts = weekly_counts[row[:2]]
        assert row.operations_7d == operation_count
        assert [row.assets_7d, row.runs_7d] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
