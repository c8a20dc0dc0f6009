"""Tests for scratch paths for intermediate results and for concurrent execution."""

from unittest import mock

import pytest

from runlake.session import new_scratch_path, run_concurrently


def make_session_without_checkpoints(master, shared_dir=None):
    spark = mock.Mock()
    spark.conf.get.return_value = shared_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_shared_dir():
    spark = make_session_without_checkpoints("yarn", "hdfs:///shared/")
    first = new_scratch_path(spark, "work")
    second = new_scratch_path(spark, "work")
    assert first != second and first.startswith("hdfs:///shared/work-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session_without_checkpoints("yarn"), "work")


def test_run_concurrently_yields_earlier_results_before_raising(spark):
    results = run_concurrently(spark, lambda x: 1 / x, [1, 0, 2])
    assert next(results) == 1
    with pytest.raises(ZeroDivisionError):
        next(results)
