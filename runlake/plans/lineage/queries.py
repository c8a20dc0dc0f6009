"""Entry points that run the lineage jobs on a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlake.entities import OPERATIONS, PIPELINE_RUNS
from runlake.plans.lineage import dependencies
from runlake.session import new_scratch_path
from runlake.sources.exports import Exports
from runlake.storage.versioned import publish


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dependencies as a table of resolved edges, and return it."""
    edges = dependencies.dependency_edges(_operations(spark, data_dir))
    return publish(edges, new_scratch_path(spark, "dependency-edges"))


def dependency_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's topological depth in the dependency graph."""
    return dependencies.dependency_depth(_operations(spark, data_dir))


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's critical path, which determines its minimum possible duration."""
    return dependencies.critical_path(_operations(spark, data_dir))


def failure_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operations and runs downstream of each failed operation."""
    return dependencies.failure_blast_radius(_operations(spark, data_dir))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the dependency graph."""
    return dependencies.lineage_components(_operations(spark, data_dir))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations in dependency cycles, which indicate corrupt lineage."""
    return dependencies.dependency_cycles(_operations(spark, data_dir))


def asset_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank data assets by how much other work depends on them."""
    return dependencies.asset_rank(_operations(spark, data_dir))


def stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data asset and whether any upstream dependency was built more recently."""
    return dependencies.stale_assets(_operations(spark, data_dir))


def upstream_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-pipeline dependencies, for impact analysis before pausing a pipeline."""
    return dependencies.upstream_feeds(
        _operations(spark, data_dir), Exports(spark, data_dir).table(PIPELINE_RUNS)
    )


def _operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Exports(spark, data_dir).table(OPERATIONS, spread=True)
