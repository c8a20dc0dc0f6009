"""Lineage derived from the nested ``dependencies`` of operations.

An operation has an edge to each stored operation whose id appears as a string in its dependencies array. Ids are
deduplicated; non-string elements, non-array values and invalid JSON produce no edges. Edges may cross runs and
accounts, and may form cycles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import FAILED, SUCCESS
from runlake.functions.documents import string_elements
from runlake.functions.measures import all_not_null, valid_duration
from runlake.functions.times import timestamp_ntz_literal, seconds_between
from runlake.operators.graph.blocks import resolve_links
from runlake.operators.graph.components import connected_components
from runlake.operators.graph.cycles import find_cyclic_components
from runlake.operators.graph.least import min_reachable_value
from runlake.operators.graph.paths import longest_paths
from runlake.operators.graph.rank import page_rank
from runlake.operators.graph.reach import aggregate_downstream
from runlake.operators.joins import salted_join
from runlake.operators.keys import union_all
from runlake.session import reliable_checkpoint


def dependency_edges(operations: DataFrame) -> DataFrame:
    """Return one row per operation and dependency id, with the upstream status and the wait after it completed."""
    edges = operations.select(
        F.col("id").alias("operation_id"),
        "pipeline_run_id",
        "started_at",
        F.explode(_dependency_ids()).alias("depends_on"),
    )
    upstream = operations.select(
        F.col("id").alias("depends_on"),
        F.struct("operation_status", "pipeline_run_id", "completed_at").alias(
            "upstream"
        ),
    )
    return salted_join(
        edges, upstream, ["depends_on"], spread_by="operation_id"
    ).select(
        "operation_id",
        "depends_on",
        F.col("upstream").isNotNull().alias("resolved"),
        F.col("upstream.operation_status").alias("upstream_status"),
        (F.col("pipeline_run_id") == F.col("upstream.pipeline_run_id")).alias(
            "same_run"
        ),
        seconds_between("upstream.completed_at", "started_at")
        .cast("double")
        .alias("wait_seconds"),
    )


def dependency_depth(operations: DataFrame) -> DataFrame:
    """Return each operation's out-degree and topological depth. The depth is null if it can reach a cycle."""
    edges = reliable_checkpoint(resolve_links(_to_graph_nodes(operations)))
    path_lengths = longest_paths(edges.withColumn("weight", F.lit(1)))
    return (
        union_all(
            [edges.select("node", "target"), path_lengths.select("node", "length")]
        )
        .groupBy(F.col("node").alias("id"))
        .agg(
            F.count("target").cast("int").alias("links"),
            (F.max("length") - 1).cast("int").alias("depth"),
        )
    )


def critical_path(operations: DataFrame) -> DataFrame:
    """Return the longest duration-weighted path within each run, which is the run's minimum possible duration.

    Operations that can reach a cycle within the run count as ``blocked`` and are excluded from all paths.
    """
    run_key = "pipeline_run_id"
    weight = F.coalesce(valid_duration(), F.lit(0.0)).alias("weight")
    edges = (
        resolve_links(
            _to_graph_nodes(operations.filter(all_not_null(run_key)), run_key, weight),
            run_key,
        )
        .withColumn(
            "target",
            F.when(F.col(run_key) == F.col(f"target_{run_key}"), F.col("target")),
        )
        .drop(f"target_{run_key}")
    )
    longest_path = F.max(
        F.when(F.col("length").isNotNull(), F.struct("length", "node"))
    )
    return (
        longest_paths(reliable_checkpoint(edges))
        .groupBy(run_key)
        .agg(
            F.count("*").alias("operations"),
            F.sum("weight").alias("total_seconds"),
            F.count_if(F.col("length").isNull()).alias("blocked"),
            longest_path["length"].alias("path_seconds"),
            longest_path["node"].alias("last_operation_id"),
        )
    )


def failure_blast_radius(operations: DataFrame) -> DataFrame:
    """Count the operations and runs downstream of each failed operation, and the hops to the farthest operation."""
    has_failed = F.col("operation_status").eqNullSafe(FAILED)
    downstream_totals = aggregate_downstream(
        _to_graph_nodes(
            operations,
            has_failed.alias("is_source"),
            F.col("pipeline_run_id").alias("label"),
        )
    )
    return (
        operations.filter(has_failed)
        .join(downstream_totals.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "id",
            "operation_name",
            F.coalesce("nodes", F.lit(0)).alias("downstream_operations"),
            F.coalesce("labels", F.lit(0)).alias("downstream_runs"),
            F.coalesce("hops", F.lit(0)).alias("max_hops"),
        )
    )


def lineage_components(operations: DataFrame) -> DataFrame:
    """Group operations into connected components, which can be replayed or archived independently."""
    components = connected_components(
        reliable_checkpoint(resolve_links(_to_graph_nodes(operations)))
    )
    return components.toDF("id", "component_id", "component_size")


def dependency_cycles(operations: DataFrame) -> DataFrame:
    """Return operations that directly or transitively depend on themselves, with their strongly connected component."""
    components = find_cyclic_components(
        reliable_checkpoint(resolve_links(_to_graph_nodes(operations)))
    )
    return operations.select("id", "pipeline_run_id").join(
        components.withColumnRenamed("node", "id"), "id"
    )


def asset_rank(operations: DataFrame) -> DataFrame:
    """Rank each account's data assets with PageRank, by how much work depends on them directly or transitively."""
    asset_operations = operations.filter(all_not_null("account_id", "operation_name"))
    edges = _asset_edges(asset_operations)
    scores = page_rank(
        reliable_checkpoint(
            asset_operations.select(_asset_key().alias("node")).distinct()
        ),
        edges,
    )
    dependent_counts = edges.groupBy(F.col("target").alias("node")).count()
    return scores.join(dependent_counts, "node", "left").select(
        "node.*", F.coalesce("count", F.lit(0)).alias("dependents"), "score"
    )


def stale_assets(operations: DataFrame) -> DataFrame:
    """Find the latest build among each data asset and its transitive dependencies, and the asset's lag behind it.

    An asset is 'fresh' if its own build is the latest or tied for latest. Other ties go to the first asset by name.
    """
    asset_operations = operations.filter(all_not_null("account_id", "operation_name"))
    succeeded_at = F.when(F.col("operation_status") == SUCCESS, F.col("completed_at"))
    assets = reliable_checkpoint(
        asset_operations.groupBy(_asset_key().alias("node")).agg(
            F.max(succeeded_at).alias("built_at")
        )
    )
    built_at = F.col("built_at")
    age = timestamp_ntz_literal(datetime(1970, 1, 1)) - built_at
    own_build = F.when(
        built_at.isNotNull(), F.struct(age.alias("age"), "node", "built_at")
    )
    latest_builds = min_reachable_value(
        assets.withColumn("value", own_build), _asset_edges(asset_operations)
    )
    is_fresh = built_at == F.col("value.built_at")
    source = F.when(is_fresh, own_build).otherwise(F.col("value"))
    return assets.join(latest_builds, "node").select(
        "node.*",
        "built_at",
        F.when(built_at.isNull(), "never_built")
        .when(is_fresh, "fresh")
        .otherwise("stale")
        .alias("state"),
        source["node"]["account_id"].alias("source_account_id"),
        source["node"]["operation_name"].alias("source_name"),
        source["built_at"].alias("source_built_at"),
        seconds_between(built_at, source["built_at"])
        .cast("double")
        .alias("behind_seconds"),
    )


def upstream_feeds(operations: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate cross-pipeline dependencies per pipeline pair, with usage counts and the maximum input age at use."""
    run_pipelines = runs.select(
        F.col("id").alias("pipeline_run_id"), "pipeline_id"
    ).dropna()
    projected = operations.select(
        "id",
        "pipeline_run_id",
        "operation_name",
        "started_at",
        "completed_at",
        "dependencies",
    )
    enriched = reliable_checkpoint(
        salted_join(
            projected, run_pipelines, ["pipeline_run_id"], spread_by="id", how="inner"
        )
    )
    edges = enriched.withColumn("target", F.explode(_dependency_ids()))
    upstream = enriched.select(
        "id", F.struct("pipeline_id", "operation_name", "completed_at")
    ).toDF("target", "upstream")
    return (
        salted_join(edges, upstream, ["target"], spread_by="id", how="inner")
        .filter(F.col("pipeline_id") != F.col("upstream.pipeline_id"))
        .groupBy(
            "pipeline_id", F.col("upstream.pipeline_id").alias("upstream_pipeline_id")
        )
        .agg(
            F.count("*").alias("links"),
            F.count_distinct("pipeline_run_id").alias("runs"),
            F.count_distinct("upstream.operation_name").alias("assets"),
            F.max("started_at").alias("last_used_at"),
            F.max(seconds_between("upstream.completed_at", "started_at"))
            .cast("double")
            .alias("max_input_age_seconds"),
        )
    )


def _asset_key() -> Column:
    return F.struct("account_id", "operation_name")


def _asset_edges(asset_operations: DataFrame) -> DataFrame:
    """Return the distinct edges between assets, excluding self-loops."""
    return reliable_checkpoint(
        resolve_links(
            _to_graph_nodes(asset_operations, _asset_key().alias("asset")), "asset"
        )
        .filter(F.col("asset") != F.col("target_asset"))
        .select(F.col("asset").alias("node"), F.col("target_asset").alias("target"))
        .distinct()
    )


def _dependency_ids() -> Column:
    return F.array_distinct(string_elements(F.col("dependencies")))


def _to_graph_nodes(operations: DataFrame, *columns: Column | str) -> DataFrame:
    """Convert operations to graph nodes. Most edges stay within a run, and nearly all the rest within an account."""
    locality_key = F.struct("account_id", "pipeline_run_id", "started_at")
    return operations.select(
        F.col("id").alias("node"),
        _dependency_ids().alias("targets"),
        locality_key.alias("place"),
        *columns,
    )
