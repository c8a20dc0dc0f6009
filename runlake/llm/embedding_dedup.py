"""Deduplicate embeddings using the connected components of a neighbour graph, thresholded by cosine similarity."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.llm.batches import map_batch_slices
from runlake.llm.components import find_roots, with_component_id
from runlake.llm.neighbours import NeighbourGraph, SearchSettings, normalize_vectors
from runlake.operators.joins import adaptive_join, salted_join
from runlake.operators.keys import union_all
from runlake.session import reliable_checkpoint

_MOST_SEARCHES = 8
_COSINE_EPSILON = 1e-12
# Near zero, the error in an angle is about the square root of the rounding error in its cosine.
_ANGLE_EPSILON = 1e-5
_CROSS_CLUSTER_LINKS_SCHEMA = "node long, root long, other_root long, n_links long"


def cluster_embeddings(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose double-precision cosine similarity meets the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum id in its connected component), ``kept`` (whether its id is the component id) and
    ``audited_recall``. No link is below the threshold. Links between two vectors with full neighbour lists are
    counted exactly, but others may be missed. ``n_links`` is therefore audited against brute force, and the search
    is retried with new hyperplanes until vectors with full lists and the remaining vectors each reach the target
    recall. Raises ``RuntimeError`` if they never do.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Shorter vectors are
    zero-padded. Identical vectors, including duplicate rows, are searched once and all link to each other. A row
    with a null id is linked like any other, but never provides a component id and is never kept. Other columns are
    ignored. Empty input produces empty output.
    """
    rows = _prepare_vectors(embeddings)
    nodes = rows.filter(F.col("node").isNotNull()).groupBy("node")
    nodes = reliable_checkpoint(
        nodes.agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    )
    roots, link_counts, recall = _search_neighbours(nodes, settings)

    clustered = with_component_id(rows.drop("vector"), roots, "vec_id")
    return adaptive_join(
        clustered, link_counts, ["node"], row_bytes=16, spread_by="vec_id"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias(
            "kept"
        ),
        F.lit(recall).alias("audited_recall"),
    )


def count_intra_cluster_links(
    clusters: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Count the links within each cluster (``root``) exactly, without materializing them.

    Returns partial counts, so callers must sum ``n_links`` by ``node``.

    Nodes within half the threshold angle of the centroid form the cluster's core and all link to each other, so a
    tight cluster of any size needs no pairwise comparisons. The remaining nodes are compared with every node in
    the cluster, one pair of blocks per task.
    """
    with_centroids = adaptive_join(
        clusters,
        _compute_centroids(clusters),
        ["root"],
        row_bytes=F.size("centre") * 8,
        spread_by="node",
    )
    flag_core = partial(
        _with_core_flag,
        least_cosine=math.cos(math.acos(settings.threshold) / 2) + _COSINE_EPSILON,
    )
    flagged = reliable_checkpoint(
        map_batch_slices(
            with_centroids,
            flag_core,
            f"{clusters.schema.toDDL()}, in_core boolean",
            "vector",
        )
    )

    in_core = F.col("in_core")
    core_blocks = F.col("core_parts")
    non_core_blocks = F.col("rim_parts")
    part_size = 2 * settings.meeting_size
    sizes = flagged.groupBy("root").agg(
        F.ceil(F.count_if(in_core) / part_size).alias("core_parts"),
        F.ceil(F.count_if(~in_core) / part_size).alias("rim_parts"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_rows"),
    )
    flagged = adaptive_join(
        flagged, reliable_checkpoint(sizes), ["root"], row_bytes=32, spread_by="node"
    )
    core_counts = flagged.filter(in_core).select(
        "node", (F.col("core_rows") - F.col("copies")).alias("n_links")
    )
    block_id = F.when(in_core, non_core_blocks + F.pmod("node", core_blocks)).otherwise(
        F.pmod("node", non_core_blocks)
    )
    other_block_ids = F.sequence(
        F.lit(0), non_core_blocks + F.when(in_core, 0).otherwise(core_blocks) - 1
    )
    tiles = (
        flagged.filter(non_core_blocks > 0)
        .withColumn("part", block_id)
        .withColumn("other", F.explode(other_block_ids))
    )
    tiles = tiles.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        unit_vectors = normalize_vectors(tile["vector"])
        block_ids = tile["part"].to_numpy()
        is_linked = (unit_vectors @ unit_vectors.T >= settings.threshold) & (
            tile["other"].to_numpy()[:, None] == block_ids
        )
        np.fill_diagonal(is_linked, False)
        return pa.table(
            {"node": tile["node"], "n_links": is_linked @ tile["copies"].to_numpy()}
        )

    return core_counts.union(
        tiles.groupBy("root", "low", "high").applyInArrow(
            count_tile_links, "node long, n_links long"
        )
    )


def count_cross_cluster_links(
    clusters: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Count the links from each ``node`` in cluster ``root`` to the nodes in cluster ``other_root`` exactly.

    Returns partial counts, so callers must sum ``n_links``.

    For each pair of clusters, only nodes within the threshold angle of the other cluster's bounding ball are
    compared, one pair of blocks per task.
    """
    max_angle = math.acos(settings.threshold) + _ANGLE_EPSILON
    part_size = 2 * settings.meeting_size
    balls = _compute_bounding_balls(clusters)
    pair_keys = ["root", "other_root"]
    pairs = reliable_checkpoint(_find_nearby_ball_pairs(balls, max_angle, part_size))
    if pairs.isEmpty():
        return clusters.select(
            "node", "root", F.col("root").alias("other_root"), F.lit(0).alias("n_links")
        ).limit(0)
    other_balls = balls.withColumnRenamed("root", "other_root")
    ball_bytes = F.size("centre") * 8 + 24
    pairs = reliable_checkpoint(
        adaptive_join(
            pairs, other_balls, ["other_root"], row_bytes=ball_bytes, spread_by="root"
        )
    )
    candidates = _with_centroid_angle(
        adaptive_join(
            clusters,
            pairs,
            ["root"],
            row_bytes=ball_bytes,
            spread_by="node",
            how="inner",
        )
    )
    candidates = reliable_checkpoint(
        candidates.filter(F.col("angle") <= F.col("radius") + max_angle).drop(
            "angle", "radius"
        )
    )

    sizes = candidates.groupBy(*pair_keys).agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    sizes = reliable_checkpoint(
        sizes.join(sizes.toDF("other_root", "root", "other_parts"), pair_keys)
    )
    tiles = adaptive_join(
        candidates, sizes, pair_keys, row_bytes=32, spread_by="node", how="inner"
    )
    tiles = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
    )
    block_keys = F.array("root", F.pmod("node", "parts")), F.array(
        "other_root", "other"
    )
    tiles = tiles.withColumns(
        {"low": F.least(*block_keys), "high": F.greatest(*block_keys)}
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        unit_vectors = normalize_vectors(tile["vector"])
        copies = tile["copies"].to_numpy()
        is_low = tile["root"].to_numpy() < tile["other_root"].to_numpy()
        counts = np.zeros_like(copies)
        is_linked = unit_vectors[is_low] @ unit_vectors[~is_low].T >= settings.threshold
        counts[is_low], counts[~is_low] = (
            is_linked @ copies[~is_low],
            copies[is_low] @ is_linked,
        )
        return (
            tile.select(["node", *pair_keys])
            .append_column("n_links", pa.array(counts))
            .filter(counts > 0)
        )

    return reliable_checkpoint(
        tiles.groupBy("low", "high").applyInArrow(
            count_tile_links, _CROSS_CLUSTER_LINKS_SCHEMA
        )
    )


def _compute_centroids(clusters: DataFrame) -> DataFrame:
    means = (
        clusters.select("root", F.posexplode("vector"))
        .groupBy("root", "pos")
        .agg(F.avg("col").alias("mean"))
    )
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    return reliable_checkpoint(means.groupBy("root").agg(centroid.alias("centre")))


def _compute_bounding_balls(clusters: DataFrame) -> DataFrame:
    """Return each cluster's centroid (``centre``) and the maximum angle from it to any member (``radius``)."""
    centroids = _compute_centroids(clusters)
    angles = _with_centroid_angle(
        adaptive_join(
            clusters,
            centroids,
            ["root"],
            row_bytes=F.size("centre") * 8,
            spread_by="node",
        )
    )
    return reliable_checkpoint(
        centroids.join(
            angles.groupBy("root").agg(F.max("angle").alias("radius")), "root"
        )
    )


def _find_nearby_ball_pairs(
    balls: DataFrame, max_angle: float, part_size: int
) -> DataFrame:
    """Return (``root``, ``other_root``) pairs whose bounding balls are at most ``max_angle`` apart, in both orders."""
    num_blocks = balls.count() // part_size + 1
    tiles = balls.withColumn("part", F.pmod(F.xxhash64("root"), num_blocks))
    tiles = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tiles = tiles.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        roots, radii, block_ids, other_block_ids = (
            tile[name].to_numpy() for name in ("root", "radius", "part", "other")
        )
        with np.errstate(invalid="ignore"):
            unit_vectors = normalize_vectors(tile["centre"])
            is_near = (
                _cosines_to_angles(unit_vectors @ unit_vectors.T)
                <= radii[:, None] + radii + max_angle
            )
        left, right = np.nonzero(
            is_near
            & (other_block_ids[:, None] == block_ids)
            & (roots[:, None] != roots)
        )
        return pa.table({"root": roots[left], "other_root": roots[right]})

    return tiles.groupBy("low", "high").applyInArrow(
        find_tile_pairs, "root long, other_root long"
    )


def _with_centroid_angle(df: DataFrame) -> DataFrame:
    """Replace the ``centre`` column with ``angle``, the angle between ``centre`` and ``vector``."""

    def compute_angles(rows: pa.RecordBatch) -> dict:
        with np.errstate(invalid="ignore"):
            cosines = (
                normalize_vectors(rows["vector"]) * normalize_vectors(rows["centre"])
            ).sum(axis=1)
        return dict(
            zip(rows.column_names, rows.columns), angle=_cosines_to_angles(cosines)
        )

    return map_batch_slices(
        df,
        compute_angles,
        f"{df.drop('centre').schema.toDDL()}, angle double",
        "vector",
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles. NaN maps to pi, so the bounding ball of a zero centroid covers the whole sphere."""
    return np.arccos(np.nan_to_num(cosines, nan=-1.0).clip(-1, 1))


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, the zero-padded ``vector`` and its 64-bit hash ``node`` (both null for invalid vectors)."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists("embedding", lambda value: value != 0), F.col("embedding")
    )
    rows = embeddings.select(F.col("vec_id").cast("long"), valid_vector.alias("vector"))
    max_dim = rows.agg(F.max(F.array_size("vector"))).first()[0] or 0
    zero = F.lit(0).cast(rows.schema["vector"].dataType.elementType)
    rows = rows.withColumn(
        "vector",
        F.concat("vector", F.array_repeat(zero, max_dim - F.array_size("vector"))),
    )
    return rows.withColumn(
        "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))
    )


def _search_neighbours(
    nodes: DataFrame, settings: SearchSettings
) -> tuple[DataFrame, DataFrame, float]:
    """Search until the target recall is met, and return the component roots, link counts and estimated recall."""
    graph = NeighbourGraph.unlinked(nodes, settings)
    for _ in range(_MOST_SEARCHES):
        graph = graph.seeded().descended()
        roots, link_counts = _roots_and_link_counts(graph)
        recall = _estimate_recall(graph.lists, link_counts, settings)
        if recall >= settings.min_recall:
            return roots, link_counts, recall
    raise RuntimeError(
        f"Recall is {recall:.3f} after {_MOST_SEARCHES} searches. Allow larger meetings or lists."
    )


def _roots_and_link_counts(graph: NeighbourGraph) -> tuple[DataFrame, DataFrame]:
    nodes, settings = graph.lists, graph.settings
    links = graph.entries().filter(F.col("cosine") >= settings.threshold)
    roots = find_roots(graph.ties.union(links.select("node", "other")))
    # A link appears in the neighbour list of any endpoint whose list is not full. Links between two nodes with
    # full lists are counted separately.
    is_full = F.col("links") >= settings.most_neighbours
    listed_links = links.filter(~is_full).select("node", "other")
    listed_links = reliable_checkpoint(
        listed_links.union(listed_links.select("other", "node")).distinct()
    )
    weights = nodes.select(
        F.col("node").alias("other"), F.col("copies").alias("n_links")
    )
    listed_links = salted_join(
        listed_links, weights, ["other"], spread_by="node", how="inner"
    ).drop("other")
    duplicate_counts = nodes.filter(F.col("copies") > 1).select(
        "node", (F.col("copies") - 1).alias("n_links")
    )
    link_counts = listed_links.unionByName(duplicate_counts)
    if not nodes.filter(is_full).isEmpty():
        clusters = adaptive_join(
            nodes.filter(is_full), roots, ["node"], row_bytes=16, spread_by="node"
        )
        clusters = reliable_checkpoint(
            clusters.select(
                "node", "vector", "copies", F.coalesce("root", "node").alias("root")
            )
        )
        link_counts = link_counts.unionByName(
            count_intra_cluster_links(clusters, settings)
        )
        if clusters.agg(F.min("root") < F.max("root")).first()[0]:
            cross_links = count_cross_cluster_links(clusters, settings)
            link_counts = link_counts.unionByName(cross_links.select("node", "n_links"))
            roots = find_roots(
                roots.toDF("node", "target").union(
                    cross_links.select("root", "other_root")
                )
            )
    return roots, reliable_checkpoint(
        link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )


def _estimate_recall(
    lists: DataFrame, link_counts: DataFrame, settings: SearchSettings
) -> float:
    """Estimate the mean per-node recall of ``link_counts`` for full and non-full neighbour lists, and return the lower.

    Samples ``audit_size`` nodes from each stratum and compares them with all nodes by brute force. A node's exact
    duplicates need no search and are excluded.
    """
    nodes = lists.select(
        "node",
        "vector",
        "copies",
        (F.col("links") >= settings.most_neighbours).alias("is_full"),
    )
    strata = (
        nodes.filter(condition).orderBy("node").limit(settings.audit_size)
        for condition in ("is_full", "NOT is_full")
    )
    sample_df = reliable_checkpoint(union_all(list(strata)))
    sample_table = sample_df.toArrow()
    if not sample_table.num_rows:
        return 1.0
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        (sample_table["node"].to_numpy(), normalize_vectors(sample_table["vector"]))
    )

    def count_true_links(rows: pa.RecordBatch) -> dict:
        sample_ids, unit_vectors = broadcast_sample.value
        is_linked = (
            unit_vectors @ normalize_vectors(rows["vector"]).T
            >= settings.threshold + _COSINE_EPSILON
        )
        true_links = (
            is_linked & (sample_ids[:, None] != rows["node"].to_numpy())
        ) @ rows["copies"].to_numpy()
        return {
            "node": sample_ids[true_links > 0],
            "true_links": true_links[true_links > 0],
        }

    ground_truth = map_batch_slices(
        nodes, count_true_links, "node long, true_links long", "vector"
    )
    ground_truth = ground_truth.groupBy("node").agg(
        F.sum("true_links").alias("true_links")
    )
    compared = ground_truth.join(link_counts, "node", "left").join(
        F.broadcast(sample_df.drop("vector")), "node"
    )
    node_recall = F.least(
        (F.zeroifnull("n_links") - F.col("copies") + 1) / F.col("true_links"),
        F.lit(1.0),
    )
    return min(
        (
            recall
            for _, recall in compared.groupBy("is_full")
            .agg(F.avg(node_recall))
            .collect()
        ),
        default=1.0,
    )


def _with_core_flag(rows: pa.RecordBatch, least_cosine: float) -> dict:
    # A cluster that surrounds the origin can have a zero centroid, in which case it has no core nodes.
    with np.errstate(invalid="ignore"):
        cosines = (
            normalize_vectors(rows["vector"]) * normalize_vectors(rows["centre"])
        ).sum(axis=1)
    return dict(zip(rows.column_names, rows.columns), in_core=cosines >= least_cosine)
