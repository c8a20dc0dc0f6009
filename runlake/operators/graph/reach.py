"""Aggregate downstream reachability for many sources without materializing (source, node) pairs."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runlake.operators.graph.blocks import (
    compute_block_count,
    get_links_per_block,
    into_blocks,
    resolve_links,
)
from runlake.operators.graph.search import SEARCH_RESULT_SCHEMA, search_downstream
from runlake.operators.joins import adaptive_join, salted_join
from runlake.operators.keys import keep_last_per_key, union_all
from runlake.session import reliable_checkpoint

# Most searches finish within this many steps. Neighbouring blocks are merged into larger areas only after that.
_STEPS_BEFORE_MERGING = 3
_MAX_BROADCAST_AREAS = 2_000_000
_STARTS_PER_TASK = 4096
# An entry uses several times as much memory as a link.
_ENTRIES_PER_TASK = 250_000


def aggregate_downstream(nodes: DataFrame) -> DataFrame:
    """For each ``is_source`` node reachable from other nodes, return the number of those nodes (``nodes``), their
    count of distinct non-null ``label`` values (``labels``), and their maximum shortest-path distance (``hops``).

    Each block is searched from its entries: link targets whose distance from a source is known. A search returns
    partial aggregates and exits, which are entries of other blocks. Only these results are shuffled, and a block
    is searched again only when one of its entries is new or has a shorter distance.
    """
    (link_count,) = nodes.agg(
        F.sum(F.greatest(F.array_size("targets"), F.lit(1)))
    ).first()

    def compute_area_count(step: int) -> int:
        """Round up to a power of two so areas only ever merge, and an internal link never crosses areas again."""
        return (
            1
            << (
                compute_block_count(
                    nodes.sparkSession, link_count or 0, step // _STEPS_BEFORE_MERGING
                )
                - 1
            ).bit_length()
        )

    block_count = compute_area_count(0)
    partitioned_nodes = reliable_checkpoint(
        into_blocks(nodes, block_count)
        .withColumn("block", F.spark_partition_id())
        .drop("place")
    )
    links = resolve_links(partitioned_nodes, "block", "is_source").where(
        F.col("target").isNotNull()
    )
    links = reliable_checkpoint(_with_label_locality(links, partitioned_nodes))
    entries = links.where("target_is_source").select(
        F.col("target").alias("source"),
        F.col("target").alias("node"),
        "block",
        F.lit(0).alias("hops"),
    )
    entries = reliable_checkpoint(entries.distinct()).withColumn("is_news", F.lit(True))
    partial_aggregates = []
    cross_block_links = links.where(F.col("block") != F.col("target_block"))
    block_crossings = reliable_checkpoint(
        cross_block_links.select("target", "target_block", "block").distinct()
    )

    for step in itertools.count():
        area_count = compute_area_count(step)
        blocks_per_area = block_count // area_count
        area_crossings = block_crossings.where(
            _area_id("block", blocks_per_area)
            != _area_id("target_block", blocks_per_area)
        )
        results = reliable_checkpoint(
            _search_areas(links, area_crossings, entries, area_count, blocks_per_area)
        )
        partial_aggregates.append(
            results.where(F.col("exit").isNull()).withColumn("step", F.lit(step))
        )
        exits = results.where(F.col("exit").isNotNull())
        if exits.isEmpty():
            break
        entries = reliable_checkpoint(
            _propagate_entries(entries, exits, area_crossings)
        )
        if entries.where("is_news").isEmpty():
            break

    # A later search of a block includes all entries of earlier searches, so keep only its latest aggregates.
    label_count = F.count_distinct("label") + F.sum("local_labels")
    return (
        keep_last_per_key(
            union_all(partial_aggregates), ["source", "block", "label"], ["step"]
        )
        .groupBy(F.col("source").alias("node"))
        .agg(
            F.sum("nodes").alias("nodes"),
            label_count.alias("labels"),
            F.max("hops").alias("hops"),
        )
    )


def _with_label_locality(links: DataFrame, partitioned_nodes: DataFrame) -> DataFrame:
    """Add ``label_is_local``, which is true if the label occurs in only one block and can be counted there."""
    locality = partitioned_nodes.groupBy("label").agg(
        (F.min("block") == F.max("block")).alias("label_is_local")
    )
    cross_block_labels = reliable_checkpoint(
        locality.where(~F.col("label_is_local")).dropna()
    )
    flagged = adaptive_join(
        links,
        cross_block_labels,
        ["label"],
        row_bytes=F.octet_length("label"),
        spread_by="node",
    )
    return flagged.fillna({"label_is_local": True})


def _search_areas(
    links: DataFrame,
    area_crossings: DataFrame,
    entries: DataFrame,
    area_count: int,
    blocks_per_area: int,
) -> DataFrame:
    """Search each area of ``blocks_per_area`` blocks for the sources that have new or updated entries in it.

    If an area has too many entries to fit in one task's memory, or too many distinct starts for one task to finish
    quickly, it is replicated and its sources are hash-partitioned across the replicas.
    """
    entries = entries.withColumn("area", _area_id("block", blocks_per_area))
    active_entries = entries.join(
        entries.where("is_news").select("source", "area").distinct(), ["source", "area"]
    )
    estimated_starts = F.least(
        F.approx_count_distinct("source"), F.approx_count_distinct("node")
    )
    max_entries = min(get_links_per_block(links.sparkSession), _ENTRIES_PER_TASK)
    load_factor = F.greatest(
        F.count("*") / max_entries, estimated_starts / _STARTS_PER_TASK
    )
    replica_counts = active_entries.groupBy("area").agg(
        F.ceil(load_factor).cast("int").alias("copies")
    )
    if area_count <= _MAX_BROADCAST_AREAS:
        replica_counts = F.broadcast(replica_counts)
    exit_markers = area_crossings.select(
        "target", F.col("target_block").alias("block")
    ).distinct()
    replicated_links = (
        union_all(
            [
                links.select("node", "target", "block", "label", "label_is_local"),
                exit_markers,
            ]
        )
        .withColumn("area", _area_id("block", blocks_per_area))
        .join(replica_counts, "area")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    )
    salted_entries = active_entries.join(replica_counts, "area").withColumn(
        "copy", F.pmod(F.hash("source"), "copies")
    )
    grouped = (
        union_all([replicated_links, salted_entries])
        .drop("copies", "is_news")
        .groupBy("area", "copy")
    )
    return grouped.applyInArrow(
        search_downstream, from_arrow_schema(SEARCH_RESULT_SCHEMA)
    )


def _propagate_entries(
    entries: DataFrame, exits: DataFrame, area_crossings: DataFrame
) -> DataFrame:
    """Upsert the entries reached through ``exits``, setting ``is_news`` on those that are new or have fewer hops."""
    entry_points = area_crossings.select(F.col("target").alias("node"), "block")
    candidates = exits.select("source", F.col("exit").alias("node"), "hops")
    candidates = salted_join(
        candidates, entry_points, ["node"], spread_by="source", how="inner"
    )
    return (
        union_all(
            [
                entries.withColumn("is_news", F.lit(False)),
                candidates.withColumn("is_news", F.lit(True)),
            ]
        )
        .groupBy("source", "node", "block")
        .agg(F.min(F.struct("hops", "is_news")).alias("nearest"))
        .select("source", "node", "block", "nearest.*")
    )


def _area_id(block_column: str, blocks_per_area: int) -> Column:
    return F.floor(F.col(block_column) / blocks_per_area)
