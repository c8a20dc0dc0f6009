"""Connected components, treating links as undirected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.operators.graph.blocks import compute_block_count, into_blocks
from runlake.operators.graph.in_block import merge_connected, make_block_mapper
from runlake.operators.joins import salted_join
from runlake.session import reliable_checkpoint


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return one row per ``node``, with ``group_id`` (the minimum id in its component) and ``group_size``.

    Each block contracts its local components to one root each. A node that appears in several blocks links their
    roots, and these cross-block links form the next, smaller graph. Root priorities are rehashed at each level, so
    no ordering of node ids can slow the contraction. ``links_df`` is read more than once.
    """
    level_dfs, link_count = [], links_df.count()
    links_df = links_df.select(
        "node", F.coalesce("target", "node").alias("target"), "place"
    )
    while link_count or not level_dfs:
        priority_cols = {
            f"{endpoint}_priority": F.xxhash64(F.lit(len(level_dfs)), endpoint)
            for endpoint in ("node", "target")
        }
        # A node has at most one root per block, which bounds the size of the collected set.
        level_df = reliable_checkpoint(
            into_blocks(
                links_df,
                compute_block_count(links_df.sparkSession, link_count, len(level_dfs)),
            )
            .drop("place")
            .withColumns(priority_cols)
            .mapInArrow(make_block_mapper(merge_connected), "node string, root string")
            .groupBy("node")
            .agg(F.sort_array(F.collect_set("root")).alias("roots"))
        )
        first_root = F.col("roots")[0]
        other_roots = F.slice("roots", F.lit(2), F.size("roots"))
        level_dfs.append(level_df.select("node", first_root.alias("root")))
        # Partitioning by both endpoints lets the links of one root span several blocks.
        root_links_df = level_df.select(
            first_root.alias("node"), F.explode(other_roots).alias("target")
        )
        links_df = root_links_df.distinct().withColumn(
            "place", F.struct("node", "target")
        )
        link_count = root_links_df.count()

    members_df = level_dfs.pop()
    for level_df in reversed(level_dfs):
        root_mapping_df = members_df.select(
            F.col("node").alias("root"), F.col("root").alias("top")
        )
        joined_df = salted_join(level_df, root_mapping_df, ["root"], spread_by="node")
        members_df = reliable_checkpoint(
            joined_df.select("node", F.coalesce("top", "root").alias("root"))
        )
    return assign_group_ids(members_df)


def assign_group_ids(members_df: DataFrame) -> DataFrame:
    """Convert (node, root) to (node, group_id, group_size), using each group's minimum node id as its ``group_id``."""
    groups_df = members_df.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(members_df, groups_df, ["root"], spread_by="node").drop("root")
