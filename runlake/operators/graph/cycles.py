"""Find the strongly connected components that contain a cycle."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.operators.graph.blocks import compute_block_count, into_blocks
from runlake.operators.graph.components import assign_group_ids
from runlake.operators.graph.in_block import group_cycles, make_block_mapper
from runlake.operators.graph.least import min_reachable_value
from runlake.operators.graph.paths import longest_paths
from runlake.operators.joins import salted_join
from runlake.operators.keys import union_all
from runlake.session import reliable_checkpoint


def find_cyclic_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with the ``group_id`` and ``group_size`` of its strongly connected component.

    Most of a graph cannot reach a cycle and is trimmed first. Two passes then alternate, with a trim after each,
    until no links remain: a local pass extracts components contained in a single block, and a colouring pass
    extracts components that span blocks and splits the remaining graph. ``links`` is read more than once.
    """
    links = links.select("node", "target", "place")
    member_dfs = [links.select("node", F.col("node").alias("root")).limit(0)]
    for step in itertools.count():
        links = reliable_checkpoint(_trim_acyclic_links(links))
        if not (link_count := links.count()):
            return assign_group_ids(reliable_checkpoint(union_all(member_dfs)))
        members, links = (
            _extract_components_by_colouring(links, step)
            if step % 2
            else _extract_local_components(links, link_count)
        )
        member_dfs.append(members)


def _trim_acyclic_links(links: DataFrame) -> DataFrame:
    lengths = longest_paths(links.withColumn("weight", F.lit(0)))
    reaching_cycle = lengths.filter(F.col("length").isNull()).select(
        F.col("node").alias("target")
    )
    return salted_join(
        links, reaching_cycle, ["target"], spread_by="node", how="left_semi"
    )


def _extract_local_components(
    links: DataFrame, link_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of components with no path out of their block, and the remaining links."""
    blocks = into_blocks(
        links, compute_block_count(links.sparkSession, link_count, step=0)
    ).select("node", "target")
    local_nodes = reliable_checkpoint(
        blocks.mapInArrow(make_block_mapper(group_cycles), "node string, root string")
    )
    return local_nodes.dropna(), reliable_checkpoint(
        salted_join(links, local_nodes, ["node"], spread_by="target", how="left_anti")
    )


def _extract_components_by_colouring(
    links: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Colour each node by its lowest-ranked descendant and ancestor, using a random ranking.

    If both are the same node, the coloured node belongs to that node's component. All nodes in a component share
    a colour, so links between colours can be dropped. Returns the members found and the remaining links.
    """
    ranked = links.select(
        "node", F.struct(F.xxhash64(F.lit(seed), "node"), "node").alias("value")
    ).distinct()
    reversed_links = links.select(
        F.col("target").alias("node"), F.col("node").alias("target")
    )
    forward_min, backward_min = (
        min_reachable_value(ranked, graph).select("node", "value.node")
        for graph in (links, reversed_links)
    )
    colours = reliable_checkpoint(
        forward_min.toDF("node", "ahead").join(
            backward_min.toDF("node", "behind"), "node"
        )
    )
    colours = colours.select("node", F.struct("ahead", "behind").alias("colour"))
    coloured = salted_join(
        links.join(colours, "node"),
        colours.toDF("target", "target_colour"),
        ["target"],
        spread_by="node",
        keys_from=links,
    )
    target = F.when(F.col("colour") == F.col("target_colour"), F.col("target"))
    root = F.when(
        F.col("colour.ahead") == F.col("colour.behind"), F.col("colour.ahead")
    )
    pruned = reliable_checkpoint(
        coloured.select("node", target.alias("target"), "place", root.alias("root"))
    )
    # Every node is trivially strongly connected to itself. It is on a cycle only if it has a link within its component.
    members = pruned.dropna(subset=["root", "target"]).select("node", "root").distinct()
    return members, pruned.filter(F.col("root").isNull()).drop("root")
