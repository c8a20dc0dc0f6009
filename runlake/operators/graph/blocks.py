"""Link resolution and partitioning of a graph into blocks that fit in a task's memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.operators.joins import salted_join

BLOCK_LINKS_SETTING = "spark.runlake.graph.blockLinks"
_DEFAULT_BLOCK_LINKS = 1_000_000
_BLOCK_MERGE_FACTOR = 8
# Most graphs converge within a few steps, where small blocks work as well as full-size ones.
_SMALL_BLOCK_LINKS = 250_000
_SMALL_BLOCK_STEPS = 4


def resolve_links(nodes_df: DataFrame, *target_columns: str) -> DataFrame:
    """Explode nodes into links, keeping their other columns and adding ``target_<column>`` for each of ``target_columns``.

    Targets that match no node become null. The join is salted, so it tolerates one node being the target of most links.
    """
    exploded_df = nodes_df.withColumn("target", F.explode_outer("targets")).drop(
        "targets"
    )
    target_lookup_df = nodes_df.select(
        F.col("node").alias("target"),
        F.lit(True).alias("_known"),
        *(F.col(column).alias(f"target_{column}") for column in target_columns),
    )
    joined_df = salted_join(exploded_df, target_lookup_df, ["target"], spread_by="node")
    return joined_df.withColumn(
        "target", F.when(F.col("_known"), F.col("target"))
    ).drop("_known")


def get_links_per_block(spark: SparkSession) -> int:
    """Return the approximate maximum number of links a task may hold in memory."""
    return int(spark.conf.get(BLOCK_LINKS_SETTING, str(_DEFAULT_BLOCK_LINKS)))


def compute_block_count(spark: SparkSession, links: int, step: int) -> int:
    """Return the number of blocks needed to keep each within the size limit.

    The first step also uses every core. Later steps use progressively fewer blocks to reduce cross-block links, but
    the maximum block size is used only if the graph has not converged after the first few steps.
    """
    max_block_size = get_links_per_block(spark)
    block_size = (
        min(max_block_size, _SMALL_BLOCK_LINKS)
        if step < _SMALL_BLOCK_STEPS
        else max_block_size
    )
    min_parallelism = spark.sparkContext.defaultParallelism // _BLOCK_MERGE_FACTOR**step
    return max(math.ceil(links / block_size), min_parallelism, 1)


def into_blocks(links: DataFrame, blocks: int) -> DataFrame:
    """Range-partition links into one roughly equal-sized partition per block, co-locating all links of a node."""
    return links.repartitionByRange(blocks, "place", "node")
