"""Compute longest path lengths and identify the nodes that have none because they reach a cycle."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.operators.graph.blocks import compute_block_count, into_blocks
from runlake.operators.graph.in_block import (
    make_block_mapper,
    settle_paths,
    shorten_paths,
)
from runlake.operators.joins import salted_join
from runlake.operators.keys import union_all
from runlake.session import reliable_checkpoint


def longest_paths(links: DataFrame) -> DataFrame:
    """Return one row per node with its columns and ``length``, the maximum total ``weight`` of a path from it.

    Weights are per node and must be non-negative. ``length`` is null if the node can reach a cycle.
    ``links`` is read more than once.

    Most nodes settle within their block in the first pass. If the rest still span several blocks, each block is
    contracted to its boundary: its nodes are linked directly to their external dependencies, and nodes without
    dependents are deferred until the end. A deep run therefore takes a few steps rather than one per block.
    """
    node_columns = [column for column in links.columns if column != "target"]
    # Each row gives two lower bounds on the node's length: ``floor``, and ``offset`` plus the target's length.
    weight = F.col("weight").cast("double")
    pending = links.withColumns(
        {"floor": weight, "offset": weight, "is_only_row": F.lit(False)}
    )
    schema = pending.schema.toNullable()
    pending_count = links.count()
    levels = []
    for step in itertools.count():
        block_count = compute_block_count(links.sparkSession, pending_count, step)
        should_contract = step > 0 and block_count > 1
        if should_contract:
            # Pointer jumping: skipping nodes with a single dependency doubles a link's span at every step, so even
            # a chain scattered across blocks takes a logarithmic number of steps.
            pending = reliable_checkpoint(pending)
            pending = _compress_paths(pending, pending.filter("is_only_row"))
        mapper = make_block_mapper(shorten_paths if should_contract else settle_paths)
        state = reliable_checkpoint(
            into_blocks(pending, block_count).mapInArrow(mapper, schema)
        )
        row_count, pending_count = state.agg(F.count("*"), F.count("target")).first()
        settled = state.filter(F.col("target").isNull())
        pending = state.filter(F.col("target").isNotNull())
        lengths = settled.select(*node_columns, F.col("floor").alias("length"))
        deferred = None
        # If nothing settled, or a single task processed every row, any node still pending depends on a cycle.
        if pending_count in (0, row_count) or block_count == 1:
            break
        if should_contract:
            pending, deferred = _split_by_has_dependents(pending)
            deferred = _compress_paths(deferred, settled)
            pending_count = pending.count()
        levels.append((lengths, deferred))
        pending = _compress_paths(pending, settled)

    lengths = union_all([lengths, pending.select(*node_columns).distinct()])
    for level_lengths, deferred in reversed(levels):
        deferred_lengths = (
            []
            if deferred is None
            else [
                reliable_checkpoint(_finalize_lengths(deferred, lengths, node_columns))
            ]
        )
        lengths = union_all([level_lengths, *deferred_lengths, lengths])
    return lengths


def _split_by_has_dependents(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    targets = pending.select(
        F.col("target").alias("node"), F.lit(True).alias("is_awaited")
    ).distinct()
    flagged = reliable_checkpoint(
        salted_join(pending, targets, ["node"], spread_by="target")
    )
    return tuple(
        flagged.filter(condition).select(*pending.columns)
        for condition in ("is_awaited", "is_awaited IS NULL")
    )


def _finalize_lengths(
    pending: DataFrame, lengths: DataFrame, node_columns: list[str]
) -> DataFrame:
    """Compute the final lengths of nodes whose targets all have a row in ``lengths``."""
    joined = salted_join(
        pending,
        lengths.select(F.col("node").alias("target"), "length"),
        ["target"],
        spread_by="node",
    )
    is_acyclic = F.every(F.col("target").isNull() | F.col("length").isNotNull())
    max_length = F.max(F.greatest("floor", F.col("offset") + F.col("length")))
    return joined.groupBy(*node_columns).agg(
        F.when(is_acyclic, max_length).alias("length")
    )


def _compress_paths(pending: DataFrame, single_row_nodes: DataFrame) -> DataFrame:
    """Replace each target found in ``single_row_nodes`` with its own target, updating ``floor`` and ``offset``."""
    next_links = single_row_nodes.select(
        F.col("node").alias("target"),
        F.struct("target", "floor", "offset").alias("next"),
    )
    compressed = salted_join(
        pending, next_links, ["target"], spread_by="node"
    ).withColumns(
        {
            "target": F.when(F.col("next").isNull(), F.col("target")).otherwise(
                F.col("next.target")
            ),
            "floor": F.greatest("floor", F.col("offset") + F.col("next.floor")),
            "offset": F.col("offset") + F.coalesce("next.offset", F.lit(0.0)),
        }
    )
    return compressed.select(*pending.columns)
