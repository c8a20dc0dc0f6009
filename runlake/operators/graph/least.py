"""Find the minimum value reachable from each node in a cyclic or acyclic graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.operators.joins import salted_join
from runlake.operators.keys import union_all
from runlake.session import reliable_checkpoint


def min_reachable_value(values: DataFrame, links: DataFrame) -> DataFrame:
    """Return, for each ``node`` in ``values``, the minimum non-null ``value`` over itself and all nodes it reaches.

    In each iteration a node reads from its targets and its relay: the lowest-hash node it is known to reach. Relays
    advance by pointer jumping, so values propagate quickly along a long chain or cycle regardless of their order.
    """
    links = links.select("node", "target")
    state = values.select(
        "node",
        "value",
        F.struct(F.xxhash64("node").alias("rank"), "node").alias("relay"),
    )
    while True:
        links_with_relays = links.union(state.select("node", "relay.node"))
        target_state = state.toDF("target", "offer", "relay")
        messages = salted_join(
            links_with_relays, target_state, ["target"], spread_by="node", how="inner"
        ).drop("target")
        min_exprs = (
            F.min(column).alias(column) for column in ("value", "offer", "relay")
        )
        merged = reliable_checkpoint(
            union_all([state, messages]).groupBy("node").agg(*min_exprs)
        )
        state = merged.select("node", F.least("value", "offer").alias("value"), "relay")
        if merged.filter(
            ~F.least("value", "offer").eqNullSafe(F.col("value"))
        ).isEmpty():
            return state.drop("relay")
