"""PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.operators.joins import SaltedRows
from runlake.operators.keys import union_all
from runlake.session import reliable_checkpoint

_STEPS_PER_CHECKPOINT = 5


def page_rank(
    nodes: DataFrame, links: DataFrame, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return the ``score`` of each ``node`` after exactly ``iterations`` steps over distinct (node, target) links.

    Scores start uniform and sum to 1; dangling nodes distribute their score to all nodes. Each step therefore adds
    the same amount to every node and is otherwise linear: the final score is a weighted sum of the flow reaching a
    node over 0, 1, 2, ... links when every node sends one unit. These flows need no global aggregate between steps
    and cover progressively fewer nodes, and the weights are derived afterwards from one sum per step. Both inputs
    are read more than once.
    """
    shares = links.groupBy("node").agg((damping / F.count("*")).alias("share"))
    weighted_links = reliable_checkpoint(
        SaltedRows(links, ["node"], spread_by="target").join(shares)
    )
    salted_links = SaltedRows(weighted_links, ["node"], spread_by="target")

    flow = nodes.select("node", F.lit(1.0).alias("flow"))
    saved_flows = [flow.withColumn("step", F.lit(0))]
    pending_flows = []
    for step in range(1, iterations + 1):
        inflow = F.sum(F.col("flow") * F.col("share")).alias("flow")
        # The flow is already partitioned by node, so a hash join needs only one shuffle per step and no sort.
        flow = (
            salted_links.join(flow.hint("shuffle_hash"), "inner")
            .groupBy(F.col("target").alias("node"))
            .agg(inflow)
        )
        pending_flows.append(flow.withColumn("step", F.lit(step)))
        if len(pending_flows) == _STEPS_PER_CHECKPOINT or step == iterations:
            saved_flows.append(reliable_checkpoint(union_all(pending_flows)))
            flow = saved_flows[-1].filter(F.col("step") == step).drop("step")
            pending_flows = []

    flows = union_all(saved_flows)
    step_totals = dict(flows.groupBy("step").sum("flow").collect())
    weight = F.lit(_flow_weights(step_totals, iterations))[F.col("step")]
    return flows.groupBy("node").agg(F.sum(F.col("flow") * weight).alias("score"))


def _flow_weights(step_totals: dict[int, float], iterations: int) -> list[float]:
    """Return each step's flow weight: the uniform score added to every node that many steps before the end."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * step_totals.get(step, 0.0)
            for step, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated_mass) / step_totals.get(0, 1.0))
    return weights
