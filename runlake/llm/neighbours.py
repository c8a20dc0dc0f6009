"""Build a cosine nearest-neighbour graph, refined by NN-descent (Dong, Charikar and Li, 2011).

The graph has one row per distinct vector: ``node``, ``vector``, ``copies``, and ``near``, its neighbour list sorted
nearest first. ``links`` counts the neighbours at or above the threshold. List capacity grows to twice that count.

All comparisons are local joins within bounded-size blocks (the ``meeting`` column), whose members become candidate
neighbours of each other. The initial blocks are contiguous ranges of the vectors sorted by random-hyperplane LSH
code. After that, every node whose neighbourhood changed forms a block with its forward and reverse neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.llm.batches import map_adjacent_groups, map_batch_slices
from runlake.llm.components import union_roots
from runlake.operators.joins import salted_join
from runlake.session import reliable_checkpoint, get_shuffle_partitions

_LSH_CODE_BITS = 62
# Number of LSH orderings sorted per shuffle, which bounds disk usage.
_ORDERINGS_PER_PASS = 8
_NEIGHBOUR_TYPE = "struct<cosine double, other long, is_new boolean>"
_CANDIDATES_SCHEMA = "node long, others array<long>, cosines array<double>, target long"


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Vectors are linked at a cosine of at least ``threshold``; the other fields control effort.

    Neighbour list capacity starts at ``neighbours`` and grows up to ``most_neighbours``. ``meeting_size`` is the
    maximum block size. The search continues until recall on a sample of ``audit_size`` vectors reaches ``min_recall``.
    """

    threshold: float = 0.95
    neighbours: int = 6
    most_neighbours: int = 32
    meeting_size: int = 512
    audit_size: int = 2000
    min_recall: float = 0.95

    def room(self, link_count: Column) -> Column:
        return F.least(
            F.greatest(link_count * 2, F.lit(self.neighbours)),
            F.lit(self.most_neighbours),
        )


@dataclass(frozen=True)
class NeighbourGraph:
    """Neighbour lists, plus ``ties`` edges (``node``, ``target``) that preserve connectivity when lists overflow."""

    lists: DataFrame
    ties: DataFrame
    settings: SearchSettings
    node_count: int
    orders_used: int = 0

    @classmethod
    def unlinked(cls, nodes: DataFrame, settings: SearchSettings) -> NeighbourGraph:
        lists_df = nodes.withColumns(
            {"near": F.array().cast(f"array<{_NEIGHBOUR_TYPE}>"), "links": F.lit(0)}
        )
        return cls(
            lists_df,
            nodes.select("node", F.col("node").alias("target")).limit(0),
            settings,
            nodes.count(),
        )

    def seeded(self) -> NeighbourGraph:
        """Seed the graph with enough new LSH orderings to compare a pair at the threshold with 98% probability."""
        prefix_bits = max(
            math.log2(2 * max(self.node_count, 1) / self.settings.meeting_size), 1
        )
        collision_prob = min(
            (1 - math.acos(self.settings.threshold) / math.pi) ** prefix_bits, 0.9
        )
        end = self.orders_used + math.ceil(math.log(0.02) / math.log1p(-collision_prob))
        graph = self
        for start in range(self.orders_used, end, _ORDERINGS_PER_PASS):
            orders = range(start, min(start + _ORDERINGS_PER_PASS, end))
            members_df = graph._members()
            schema = f"{members_df.schema.toDDL()}, codes array<long>"
            hashed_df = map_batch_slices(
                members_df, partial(_with_lsh_codes, orders=orders), schema, "vector"
            )
            sort_keys = F.posexplode("codes").alias("meeting", "seat")
            graph = graph._after_meetings(
                hashed_df.select(*members_df.columns, sort_keys)
            )
        return replace(graph, orders_used=end)

    def descended(self) -> NeighbourGraph:
        """Run NN-descent, comparing neighbours of neighbours until an iteration adds no links."""
        graph = self
        prev_link_count = -1
        link_count = self._link_count()
        while link_count > prev_link_count:
            graph = graph._after_meetings(graph._neighbourhoods(shuffle=link_count))
            prev_link_count = link_count
            link_count = graph._link_count()
        return graph

    def entries(self) -> DataFrame:
        """Explode the neighbour lists into one row per ``node`` and neighbour (``other``)."""
        return self.lists.select("node", "links", F.inline("near"))

    def _link_count(self) -> int:
        return self.lists.agg(F.sum("links")).first()[0] or 0

    def _members(self) -> DataFrame:
        """Return each node's local join inputs. A candidate's cosine must exceed ``floor`` to enter the node's list."""
        capacity = self.settings.room(F.col("links"))
        min_cosine = F.coalesce(F.get("near", capacity - 1)["cosine"], F.lit(-2.0))
        return self.lists.select(
            "node", "vector", capacity.alias("room"), min_cosine.alias("floor")
        )

    def _neighbourhoods(self, shuffle: int) -> DataFrame:
        edges_df = self.entries().select(
            "is_new", F.array("node", "other").alias("ends")
        )
        changed_df = (
            edges_df.filter("is_new")
            .select(F.explode("ends").alias("meeting"))
            .distinct()
        )
        assignments_df = edges_df.select(F.explode("ends").alias("meeting"), "ends")
        assignments_df = assignments_df.select(
            "meeting", F.explode("ends").alias("node")
        )
        active_df = salted_join(
            assignments_df, changed_df, ["meeting"], spread_by="node", how="left_semi"
        ).distinct()
        members_df = salted_join(
            active_df,
            self._members(),
            ["node"],
            spread_by="meeting",
            how="inner",
            keys_from=assignments_df,
        )
        return members_df.withColumn(
            "seat", F.xxhash64("meeting", "node", F.lit(shuffle))
        )

    def _after_meetings(self, members_df: DataFrame) -> NeighbourGraph:
        """Run the local joins and return the graph with the resulting candidates merged in.

        Range partitioning spreads a hub's neighbourhood, or an LSH ordering of all vectors, across many tasks.
        """
        settings = self.settings
        sort_cols = ("meeting", "seat", "node")
        # Limit the partition count, since partitions smaller than a block would truncate every block.
        num_partitions = min(
            get_shuffle_partitions(members_df.sparkSession),
            self.node_count // settings.meeting_size + 1,
        )
        sorted_df = members_df.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        join_fn = partial(_local_join, threshold=settings.threshold)
        candidates_df = reliable_checkpoint(
            map_adjacent_groups(
                sorted_df, join_fn, _CANDIDATES_SCHEMA, "meeting", settings.meeting_size
            )
        )

        candidate_structs = F.arrays_zip(
            F.col("cosines").alias("cosine"), F.col("others").alias("other")
        )
        new_edges_df = candidates_df.select(
            "node", F.inline(candidate_structs), F.lit(True).alias("is_new")
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("cosine"), F.desc("other"))
        )
        top_k_df = (
            new_edges_df.unionByName(self.entries().drop("links"))
            .groupBy("node", "other")
            .agg(F.max("cosine").alias("cosine"), F.every("is_new").alias("is_new"))
            .withColumn("rank", rank)
            .filter(F.col("rank") <= settings.most_neighbours)
            .groupBy("node")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("cosine", "other", "is_new")), asc=False
                ).alias("near"),
                F.count_if(F.col("cosine") >= settings.threshold)
                .cast("int")
                .alias("links"),
            )
            .withColumn("near", F.slice("near", 1, settings.room(F.col("links"))))
        )
        lists_df = (
            self.lists.drop("near", "links")
            .join(top_k_df, "node", "left")
            .fillna({"links": 0})
        )
        component_edges_df = self.ties.union(
            candidates_df.filter(F.col("target") != F.col("node")).select(
                "node", "target"
            )
        )
        return replace(
            self,
            lists=reliable_checkpoint(lists_df),
            ties=reliable_checkpoint(component_edges_df.distinct()),
        )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale first so that squaring very large or very small components does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_lsh_codes(rows: pa.RecordBatch, orders: range) -> dict:
    """Add ``codes``, one random-hyperplane LSH code per ordering. Similar vectors tend to share a long prefix."""
    unit_vectors = normalize_vectors(rows["vector"])
    hyperplanes = (
        np.random.default_rng(seed).standard_normal(
            (unit_vectors.shape[1], _LSH_CODE_BITS)
        )
        for seed in orders
    )
    codes = np.column_stack(
        [
            (unit_vectors @ normals > 0) @ (1 << np.arange(_LSH_CODE_BITS))
            for normals in hyperplanes
        ]
    )
    offsets = pa.array(np.arange(len(unit_vectors) + 1) * len(orders), pa.int32())
    return dict(
        zip(rows.column_names, rows.columns),
        codes=pa.ListArray.from_arrays(offsets, codes.ravel()),
    )


def _local_join(rows: pa.RecordBatch, bounds: np.ndarray, threshold: float) -> dict:
    """Compare all pairs in each block, returning each node's candidate neighbours and union-find root (``target``)."""
    unit_vectors = normalize_vectors(rows["vector"])
    roots = np.arange(len(rows))
    candidates = []
    nodes, min_cosines, capacities = (
        rows[name].to_numpy() for name in ("node", "floor", "room")
    )
    for start, end in pairwise(bounds):
        cosines = unit_vectors[start:end] @ unit_vectors[start:end].T
        np.fill_diagonal(cosines, -np.inf)
        left, right = np.nonzero(cosines >= threshold)
        union_roots(roots, left + start, right + start)
        k = min(capacities[start:end].max(), end - start)
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        cosines = np.take_along_axis(cosines, nearest, axis=1)
        is_candidate = cosines > min_cosines[start:end, None]
        candidates.append(
            (
                np.nonzero(is_candidate)[0] + start,
                nearest[is_candidate] + start,
                cosines[is_candidate],
            )
        )
    node_indices, neighbour_indices, cosines = map(np.concatenate, zip(*candidates))
    offsets = pa.array(
        np.searchsorted(node_indices, np.arange(len(rows) + 1)), pa.int32()
    )
    has_updates = (np.diff(offsets) > 0) | (roots != np.arange(len(rows)))
    return {
        "node": nodes[has_updates],
        "others": pa.ListArray.from_arrays(offsets, nodes[neighbour_indices]).filter(
            has_updates
        ),
        "cosines": pa.ListArray.from_arrays(offsets, cosines).filter(has_updates),
        "target": nodes[roots][has_updates],
    }
