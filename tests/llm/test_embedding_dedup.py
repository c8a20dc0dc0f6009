import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlake.llm import embedding_dedup
from runlake.llm.embedding_dedup import count_intra_cluster_links, cluster_embeddings
from runlake.llm.neighbours import NeighbourGraph, SearchSettings
from runlake.llm.queries import embedding_components
from tests.llm.support import label_connected_components, read_sample_rows, table
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def make_vector_clusters(seed, sizes, spread):
    rng = np.random.default_rng(seed)
    return np.vstack(
        [rng.normal(size=32) + spread * rng.normal(size=(size, 32)) for size in sizes]
    )


def build_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def embeddings(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def make_nodes_df(spark, vectors):
    rows = [(node, vector, 1) for node, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(rows, "node long, vector array<double>, copies long")


def test_links_and_clusters_approximate_brute_force(spark):
    # Singletons, pairs and small clusters near the similarity threshold, plus one cluster with a third of all rows.
    vectors = np.vstack(
        [
            make_vector_clusters(1, [1] * 700, 0),
            make_vector_clusters(2, [2] * 150 + [20] * 10, 0.22),
            make_vector_clusters(3, [600], 0.1),
        ]
    )
    settings = SearchSettings(meeting_size=128, most_neighbours=24)
    result = collect_sorted_tuples(
        cluster_embeddings(embeddings(spark, enumerate(vectors.tolist())), settings)
    )
    ids, link_counts, cluster_ids, is_kept, recalls = map(np.array, zip(*result))
    adjacency = build_adjacency_matrix(vectors)
    true_link_counts = adjacency.sum(axis=1)
    true_cluster_ids = np.array(
        label_connected_components(len(vectors), np.argwhere(adjacency))
    )
    assert (link_counts <= true_link_counts).all() and (
        true_cluster_ids[cluster_ids] == true_cluster_ids
    ).all()
    assert link_counts[:-600].sum() >= 0.95 * true_link_counts[:-600].sum() > 500
    assert (link_counts[-600:] == true_link_counts[-600:]).all() and (
        cluster_ids == true_cluster_ids
    ).mean() > 0.99
    assert (is_kept == (ids == cluster_ids)).all() and recalls.min() >= 0.95


def test_nn_descent_finds_links_missed_by_seeding_and_grows_neighbour_lists(spark):
    settings = SearchSettings(neighbours=2, most_neighbours=64, meeting_size=16)
    unlinked_graph = NeighbourGraph.unlinked(
        make_nodes_df(spark, make_vector_clusters(4, [40] * 3, 0.05)), settings
    )
    # Understate the node count so that seeding compares too few candidate pairs.
    seeded_graph = replace(unlinked_graph, node_count=1).seeded()
    avg_links_before, avg_links_after = (
        graph.lists.agg(F.avg("links")).first()[0]
        for graph in (seeded_graph, seeded_graph.descended())
    )
    assert avg_links_before < 10 and avg_links_after == 39


def test_intra_cluster_link_counts_are_exact_when_split_into_blocks(spark, as_if_large):
    vectors = np.vstack(
        [make_vector_clusters(5, [60], 0.02), make_vector_clusters(5, [90], 0.2)]
    )
    clusters_df = make_nodes_df(spark, vectors).withColumns(
        {"copies": F.col("node") % 3 + 1, "root": F.lit(0).cast("long")}
    )
    counts_df = (
        count_intra_cluster_links(clusters_df, SearchSettings(meeting_size=10))
        .groupBy("node")
        .sum("n_links")
    )
    assert collect_sorted_tuples(counts_df) == list(
        enumerate(build_adjacency_matrix(vectors) @ (np.arange(150) % 3 + 1))
    )


def make_barely_linked_clusters(size):
    """Return two dense clusters, moved closer together until a few pairs link them."""
    noise = 0.004 * np.random.default_rng(6).normal(size=(2 * size, 32))
    for angle in np.arange(0.4, 0.3, -0.0005):
        centroids = np.pad(
            [[1, 0], [math.cos(angle), math.sin(angle)]], ((0, 0), (0, 30))
        )
        vectors = centroids.repeat(size, axis=0) + noise
        if build_adjacency_matrix(vectors)[:size, size:].sum() >= 3:
            return vectors


def test_merges_dense_clusters_linked_by_a_few_pairs(spark):
    vectors = make_barely_linked_clusters(300)
    vectors = np.vstack([vectors, vectors[:300]])
    settings = SearchSettings(meeting_size=32, most_neighbours=8)
    result = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), settings
    )
    expected = [
        (vec_id, n_links, 0, vec_id == 0)
        for vec_id, n_links in enumerate(build_adjacency_matrix(vectors).sum(axis=1))
    ]
    assert collect_sorted_tuples(result.drop("audited_recall")) == expected


def test_cross_cluster_link_counts_are_exact_when_split_into_blocks(spark):
    # The last two vectors form a cluster whose centroid is the zero vector.
    vectors = make_vector_clusters(7, [37], 0.2)
    vectors = np.vstack([vectors, -vectors[-1]])
    roots = np.arange(38) // 6
    clusters_df = make_nodes_df(spark, vectors).withColumns(
        {"copies": F.col("node") % 3 + 1, "root": F.floor(F.col("node") / 6)}
    )
    counts_df = (
        embedding_dedup.count_cross_cluster_links(
            clusters_df, SearchSettings(meeting_size=2)
        )
        .groupBy("node")
        .sum("n_links")
    )
    expected = (build_adjacency_matrix(vectors) & (roots[:, None] != roots)) @ (
        np.arange(38) % 3 + 1
    )
    assert collect_sorted_tuples(counts_df) == [
        (node, n_links) for node, n_links in enumerate(expected) if n_links
    ]


@pytest.mark.parametrize(
    ("in_crowd", "in_pair", "recall"), [(99, 1, 1), (33, 1, 1 / 3), (99, 0, 0)]
)
def test_recall_estimate_counts_all_links_and_scores_full_neighbour_lists_separately(
    spark, in_crowd, in_pair, recall
):
    in_dense_cluster = F.col("node") < 100
    neighbour_lists_df = make_nodes_df(
        spark, make_vector_clusters(8, [100, 2], 0.01)
    ).withColumn("links", F.when(in_dense_cluster, 32).otherwise(in_pair))
    counts_df = neighbour_lists_df.select(
        "node", F.when(in_dense_cluster, in_crowd).otherwise(in_pair).alias("n_links")
    )
    assert embedding_dedup._estimate_recall(
        neighbour_lists_df, counts_df, SearchSettings(audit_size=10)
    ) == pytest.approx(recall)


def test_raises_when_recall_is_too_low(spark, monkeypatch):
    monkeypatch.setattr(NeighbourGraph, "seeded", lambda graph: graph)
    monkeypatch.setattr(embedding_dedup, "_MOST_SEARCHES", 1)
    with pytest.raises(RuntimeError, match="Recall is 0.000"):
        cluster_embeddings(embeddings(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.01])]))


def test_handles_edge_case_rows(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    similar_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e200, 1e198]),
        (12, [1e-200]),
        (None, [2.0, 0.0]),
    ]
    result = cluster_embeddings(
        embeddings(
            spark, [*enumerate(invalid_vectors), *similar_rows, (13, [-1.0, 0.0])]
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(7), 13)]
    expected += [(vec_id, 4, 10, vec_id == 10) for vec_id, _ in similar_rows]
    assert_same_rows(result.drop("audited_recall").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *sorted(
            (row["vec_id"], row["embedding"])
            for row in read_sample_rows(sample_dir, "embeddings")
        )
    )
    expected = list(zip(ids, build_adjacency_matrix(np.array(vectors)).sum(axis=1)))
    assert (
        collect_sorted_tuples(
            embedding_components(spark, sample_dir), "vec_id", "n_links"
        )
        == expected
    )
