import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from runlake.llm.components import find_roots
from runlake.llm.queries import simhash_components
from runlake.llm.simhash import (
    chain_keys,
    link_similar_fingerprints,
    split_skewed_buckets,
    compute_simhash,
    remove_near_duplicates,
    cluster_by_simhash,
)
from tests.llm.support import (
    documents,
    mutate_words,
    label_connected_components,
    prose,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return label_connected_components(len(fingerprints), similar_pairs)


def test_simhash_matches_reference_implementation():
    texts = [
        "",
        " \n",
        "One",
        "one\vTWO",
        "É\u00a0b \x1fc d e",
        "a b c d",
        "same " * 70_000,
        prose(1, 120_000),
    ]
    assert [compute_simhash(text.encode(), 3) % 2**64 for text in texts] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("max_distance", range(8))
@pytest.mark.parametrize("key_bits", [16, 32, 40, 64])
def test_fingerprints_within_max_distance_share_a_bucket_key(max_distance, key_bits):
    masks = [mask for _, mask in chain_keys(max_distance, key_bits)]
    for segments in combinations(range(8), max_distance):
        assert any(
            mask & sum(1 << 8 * segment for segment in segments) == 0 for mask in masks
        )


@pytest.mark.parametrize(
    ("max_distance", "key_bits", "part_size"), [(3, 32, 2048), (3, 40, 4), (5, 16, 16)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, key_bits, part_size
):
    rng, fingerprints = random.Random(max_distance), []
    for cluster in range(60):
        bit_positions = range(64) if cluster else range(20)
        fingerprints.append(rng.getrandbits(64))
        for _ in range(5 if cluster else 200):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit
                    for bit in rng.sample(
                        bit_positions, rng.randint(1, max_distance + 1)
                    )
                )
            )
    fingerprints = sorted({value - 2**63 for value in fingerprints})
    nodes_df = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges_df = link_similar_fingerprints(
        nodes_df, max_distance=max_distance, key_bits=key_bits, part_size=part_size
    )
    roots = [
        fingerprints[root] for root in brute_force_clusters(fingerprints, max_distance)
    ]
    assert collect_sorted_tuples(find_roots(edges_df)) == [
        pair for pair in zip(fingerprints, roots) if pair[0] != pair[1]
    ]


def test_splitting_skewed_bucket_avoids_quadratic_work(spark):
    num_rows = 2**17
    skewed_df = spark.range(num_rows).selectExpr(
        "id AS node", "0Y AS start", "0L AS bucket"
    )
    bucket_sizes = [
        row["count"]
        for row in split_skewed_buckets(skewed_df, 3, 2048)
        .groupBy("bucket")
        .count()
        .collect()
    ]
    assert max(bucket_sizes) <= 2048 and sum(bucket_sizes) == 16 * num_rows


def test_find_roots_handles_long_chain_and_star_graph(spark, as_if_large):
    chain = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots_df = find_roots(spark.createDataFrame(edges, "node long, target long"))
    assert collect_sorted_tuples(roots_df) == [
        (node, root)
        for node, root in enumerate(label_connected_components(1000, edges))
        if node != root
    ]


def make_edge_case_rows():
    text, other_text = prose(1, 3000), prose(2, 50)
    rows = [
        (5, text),
        (5, text),
        (9, mutate_words(text, 1, 1)),
        (None, text),
        (7, None),
        (8, ""),
        (3, prose(3, 50)),
    ]
    return [*rows, (None, other_text), (None, other_text), (9, prose(4, 50))]


def test_handles_edge_case_rows(spark):
    clusters_df = cluster_by_simhash(documents(spark, make_edge_case_rows())).select(
        "doc_id", "component_id"
    )
    expected = [
        (5, 5),
        (5, 5),
        (9, 5),
        (None, 5),
        (7, 7),
        (8, 7),
        (3, 3),
        (None, None),
        (None, None),
        (9, 9),
    ]
    assert_same_rows(clusters_df.collect(), expected)
    assert remove_near_duplicates(documents(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_cluster(spark, as_if_large):
    rows = make_edge_case_rows()
    deduplicated_df = remove_near_duplicates(documents(spark, rows))
    assert deduplicated_df.dtypes == documents(spark, rows).dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [rows[i] for i in (0, 4, 6, 7, 9)],
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], plain_fingerprint(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    )
    roots = brute_force_clusters([fingerprint for _, fingerprint in rows], 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[root][0])
        for (doc_id, fingerprint), root in zip(rows, roots)
    ]
    assert collect_sorted_tuples(simhash_components(spark, sample_dir)) == expected
