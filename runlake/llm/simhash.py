"""SimHash near-duplicate detection, with candidate generation by the pigeonring principle (Qin and Xiao, 2018).

A fingerprint's eight bytes form a ring. If two fingerprints differ in at most ``t`` bits, there is a starting byte
from which every chain of ``n`` consecutive bytes differs in at most ``n * t / 8`` bits. A short chain's threshold
forces most of its bytes to match, and the few possible combinations each become a bucket key. Within a bucket, longer
chains prune candidates before the full Hamming distance check. Buckets skewed by near-duplicates are split on more
bits until they are small, so the work grows linearly with bucket size rather than quadratically. No link is missed.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.llm.batches import map_adjacent_groups, map_batch_slices, to_utf8_bytes
from runlake.llm.components import find_roots, union_roots, with_component_id
from runlake.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    semi_join_documents,
    anti_join_documents,
)
from runlake.operators.joins import adaptive_join
from runlake.session import reliable_checkpoint

_SEED = 42
_SEGMENTS, _SEGMENT_BITS = 8, 8
_SHINGLE_BATCH_SIZE = 50_000
_SAMPLES_PER_BUCKET = 64
# A bucket with at most this many varying bits has too few distinct fingerprints to be worth splitting.
_LOW_BIT_COUNT_THRESHOLD = 11


def cluster_by_simhash(
    documents_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_bits: int = 32,
    part_size: int = 2048,
) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``text_hash``, ``fingerprint`` (long), ``root`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked. In each connected component, ``root`` is the
    minimum fingerprint and ``component_id`` the minimum ``doc_id``. Fingerprints are deduplicated before the search.
    The last two arguments only affect performance: ``key_bits`` should be about log2 of the document count or more,
    and skewed buckets are split until each part has at most about ``part_size`` entries.

    Null or empty text has fingerprint zero, which is linked like any other. Texts are never truncated. A row with a
    null id is linked as usual but cannot supply the ``component_id``, which is null if all ids in the cluster are.
    Duplicate rows are preserved. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints_df = reliable_checkpoint(
        _compute_fingerprints(documents_df, shingle_words)
    )
    links_df = link_similar_fingerprints(
        fingerprints_df,
        max_distance=max_distance,
        key_bits=key_bits,
        part_size=part_size,
    )
    return with_component_id(
        fingerprints_df, find_roots(links_df), "doc_id"
    ).withColumnRenamed("node", "fingerprint")


def remove_near_duplicates(
    documents_df: DataFrame, **cluster_options: int
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each ``cluster_by_simhash`` cluster, with all its columns."""
    clusters_df = reliable_checkpoint(
        cluster_by_simhash(documents_df, **cluster_options)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    canonical_df = clusters_df.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("members")
    )
    canonical_df = reliable_checkpoint(canonical_df.filter(F.col("members") > 1))
    members_df = adaptive_join(
        clusters_df,
        canonical_df,
        ["root"],
        row_bytes=64,
        spread_by="doc_id",
        how="inner",
    )
    members_df = members_df.groupBy(
        *DOCUMENT_KEY, (sort_key == F.col("first")).alias("stays")
    ).count()
    duplicates_df = reliable_checkpoint(
        members_df.filter(~F.col("stays") | (F.col("count") > 1))
    )
    deduplicated_df = anti_join_documents(documents_df, duplicates_df)
    repeated_canonical_df = duplicates_df.filter("stays")
    if repeated_canonical_df.isEmpty():
        return deduplicated_df
    return deduplicated_df.union(
        semi_join_documents(documents_df, repeated_canonical_df).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the XXH64 hashes of all word shingles, including duplicates. Ties give 0.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def link_similar_fingerprints(
    fingerprints_df: DataFrame, *, max_distance: int, key_bits: int, part_size: int
) -> DataFrame:
    """Return links (``node``, ``target``) that give the same components as linking all similar fingerprints in ``node``.

    Each task emits at most one link per fingerprint and bucket, so dense clusters are never expanded into all pairs.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(
            f"max_distance must be from 0 to {_SEGMENTS - 1}, not {max_distance}"
        )
    key_exprs = (
        f"named_struct('start', {start}Y, 'mask', {mask}L)"
        for start, mask in chain_keys(max_distance, key_bits)
    )
    distinct_df = reliable_checkpoint(fingerprints_df.select("node").distinct())
    entries_df = distinct_df.select(
        "node", F.inline(F.expr(f"array({', '.join(key_exprs)})"))
    )
    bucket = F.xxhash64("start", "mask", F.col("node").bitwiseAND(F.col("mask")))
    entries_df = entries_df.select("node", "start", bucket.alias("bucket"))
    partitioned_df = (
        split_skewed_buckets(entries_df, max_distance, part_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return map_adjacent_groups(
        partitioned_df,
        partial(_link_within_buckets, max_distance=max_distance),
        "node long, target long",
        "bucket",
    )


def chain_keys(max_distance: int, key_bits: int) -> list[tuple[int, int]]:
    """Return a (start, mask) pair for each chain start and each set of matching bytes that its thresholds allow."""

    def max_chain_distance(length: int) -> int:
        return length * max_distance // _SEGMENTS

    length = next(
        (
            n
            for n in range(1, _SEGMENTS)
            if (n - max_chain_distance(n)) * _SEGMENT_BITS >= key_bits
        ),
        _SEGMENTS,
    )
    keys = []
    for mismatch_offsets in combinations(range(length), max_chain_distance(length)):
        if all(
            distance <= max_chain_distance(offset + 1)
            for distance, offset in enumerate(mismatch_offsets, 1)
        ):
            for start in range(_SEGMENTS):
                matching_segments = {
                    (start + offset) % _SEGMENTS
                    for offset in range(length)
                    if offset not in mismatch_offsets
                }
                mask = bytes(
                    0xFF * (segment in matching_segments)
                    for segment in range(_SEGMENTS)
                )
                keys.append((start, int.from_bytes(mask, "little", signed=True)))
    return keys


def split_skewed_buckets(
    entries_df: DataFrame, max_distance: int, part_size: int
) -> DataFrame:
    """Split each skewed ``bucket`` of (``node``, ``start``) entries so that every similar pair still shares a bucket.

    The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` masks, so a similar pair matches
    on at least one. Each mask yields new buckets with fewer varying bits, which takes at most four iterations at the
    default settings. Sizes and varying bits are estimated from a sample, which affects balance but not correctness.
    """
    sample_interval = max(part_size // _SAMPLES_PER_BUCKET, 1)
    finished_dfs = []
    varying_bits = F.bit_or("node").bitwiseXOR(F.bit_and("node")).alias("varying")
    while True:
        sample_df = entries_df.filter(F.pmod(F.xxhash64("node"), sample_interval) == 0)
        bucket_stats_df = sample_df.groupBy("bucket").agg(
            (F.count("*") * sample_interval).alias("size"), varying_bits
        )
        skewed_df = bucket_stats_df.filter(
            (F.col("size") > part_size)
            & (F.bit_count("varying") > _LOW_BIT_COUNT_THRESHOLD)
        )
        skewed_df = reliable_checkpoint(
            skewed_df.select(
                "bucket",
                _split_bits_round_robin(F.col("varying"), max_distance + 1).alias(
                    "masks"
                ),
            )
        )
        if skewed_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, entries_df)
        joined_df = adaptive_join(
            entries_df,
            skewed_df,
            ["bucket"],
            row_bytes=8 * (max_distance + 4),
            spread_by="node",
        )
        finished_dfs.append(joined_df.filter(F.col("masks").isNull()).drop("masks"))
        bucket = F.xxhash64(
            "bucket", "mask", F.col("node").bitwiseAND(F.col("mask"))
        ).alias("bucket")
        entries_df = reliable_checkpoint(
            joined_df.withColumn("mask", F.explode("masks")).select(
                "node", "start", bucket
            )
        )


def _compute_fingerprints(documents_df: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(rows: pa.RecordBatch) -> dict:
        fingerprints = [
            compute_simhash(text, shingle_words) for text in to_utf8_bytes(rows["text"])
        ]
        return {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "node": fingerprints,
        }

    return map_batch_slices(
        select_with_key(documents_df, "text"),
        fingerprint_batch,
        "doc_id long, text_hash long, node long",
    )


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` masks."""
    single_bit_masks = F.transform(
        F.lit(list(range(64))),
        lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n),
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(num_masks))), build_mask)


def _link_within_buckets(
    rows: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> dict:
    fingerprints = rows["node"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    rotation_bits = rows["start"].to_numpy().astype(np.uint64) * _SEGMENT_BITS
    rotated = (
        fingerprints.view(np.uint64) >> rotation_bits
        | fingerprints.view(np.uint64) << (64 - rotation_bits) % 64
    )
    roots = np.arange(len(nodes))
    left_indices = np.arange(len(fingerprints))
    remaining_in_bucket = np.repeat(bounds[1:], np.diff(bounds)) - left_indices - 1
    for offset in range(1, remaining_in_bucket.max() + 1):
        left_indices = left_indices[remaining_in_bucket[left_indices] >= offset]
        candidates = left_indices
        diff_bits = rotated[left_indices] ^ rotated[left_indices + offset]
        # The last chain covers the whole ring, so it is the full Hamming distance check.
        for length in range(_SEGMENTS // 2 + 1, _SEGMENTS + 1):
            distances = np.bitwise_count(
                diff_bits << np.uint64(64 - length * _SEGMENT_BITS)
            )
            within_threshold = distances <= length * max_distance // _SEGMENTS
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        union_roots(roots, node_indices[candidates], node_indices[candidates + offset])
    has_parent = roots != np.arange(len(nodes))
    return {"node": nodes[has_parent], "target": nodes[roots[has_parent]]}
