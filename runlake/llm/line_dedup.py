"""Remove boilerplate, defined as lines shared by many different sites.

Raw line frequency is a poor signal because one site may repeat a line on every page, so lines are judged by
their distinct site count. A fixed-size HyperLogLog sketch estimates that count for every line, and only lines
whose estimate is close to the threshold are counted exactly.

The boilerplate hashes are then broadcast, so the texts are cleaned without a shuffle. If there are too many to
broadcast (about four million), they are joined to the lines instead, and the affected documents are shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.llm.documents import DOCUMENT_KEY, select_with_key, join_by_document_key
from runlake.operators.joins import adaptive_join
from runlake.session import get_broadcast_threshold, reliable_checkpoint

_HASH_BYTES = 8
_WHITESPACE_CHARS = " \t\r\f\v"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_HLL_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    *,
    spare_copies: bool = False,
    **clean_options: Column | str | int,
) -> DataFrame:
    """Return ``documents`` with the same rows and columns, with ``text`` cleaned by ``clean_lines``.

    A document duplicated across many sites consists entirely of boilerplate, so every copy would be emptied. With
    ``spare_copies`` such documents are left unchanged, so that a later deduplication step can keep one copy. If an
    ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    is_changed = F.col("n_removed") > 0
    if spare_copies:
        is_changed &= F.col("text").rlike(r"\S")
    columns = {name: F.col("document")[name] for name in documents.columns}
    for name, value in (("text", F.col("text")), ("n_chars", F.length("text"))):
        if name in columns:
            columns[name] = F.when(
                is_changed, value.cast(documents.schema[name].dataType)
            ).otherwise(columns[name])
    return clean_lines(documents, **clean_options).select(
        *(column.alias(name) for name, column in columns.items())
    )


def clean_lines(
    documents: DataFrame,
    *,
    site: Column | str = "source",
    min_sites: int = 8,
    sketch_bits: int = 10,
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, ``n_lines``, ``n_removed`` and the original ``document`` for each row.

    A line is removed if it occurs on at least ``min_sites`` sites. Lines are split on line feeds and compared by a
    64-bit hash after trimming whitespace. Blank lines are never treated as boilerplate.

    The remaining content is preserved byte for byte, regardless of text length. Null text stays null and, like
    empty text, has zero lines; text that is entirely boilerplate becomes empty. Documents with a null site are
    cleaned but do not contribute to site counts. Null ids are processed like any other id. Duplicate rows are all
    returned and count as one site. Other columns are passed through. Empty input produces empty output.
    """
    site_hash = F.when(F.isnotnull(site), F.xxhash64(site)).alias("site")
    lines = F.split(F.nullif(F.col("text"), F.lit("")), "\n")
    hashed_df = reliable_checkpoint(
        select_with_key(
            documents, site_hash, F.transform(lines, _line_hash).alias("lines")
        )
    )
    occurrences_df = hashed_df.select(
        *DOCUMENT_KEY, "site", F.posexplode("lines").alias("number", "line")
    )
    occurrences_df = occurrences_df.filter(F.col("line").isNotNull())

    boilerplate_df = find_frequent_lines(
        occurrences_df, min_sites=min_sites, sketch_bits=sketch_bits
    ).select("line")
    text = F.col("document.text")
    if boilerplate_df.count() * _HASH_BYTES <= get_broadcast_threshold(
        documents.sparkSession
    ):
        removed_positions = _find_line_positions(
            boilerplate_df, F.transform(lines, _line_hash)
        ).alias("removed")
        annotated_df = select_with_key(
            documents, F.struct("*").alias("document"), removed_positions
        )
    else:
        matches_by_doc = _filter_line_occurrences(
            occurrences_df, boilerplate_df
        ).groupBy(*DOCUMENT_KEY)
        removals_df = reliable_checkpoint(
            matches_by_doc.agg(F.sort_array(F.collect_set("number")).alias("removed"))
        )
        annotated_df = join_by_document_key(
            documents, removals_df, "left", F.size("removed") * 4
        )

    annotated_df = annotated_df.withColumn("text", text).withColumn("lines", lines)
    return annotated_df.withColumn(
        "kept", _remove_positions(F.col("lines"), F.col("removed"))
    ).select(
        "doc_id",
        F.coalesce(F.array_join("kept", "\n"), text).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
        .cast("long")
        .alias("n_removed"),
        "document",
    )


def find_frequent_lines(
    occurrences_df: DataFrame, *, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line``, ``sites`` and ``is_exact`` for lines that occur on at least ``min_sites`` sites.

    The input needs ``doc_id``, ``site`` and ``line`` columns. Each task builds one HyperLogLog sketch of
    ``2 ** sketch_bits`` registers per line, and the aggregation merges them, so even a line on every page of every
    site shuffles only one small row per task.
    """
    occurrences_df = occurrences_df.filter(F.col("site").isNotNull())
    error_margin = math.ceil(
        min_sites * _HLL_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    site_count = F.col("sites")
    sketches_df = occurrences_df.groupBy("line").agg(
        F.hll_sketch_agg("site", sketch_bits).alias("sketch")
    )
    estimates_df = sketches_df.select(
        "line", F.hll_sketch_estimate("sketch").alias("sites")
    )
    estimates_df = reliable_checkpoint(
        estimates_df.filter(site_count >= min_sites - error_margin)
    )

    borderline_df = estimates_df.filter(site_count <= min_sites + error_margin).select(
        "line"
    )
    exact_df = (
        _filter_line_occurrences(occurrences_df, borderline_df)
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
    )
    approx_df = estimates_df.filter(site_count > min_sites + error_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return reliable_checkpoint(
        approx_df.unionByName(
            exact_df.filter(site_count >= min_sites).withColumn("is_exact", F.lit(True))
        )
    )


def _filter_line_occurrences(
    occurrences_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    return adaptive_join(
        occurrences_df,
        lookup_df,
        ["line"],
        row_bytes=_HASH_BYTES,
        spread_by="doc_id",
        how="left_semi",
    )


def _find_line_positions(lookup_df: DataFrame, line_hashes: Column) -> Column:
    """Return the positions in ``line_hashes`` that match ``lookup_df``, or null if none. Broadcasts all of ``lookup_df``."""
    broadcast_hashes = lookup_df.sparkSession.sparkContext.broadcast(
        np.sort(lookup_df.toArrow()["line"].to_numpy())
    )

    @F.arrow_udf("array<int>")
    def find_positions(hash_lists: pa.Array) -> pa.Array:
        lines = hash_lists.flatten()
        hashes = lines.fill_null(0).to_numpy()
        is_match = np.searchsorted(
            broadcast_hashes.value, hashes, "left"
        ) < np.searchsorted(broadcast_hashes.value, hashes, "right")
        match_indices = np.flatnonzero(
            is_match & lines.is_valid().to_numpy(zero_copy_only=False)
        )
        input_offsets = np.r_[
            0, np.cumsum(hash_lists.value_lengths().fill_null(0).to_numpy())
        ]
        output_offsets = np.searchsorted(match_indices, input_offsets).astype(np.int32)
        positions = (
            match_indices - np.repeat(input_offsets[:-1], np.diff(output_offsets))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            output_offsets, positions, mask=pa.array(np.diff(output_offsets) == 0)
        )

    return find_positions(line_hashes)


def _remove_positions(values: Column, positions: Column) -> Column:
    """Drop the elements at the sorted ``positions`` in a single pass by concatenating the slices between them."""
    prev_positions = F.array_prepend(positions, -1)
    ends = F.array_append(positions, F.size(values))
    return F.flatten(
        F.zip_with(
            prev_positions,
            ends,
            lambda prev, end: F.slice(values, prev + 2, end - prev - 1),
        )
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))
