"""Helpers for joining operator results back to their source documents.

Operators work on narrow rows to avoid shuffling the text. The join key combines the document id with a hash of
the text, so a result is never joined to a different text when ids are null or duplicated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.llm.sieve import bloom_filter_join

DOCUMENT_KEY = ("doc_id", "text_hash")
_KEY_BYTES = 32


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key columns, followed by ``columns``."""
    return documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *columns
    )


def join_by_document_key(
    documents: DataFrame, results: DataFrame, how: str, result_bytes: Column | int = 0
) -> DataFrame:
    """Join ``results`` on the document key, nesting the input columns in a ``document`` struct to avoid name clashes."""
    nested = select_with_key(documents, F.struct("*").alias("document"))
    return bloom_filter_join(
        nested,
        results,
        DOCUMENT_KEY,
        row_bytes=F.lit(result_bytes) + _KEY_BYTES,
        how=how,
    )


def semi_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    return join_by_document_key(
        documents, keys.select(*DOCUMENT_KEY), "left_semi"
    ).select("document.*")


def anti_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    return join_by_document_key(
        documents, keys.select(*DOCUMENT_KEY), "left_anti"
    ).select("document.*")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version or locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
