"""Byte-pair encoding and decoding of a corpus, encoding text shared between documents only once.

Texts are split with content-defined chunking, and only the chunk digests are shuffled to find duplicates. Each
shared chunk is encoded by one owner document and joined to the others, which re-encode the chunk boundaries.
Documents that a Bloom filter shows to have no shared chunks are encoded without a shuffle. The token ids are
identical to those from encoding each full text.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.llm.batches import map_batch_slices, broadcast_per_worker
from runlake.llm.bpe_chunks import CachingCodec, chunks
from runlake.llm.sieve import build_bloom_filter, probe_bloom_filter, bloom_filter_join
from runlake.operators.joins import adaptive_join
from runlake.session import reliable_checkpoint

_DIGEST_BYTES = 24


def encode_texts(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    with_decoded: bool = False,
    chunk_chars: int = 1024,
) -> DataFrame:
    """Tokenize each row's ``text``, returning ``doc_id``, the token ``ids`` and the ``shared_chunks`` count.

    ``tokenizer_file`` is a JSON file from the tokenizers library, read on the driver. The tokenizer must split on
    spaces and punctuation, as common byte-level and word-level tokenizers do. No special tokens, truncation or
    padding are applied. ``with_decoded`` adds a ``decoded`` column in the same pass, matching ``decode_ids``.
    ``chunk_chars`` is the mean chunk length; it affects performance but never the ids.

    Null text is treated as empty and produces no ids. Texts of any length are encoded in full. Null document ids
    and duplicate rows are processed normally, other columns are ignored, and empty input gives empty output.
    """
    broadcast_codec = _broadcast_codec(documents.sparkSession, tokenizer_file)
    # Key collisions are harmless: chunks are matched by digest, so another document's chunks would just go unused.
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))

    chunk_refs = _find_shared_chunks(texts, chunk_chars)
    encoded_chunks = _encode_shared_chunks(
        texts, chunk_refs, broadcast_codec, chunk_chars
    )
    encoded_refs = adaptive_join(
        chunk_refs,
        encoded_chunks,
        ["chunk"],
        row_bytes=F.length("ids") + _DIGEST_BYTES,
        spread_by="key",
        how="inner",
    )
    doc_caches = encoded_refs.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("chunk", "ids"))).alias("known")
    )
    probed = probe_bloom_filter(
        texts, build_bloom_filter(chunk_refs, F.col("key")), F.col("key")
    )
    candidates = probed.filter("passes")
    unshared = probed.filter("NOT passes")

    def encode_batch(batch: pa.RecordBatch) -> dict:
        codec = broadcast_codec.value
        chunk_caches = [dict(entries or ()) for entries in batch["known"].to_pylist()]
        ids = codec.unpack(
            codec.encode_reusing(batch["text"].to_pylist(), chunk_caches, chunk_chars)
        )
        columns = {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "shared_chunks": list(map(len, chunk_caches)),
        }
        return columns | ({"decoded": codec.decode(ids)} if with_decoded else {})

    schema = "doc_id long, ids array<int>, shared_chunks int" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batch_slices(
        unshared.unionByName(
            candidates.join(doc_caches, "key", "left"), allowMissingColumns=True
        ),
        encode_batch,
        schema,
    )


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Nulls and out-of-vocabulary ids are skipped.
    """
    broadcast_codec = _broadcast_codec(encoded.sparkSession, tokenizer_file)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "decoded": broadcast_codec.value.decode(batch["ids"]),
        }

    return map_batch_slices(
        encoded.select(F.col("doc_id").cast("long"), "ids"),
        decode_batch,
        "doc_id long, decoded string",
        "ids",
    )


def _broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    return broadcast_per_worker(
        spark, CachingCodec(Path(tokenizer_file).read_text(encoding="utf-8"))
    )


def _find_shared_chunks(texts: DataFrame, chunk_chars: int) -> DataFrame:
    """Return one row per shared ``chunk`` and document ``key``, with the smallest key as the chunk's ``owner``."""

    def hash_chunks(batch: pa.RecordBatch) -> dict:
        digests = [
            [digest for *_, digest in chunks(text, chunk_chars)]
            for text in batch["text"].to_pylist()
        ]
        return {"key": batch["key"], "chunks": digests}

    chunked = reliable_checkpoint(
        map_batch_slices(
            texts.select("key", "text"), hash_chunks, "key long, chunks array<binary>"
        )
    )
    chunk_refs = chunked.select("key", F.explode("chunks").alias("chunk"))
    key_ranges = chunk_refs.groupBy("chunk").agg(
        F.min("key").alias("owner"), F.max("key").alias("last")
    )
    shared_chunks = reliable_checkpoint(
        key_ranges.filter(F.col("owner") != F.col("last")).drop("last")
    )
    chunk_refs = adaptive_join(
        chunk_refs,
        shared_chunks,
        ["chunk"],
        row_bytes=_DIGEST_BYTES + 8,
        spread_by="key",
        how="inner",
    )
    return reliable_checkpoint(chunk_refs.distinct())


def _encode_shared_chunks(
    texts: DataFrame,
    chunk_refs: DataFrame,
    broadcast_codec: Broadcast,
    chunk_chars: int,
) -> DataFrame:
    """Encode each shared ``chunk`` from its owner's text and return its packed ``ids``."""

    def encode_owned_chunks(batch: pa.RecordBatch) -> dict:
        text_by_digest = {
            digest: text[start:end]
            for text, owned_digests in zip(
                batch["text"].to_pylist(), map(set, batch["owned"].to_pylist())
            )
            for start, end, digest in chunks(text, chunk_chars)
            if digest in owned_digests
        }
        return {
            "chunk": list(text_by_digest),
            "ids": broadcast_codec.value.encode(list(text_by_digest.values())),
        }

    chunks_by_owner = (
        chunk_refs.filter(F.col("key") == F.col("owner"))
        .groupBy("key")
        .agg(F.collect_list("chunk").alias("owned"))
    )
    row_bytes = F.size("owned") * _DIGEST_BYTES
    owner_texts = bloom_filter_join(
        texts,
        reliable_checkpoint(chunks_by_owner),
        ["key"],
        row_bytes=row_bytes,
        how="inner",
    )
    return reliable_checkpoint(
        map_batch_slices(
            owner_texts, encode_owned_chunks, "chunk binary, ids binary"
        ).distinct()
    )
