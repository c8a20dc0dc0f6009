"""Queries that run each operator on a full table of a corpus folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.llm.bpe import encode_texts
from runlake.llm.corpus import (
    MIN_QUALITY_SCORE,
    Corpus,
    default_tokenizer_file,
    is_held_out,
)
from runlake.llm.decontamination import find_contamination
from runlake.llm.embedding_dedup import cluster_embeddings
from runlake.llm.extraction import extract_main_text
from runlake.llm.licenses import scan_licenses
from runlake.llm.line_dedup import clean_lines
from runlake.llm.quality import score_quality
from runlake.llm.sharding import write_shards
from runlake.llm.simhash import cluster_by_simhash
from runlake.llm.urls import ALLOW, BLOCK, Rule, classify_urls, url_path
from runlake.operators.joins import salted_join
from runlake.session import new_scratch_path
from runlake.sources.scans import read_files

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Storage overhead per document, excluding its text.
_RECORD_BYTES = 16


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each license match with its coverage and span. A document with no match gets one row of nulls."""
    return scan_licenses(Corpus(spark, folder).documents()).select(
        "doc_id", F.inline_outer("matches")
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines found in eight or more sources. Return each text with its original and removed line counts."""
    return clean_lines(Corpus(spark, folder).documents()).drop("document")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and return a digest of the matched items."""
    corpus = Corpus(spark, folder)
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(
            F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its component, linking at Hamming distance <= 3."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return cluster_by_simhash(Corpus(spark, folder).documents()).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its cluster, and whether deduplication keeps it."""
    return cluster_embeddings(Corpus(spark, folder).embeddings())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and pass/fail prediction, flagging the holdout set for evaluation."""
    corpus = Corpus(spark, folder)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scores_df = score_quality(corpus.documents(), corpus.quality_model())
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents_df = Corpus(spark, folder).documents()
    return encode_texts(
        documents_df, tokenizer_file or default_tokenizer_file(), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
        "shared_chunks",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    return extract_main_text(Corpus(spark, folder).pages()).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the purity of its path template.

    A trailing number in a path is a document id. The page is labelled good if that document is high quality and not toxic.
    """
    corpus = Corpus(spark, folder)
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(\.\w+|/)?$", 1).try_cast("long")
    url_doc_ids_df = corpus.pages().select("url", doc_id.alias("doc_id"))
    labels_df = corpus.labels().select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("is_good")
    )
    return classify_urls(
        corpus.pages(),
        salted_join(
            url_doc_ids_df, labels_df, ["doc_id"], spread_by="url", how="inner"
        ),
        URL_RULES,
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Write the documents to shared storage in shards of equal byte size, and read back each document's metadata.

    Identical texts are co-located as far as shard balance allows.
    """
    text = F.coalesce("text", F.lit(""))
    size_bytes = F.octet_length(text).cast("long") + _RECORD_BYTES
    documents_df = Corpus(spark, folder).documents()
    output_path = new_scratch_path(spark, "shards")
    write_shards(
        documents_df,
        output_path,
        shards,
        key=[F.xxhash64(text), F.col("doc_id")],
        size=size_bytes,
    )
    # Use an explicit schema, since empty input leaves no file to infer it from.
    schema = (
        f"{documents_df.select('doc_id', 'text').schema.toDDL()}, slot long, shard int"
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return read_files(spark, output_path, "parquet", schema).select(
        "doc_id",
        size_bytes.alias("size"),
        F.crc32(text).alias("text_crc32"),
        law_col,
        "shard",
        "slot",
        grown_shard_col,
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
