"""Convert raw documents to token ids: filter by quality, remove boilerplate, deduplicate, decontaminate, tokenize.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage takes the output of the
previous stage. All but the last preserve the input columns, whatever their names. Every stage accepts an empty
table, and long texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.llm.bpe import encode_texts
from runlake.llm.corpus import MIN_QUALITY_SCORE, Corpus, default_tokenizer_file
from runlake.llm.decontamination import remove_contaminated_documents
from runlake.llm.line_dedup import remove_boilerplate
from runlake.llm.quality import filter_by_quality
from runlake.llm.simhash import remove_near_duplicates
from runlake.session import build_session, new_scratch_path
from runlake.sources.scans import read_files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents the classifier accepts, dropping null and empty texts. Duplicate rows get the same result."""
    return filter_by_quality(
        docs, Corpus(spark, sf_dir).quality_model(), min_score=MIN_QUALITY_SCORE
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in eight or more sources. No rows are dropped, and null and empty texts are unchanged.

    A document with only such lines is a duplicate. It is left intact so the next stage can keep one from its group.
    """
    return remove_boilerplate(docs, spare_copies=True)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates. Null and empty texts form one group."""
    return remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return remove_contaminated_documents(docs, Corpus(spark, sf_dir).benchmark())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and the decoded text's SHA-256 per row. Null text has no tokens."""
    return encode_texts(docs, default_tokenizer_file(), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared scratch folder."""
    docs = Corpus(spark, sf_dir).documents()
    scratch_path = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = read_files(spark, f"{scratch_path}/{name}", "parquet")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
