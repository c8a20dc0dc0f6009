"""Readers for a directory of corpus tables, each named ``<table>.parquet``, and corpus processing settings."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.llm.quality import QualityModel, fit_quality_model
from runlake.sources.scans import read_files

MIN_QUALITY_SCORE = 0.7
TOKENIZER_NAME = "word_bpe_49k.json"


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in ``folder``. Only the tables a job reads need to exist."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents", spread_by="doc_id")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._table("pages", spread_by="page_id")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self._table("embeddings")

    def benchmark(self) -> DataFrame:
        """Read the benchmark table: ``item_id`` and ``text``."""
        return self._table("benchmark")

    def labels(self) -> DataFrame:
        """Read the binary (0 or 1) ``quality`` and ``toxic`` labels, available for a subset of ``doc_id`` values."""
        return self._table("labels")

    def quality_model(self) -> QualityModel:
        """Fit the quality classifier on the labels outside the holdout set."""
        return fit_quality_model(self.documents(), self.labels().filter(~is_held_out()))

    def _table(self, name: str, spread_by: str | None = None) -> DataFrame:
        return read_files(
            self.spark,
            f"{str(self.folder).rstrip('/')}/{name}.parquet",
            "parquet",
            spread_by=spread_by,
        )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
