"""Score text quality with weighted k-nearest neighbours over labelled documents in a latent semantic space.

Each text is a bag of terms from five feature groups: words, word shapes, word repeat distances, phrase repeat
distances and text length. The latent space comes from a truncated SVD of the labelled texts.
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.llm.batches import Batches, map_batch_slices, to_utf8_bytes
from runlake.llm.words import TokenizedTexts, ngram_hashes

# Byte classes: lowercase (or non-ASCII), uppercase, digit, prose punctuation, other symbol.
_BYTE_CLASSES = np.zeros(256, np.int64)
for _kind, _members in (
    (4, string.punctuation),
    (3, ".,;:'\"()-?"),
    (2, string.digits),
    (1, string.ascii_uppercase),
):
    _BYTE_CLASSES[list(_members.encode())] = _kind
_NUM_BYTE_CLASSES = 5
_LENGTH_CLASSES = np.array([0, 0, 1, 1, 2, 2, 2, 2, 3])

_NUM_WORD_TERMS = 1024
_NUM_SHAPE_TERMS = _NUM_BYTE_CLASSES**3 * 4
_NUM_LOG_BUCKETS = 20
_NUM_TERMS = _NUM_WORD_TERMS + _NUM_SHAPE_TERMS + 3 * _NUM_LOG_BUCKETS
_PHRASE_WORDS = 4
_LENGTH_WEIGHT = 0.3
_SUBSPACE_ITERATIONS = 6
_BLOCK_ROWS = 128
# A neighbour's weight halves for each drop of this size in cosine. Texts share many features, so cosines cluster tightly.
_WEIGHT_HALF_LIFE = 0.015
# Cosines within this tolerance are tied, so results do not depend on floating-point summation order.
_EPSILON = 1e-9


class QualityModel(NamedTuple):
    """A fitted k-NN quality model.

    ``basis`` projects term weights into the latent space. Each row of ``voters`` is a training example's unit vector
    in that space, and ``labels`` holds the corresponding labels.
    """

    basis: np.ndarray
    voters: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 8192,
    dimensions: int = 64,
) -> QualityModel:
    """Fit a model on at most ``sample_size`` documents that have a ``quality`` of 0 or 1 in ``labels``.

    Documents are sampled by a hash of ``doc_id``. The sample size bounds the memory of the SVD task (10 KB per
    document) and the model size (8 bytes per document per dimension). Null ids and other label values are excluded.
    Conflicting labels are averaged, and texts with identical term weights are deduplicated into one training
    example, so duplicates cannot dominate a prediction.
    """
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    valid_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sample_df = (
        valid_labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(sample_size)
    )

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = term_weights(to_utf8_bytes(batch["text"])).astype(np.float16)
        return {"terms": [row.tobytes() for row in features], "label": batch["label"]}

    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    examples_df = (
        map_batch_slices(labelled_df, featurize_batch, "terms binary, label double")
        .groupBy("terms")
        .agg(F.avg("label").alias("label"))
    )
    # Reapply the limit, since several texts sharing a doc_id could exceed sample_size.
    examples_df = (
        examples_df.orderBy(F.xxhash64("terms")).limit(sample_size).coalesce(1)
    )
    schema = ", ".join(f"{field} binary" for field in QualityModel._fields)
    model_rows = examples_df.mapInArrow(
        partial(_fit_latent_space, dimensions=dimensions), schema
    ).collect()
    basis, train_vectors, train_labels = map(
        np.frombuffer, model_rows[0] if model_rows else [b""] * 3
    )
    basis = basis.reshape(_NUM_TERMS, len(basis) // _NUM_TERMS)
    return QualityModel(
        basis, train_vectors.reshape(len(train_labels), basis.shape[1]), train_labels
    )


def score_quality(
    documents: DataFrame, model: QualityModel, *, neighbours: int = 25
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1, based only on ``text``, for each input row.

    Each text is compared with every training example, without truncation. The score is the similarity-weighted mean
    label of the nearest ``neighbours`` examples, including ties. Null texts and texts with no words score 0. Texts
    with no similar example, such as when the model was fitted without labels, score 0.5. Null ids and duplicate
    rows are processed like any other row, other columns are ignored, and empty input produces empty output.
    Requires no shuffle.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": predict_knn_scores(
                to_utf8_bytes(batch["text"]),
                QualityModel(*broadcast_model.value),
                neighbours,
            ),
        }

    return map_batch_slices(
        documents.select(F.col("doc_id").cast("long"), "text"),
        score_batch,
        "doc_id long, score double",
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, *, min_score: float, neighbours: int = 25
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def filter_batch(batch: pa.RecordBatch) -> dict:
        filtered = batch.filter(
            predict_knn_scores(
                to_utf8_bytes(batch["text"]),
                QualityModel(*broadcast_model.value),
                neighbours,
            )
            >= min_score
        )
        return dict(zip(filtered.column_names, filtered.columns))

    # Column names containing dots cannot pass through a Python UDF, so temporarily rename the other columns by position.
    renamed_df = documents.toDF(
        *(
            name if name == "text" else f"_{i}"
            for i, name in enumerate(documents.columns)
        )
    )
    return map_batch_slices(renamed_df, filter_batch, renamed_df.schema.toDDL()).toDF(
        *documents.columns
    )


def predict_knn_scores(
    texts: list[bytes], model: QualityModel, neighbours: int
) -> np.ndarray:
    """Score texts by exact cosine similarity to all training examples, one block of texts at a time."""
    features = term_weights(texts)
    embeddings = _normalize_rows(features @ model.basis)
    scores = np.full(len(texts), 0.5)
    k = min(neighbours, len(model.voters))
    for start in range(0, len(texts) if k else 0, _BLOCK_ROWS):
        cosines = embeddings[start : start + _BLOCK_ROWS] @ model.voters.T
        cutoffs = np.partition(cosines, -k, axis=1)[:, -k]
        text_indices, neighbour_indices = np.nonzero(
            cosines >= np.maximum(cutoffs - _EPSILON, _EPSILON)[:, None]
        )
        weights = np.exp2(
            (cosines[text_indices, neighbour_indices] - 1) / _WEIGHT_HALF_LIFE
        )
        total_weight, positive_weight = (
            np.bincount(text_indices, w, len(cosines))
            for w in (weights, weights * model.labels[neighbour_indices])
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + _BLOCK_ROWS],
            where=total_weight > 0,
        )
    return np.where(features.any(axis=1), scores, 0.0)


def term_weights(texts: list[bytes]) -> np.ndarray:
    """Return one row per text of square-rooted term frequencies, normalized per feature group to balance the groups."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    word_counts = np.diff(words.firsts)
    data = np.frombuffer(words.data, np.uint8)
    starts = words.starts
    ends = words.ends
    shapes = _LENGTH_CLASSES[np.minimum(ends - starts, len(_LENGTH_CLASSES) - 1)]
    for byte_offsets in (starts, (starts + ends - 1) // 2, ends - 1):
        shapes = shapes * _NUM_BYTE_CLASSES + _BYTE_CLASSES[data[byte_offsets]]
    phrase_hashes = ngram_hashes(hashes, _PHRASE_WORDS)
    valid_phrases = np.flatnonzero(
        words.owners[: len(phrase_hashes)] == words.owners[_PHRASE_WORDS - 1 :]
    )

    def compute_sqrt_tf(
        text_indices: np.ndarray, term_ids: np.ndarray, num_terms: int
    ) -> np.ndarray:
        term_counts = np.bincount(
            text_indices * num_terms + term_ids, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)
        return np.sqrt(
            term_counts / np.maximum(term_counts.sum(axis=1, keepdims=True), 1)
        )

    return np.hstack(
        [
            compute_sqrt_tf(
                words.owners,
                (hashes % _NUM_WORD_TERMS).astype(np.int64),
                _NUM_WORD_TERMS,
            ),
            compute_sqrt_tf(words.owners, shapes, _NUM_SHAPE_TERMS),
            compute_sqrt_tf(
                words.owners,
                _log2_buckets(_repeat_distances(hashes, words.owners)),
                _NUM_LOG_BUCKETS,
            ),
            compute_sqrt_tf(
                words.owners[valid_phrases],
                _log2_buckets(
                    _repeat_distances(
                        phrase_hashes[valid_phrases], words.owners[valid_phrases]
                    )
                ),
                _NUM_LOG_BUCKETS,
            ),
            compute_sqrt_tf(
                np.flatnonzero(word_counts),
                _log2_buckets(word_counts[word_counts > 0]),
                _NUM_LOG_BUCKETS,
            )
            * _LENGTH_WEIGHT,
        ]
    )


def _fit_latent_space(examples: Batches, dimensions: int) -> Batches:
    """Fit the basis by subspace iteration and yield the model arrays as one row, or nothing if there are no examples."""
    blocks = [
        (b"".join(batch["terms"].to_pylist()), batch["label"].to_numpy())
        for batch in filter(len, examples)
    ]
    if blocks:
        features = np.vstack(
            [
                np.frombuffer(buffer, np.float16).reshape(-1, _NUM_TERMS)
                for buffer, _ in blocks
            ],
            dtype=np.float32,
        )
        subspace = np.random.default_rng(0).standard_normal(
            (_NUM_TERMS, 2 * dimensions), np.float32
        )
        for _ in range(_SUBSPACE_ITERATIONS):
            subspace = np.linalg.qr(features.T @ (features @ subspace))[0]
        basis = (
            subspace
            @ np.linalg.svd(features @ subspace, full_matrices=False)[2][:dimensions].T
        )
        model_arrays = (
            basis,
            _normalize_rows((features @ basis).astype(np.float64)),
            np.concatenate([labels for _, labels in blocks]),
        )
        yield pa.record_batch(
            [[array.astype(np.float64).tobytes()] for array in model_arrays],
            QualityModel._fields,
        )


def _repeat_distances(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the distance to each hash's previous occurrence in the same text, or 0 if there is none."""
    packed = np.sort(
        hashes >> np.uint64(32) << np.uint64(32)
        | np.arange(len(hashes), dtype=np.uint64)
    )
    hash_prefixes = packed >> np.uint64(32)
    positions = (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)
    reordered_text_indices = text_indices[positions]
    distances = np.zeros(len(hashes), np.int64)
    distances[positions[1:]] = np.diff(positions) * (
        (hash_prefixes[1:] == hash_prefixes[:-1])
        & (reordered_text_indices[1:] == reordered_text_indices[:-1])
    )
    return distances


def _log2_buckets(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts.astype(np.float32))[1], _NUM_LOG_BUCKETS - 1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
