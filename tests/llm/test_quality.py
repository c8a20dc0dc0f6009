import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from runlake.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    term_weights,
    predict_knn_scores,
)
from runlake.llm.queries import quality_scores
from tests.llm.support import documents, prose, read_sample_rows, table
from tests.support.compare import collect_sorted_tuples


def make_low_quality_text(seed):
    return prose(seed, 80).upper().replace(" ", "!! ")


def labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, prose(i, 80) if i % 2 else make_low_quality_text(i)) for i in range(120)
    ]
    label_rows = [
        *((i, i % 2) for i in range(120)),
        (None, 1),
        (0, None),
        (2, 7),
        (999, 1),
    ]
    return fit_quality_model(
        documents(spark, rows),
        labels(spark, label_rows),
        sample_size=100,
        dimensions=16,
    )


def test_training_sample_size_is_bounded(model):
    assert model.voters.shape == (100, 16) and set(model.labels) == {0, 1}


def test_knn_scores_match_brute_force(model):
    texts = [
        f"{prose(n, n)} {make_low_quality_text(n)[: 600 - 2 * n]}".encode()
        for n in range(1, 300)
    ]
    expected = []
    for embedding in term_weights(texts) @ model.basis:
        similarities = model.voters @ embedding / np.linalg.norm(embedding)
        neighbors = np.argsort(similarities)[-60:]
        expected.append(
            np.average(
                model.labels[neighbors],
                weights=0.5 ** ((1 - similarities[neighbors]) / 0.015),
            )
        )
    assert (
        np.allclose(predict_knn_scores(texts, model, 60), expected)
        and len(set(expected)) > 100
    )


def test_term_weights_are_independent_of_batch(model):
    texts = [
        text.encode()
        for text in ("a b a b", "a b", "", "a b a b a b", prose(1, 50), prose(1, 50))
    ]
    assert np.allclose(
        term_weights(texts), np.vstack([term_weights([text]) for text in texts])
    )


def test_duplicate_texts_become_one_training_example_with_mean_label(spark):
    df = documents(spark, [(i, "the same text") for i in range(4)])
    assert fit_quality_model(
        df, labels(spark, [(0, 1), (1, 1), (2, 1), (3, 0)])
    ).labels.tolist() == [0.75]


def test_handles_edge_case_rows(spark, model):
    high_quality_text = prose(500, 80)
    df = documents(
        spark,
        [
            (1, None),
            (2, " "),
            (None, high_quality_text),
            (3, high_quality_text),
            (3, high_quality_text),
            (4, make_low_quality_text(1) * 5000),
        ],
    )
    scores_df = score_quality(df, model).selectExpr("doc_id", "round(score)")
    assert collect_sorted_tuples(scores_df) == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
    ]
    filtered_df = filter_by_quality(df, model, min_score=0.7)
    assert filtered_df.dtypes == df.dtypes and collect_sorted_tuples(
        filtered_df, "doc_id", "score"
    ) == [(None, "extra"), *[(3, "extra")] * 2]


def test_handles_empty_inputs(spark, model):
    assert score_quality(documents(spark, []), model).count() == 0
    untrained_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert collect_sorted_tuples(
        score_quality(documents(spark, [(1, "some words"), (2, "")]), untrained_model)
    ) == [(1, 0.5), (2, 0.0)]


def test_holdout_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    label_rows = read_sample_rows(sample_dir, "labels")
    holdout_labels = {
        row["doc_id"]: row["quality"]
        for row in label_rows
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    result = collect_sorted_tuples(quality_scores(spark, sample_dir))
    holdout_results = [
        (is_holdout, predicted == holdout_labels[doc_id])
        for doc_id, is_holdout, _, predicted in result
        if doc_id in holdout_labels
    ]
    assert (
        all(is_holdout for is_holdout, _ in holdout_results)
        and np.mean([is_correct for _, is_correct in holdout_results]) >= 0.93
    )

    flipped_labels = [
        (
            row | {"quality": 1 - row["quality"]}
            if row["doc_id"] in holdout_labels
            else row
        )
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert np.allclose(
        [row[2] for row in collect_sorted_tuples(quality_scores(spark, str(tmp_path)))],
        [row[2] for row in result],
    )
