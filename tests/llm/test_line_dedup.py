import pytest
from pyspark.sql import functions as F

from runlake.llm.line_dedup import clean_lines, remove_boilerplate, find_frequent_lines
from runlake.llm.queries import texts_without_boilerplate
from runlake.plans.statements import get_sql_statement
from runlake.session import BROADCAST_BYTES_SETTING
from tests.llm.support import assert_matches_reference_sql, documents
from tests.support.build import LARGE_SCALE_CONF, settings
from tests.support.compare import assert_same_rows, collect_sorted_tuples


@pytest.mark.parametrize("session_settings", [{}, LARGE_SCALE_CONF])
def test_removes_lines_by_distinct_site_count_not_occurrence_count(
    spark, session_settings
):
    long_text = "\n".join(f"line {line_number}" for line_number in range(50_000))
    cases = [
        ((1, "Home\nown one\n\nslogan", "a"), ("own one\n\nslogan", 4, 1)),
        ((2, "slogan\n\n \tHome\r\nslogan\nHome", "b"), ("slogan\n\nslogan", 5, 2)),
        *[((3, "slogan\nHome", "b"), ("slogan", 2, 1))] * 20,
        ((4, "Home\n\n", "c"), ("\n", 3, 1)),
        ((5, "slogan\nHome", None), ("slogan", 2, 1)),
        ((None, "Home", "a"), ("", 1, 1)),
        ((None, "home", "c"), ("home", 1, 0)),
        ((6, None, "a"), (None, 0, 0)),
        ((7, "", "a"), ("", 0, 0)),
        ((8, f"{long_text}\nHome", "a"), (long_text, 50_001, 1)),
        *(
            ((9, f"{long_text.upper()}\n{site}", site), (site, 50_001, 50_000))
            for site in "abc"
        ),
    ]
    with settings(spark, session_settings):
        result = (
            clean_lines(documents(spark, [row for row, _ in cases]), min_sites=3)
            .drop("document")
            .collect()
        )
    assert_same_rows(result, [(row[0], *expected) for row, expected in cases])


def test_small_boilerplate_set_avoids_shuffle_regardless_of_document_count(spark):
    docs_df = documents(
        spark,
        [(doc_id, f"Home\nstory {doc_id}", f"site {doc_id}") for doc_id in range(500)],
    )
    with settings(spark, LARGE_SCALE_CONF | {BROADCAST_BYTES_SETTING: "8"}):
        result = remove_boilerplate(docs_df)
        assert collect_sorted_tuples(result, "doc_id", "text") == [
            (doc_id, f"story {doc_id}") for doc_id in range(500)
        ]
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    site_counts = [1, 10, *range(480, 521), 5000]
    lines_df = spark.createDataFrame(
        [(site_count,) for site_count in site_counts], "line long"
    )
    occurrences_df = lines_df.select(
        "line", F.explode(F.sequence(F.lit(1), "line")).alias("doc_id")
    )
    result = find_frequent_lines(
        occurrences_df.withColumn("site", F.xxhash64("line", "doc_id")),
        min_sites=500,
        sketch_bits=7,
    )
    assert collect_sorted_tuples(result.filter("is_exact"), "line", "sites") == [
        (site_count, site_count) for site_count in range(500, 521)
    ]
    assert collect_sorted_tuples(result.filter("NOT is_exact"), "line") == [(5000,)]


def test_removal_preserves_schema_and_recomputes_n_chars(spark):
    docs_df = documents(
        spark, [(1, "Home\né😀", "a"), (2, "Home", "b"), (3, "other", "b")]
    )
    result = remove_boilerplate(docs_df, min_sites=2)
    assert result.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(result, "text", "n_chars", "lines") == [
        ("", 0, "extra"),
        ("other", 5, "extra"),
        ("é😀", 2, "extra"),
    ]
    assert remove_boilerplate(documents(spark, [])).count() == 0


def test_spare_copies_leaves_duplicate_documents_unchanged(spark):
    docs_df = documents(
        spark,
        [(1, "Home\n\nstory", "a"), (2, "Home\n\nstory", "b"), (3, "Home\nown", "c")],
    )
    result = remove_boilerplate(docs_df, spare_copies=True, min_sites=2)
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (1, "Home\n\nstory"),
        (2, "Home\n\nstory"),
        (3, "own"),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result = texts_without_boilerplate(spark, sample_dir)
    assert result.filter("n_removed > 0").count() > 100
    assert_matches_reference_sql(
        result, get_sql_statement(texts_without_boilerplate), sample_dir
    )
