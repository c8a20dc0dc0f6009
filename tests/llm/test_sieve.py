import pytest
from pyspark.sql import functions as F

from runlake.llm.sieve import build_bloom_filter, probe_bloom_filter, bloom_filter_join
from runlake.operators.joins import null_safe_join
from tests.support.compare import assert_same_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hash_col = F.xxhash64("id")
    matched_df = probe_bloom_filter(
        spark.range(400_000),
        build_bloom_filter(spark.range(200_000), hash_col),
        hash_col,
    ).filter("passes")
    true_positives, false_positives = matched_df.agg(
        F.count_if(F.col("id") < 200_000), F.count_if(F.col("id") >= 200_000)
    ).first()
    assert true_positives == 200_000 and false_positives < 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_null_safe_join(spark, as_if_large, how):
    df = spark.createDataFrame(
        [(key, f"text {key}") for key in (None, None, 1, 1, 2, 3, 4)],
        "key long, text string",
    )
    lookup_df = spark.createDataFrame(
        [(None, "a"), (1, "b"), (2, "c"), (2, "d"), (9, "e")], "key long, found string"
    )
    result = bloom_filter_join(df, lookup_df, ["key"], row_bytes=16, how=how)
    expected = null_safe_join(df, lookup_df, ["key"], how)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.collect())
