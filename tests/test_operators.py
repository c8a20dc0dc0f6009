"""Tests that block-wise windows and salted joins match Spark's built-in equivalents while avoiding partition skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runlake.operators import joins
from runlake.operators.ordered import greatest, in_order, last_non_null, total
from runlake.session import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tests.support.build import settings
from tests.support.compare import collect_sorted_tuples

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where half the rows share a key, most with the same time. Key, time and value can be null."""
    return spark.range(num_rows).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', nullif(cast(id % 23 AS string), '5')) AS key",
        "if(id % 10 < 7, 0, nullif(hash(id) % 5, 3)) AS time",
        "if(hash(id, 1) % 3 = 0, hash(id, 2) % 100, NULL) AS value",
    )


def get_max_partition_fraction(df):
    partition_sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row.n for row in partition_sizes) / sum(row.n for row in partition_sizes)


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize("block_rows", [1, 17, 1000])
def test_blockwise_windows_match_builtin_windows_for_any_block_size(
    spark, group, block_rows
):
    df = make_skewed_df(spark, 300)
    window = Window.partitionBy(*group).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id",
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max("value").over(preceding_window),
        F.last("value", ignorenulls=True).over(preceding_window),
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy(*group)),
        F.collect_list("id").over(window.rowsBetween(-4, -1)),
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(block_rows)}):
        value = F.col("value")
        windowed = in_order(df, group, ["time", "id"]).before(
            a=total(value), b=greatest(value), c=last_non_null(value)
        )
        actual_df = windowed.numbered("d").sized("e").recent("f", "id", 4).rows
    assert collect_sorted_tuples(actual_df, "id", *"abcdef") == collect_sorted_tuples(
        expected_df
    )


def test_skewed_group_is_sorted_across_partitions(spark):
    with settings(spark, NO_AQE_OR_BROADCAST_CONF | {HOT_KEY_ROWS_SETTING: "200"}):
        assert (
            get_max_partition_fraction(
                in_order(make_skewed_df(spark, 20_000), ["key"], ["time", "id"])
                .numbered("n")
                .rows
            )
            < 0.2
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(spark, how, nulls_match):
    df = make_skewed_df(spark, 500)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("7", 2), (None, 3), ("unused", 4)], "key string, found int"
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop("key")
    salted_df = joins.salted_join(
        df, lookup_df, ["key"], spread_by="id", how=how, nulls_match=nulls_match
    )
    assert collect_sorted_tuples(
        salted_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = make_skewed_df(spark, 20_000)
    with settings(spark, NO_AQE_OR_BROADCAST_CONF | {HOT_KEY_ROWS_SETTING: "2000"}):
        assert (
            get_max_partition_fraction(df.join(df.groupBy("key").count(), "key")) > 0.5
        )
        assert (
            get_max_partition_fraction(
                joins.salted_join(
                    df, df.groupBy("key").count(), ["key"], spread_by="id"
                )
            )
            < 0.3
        )


def test_prefilter_broadcasts_keys_only_within_limit(spark, monkeypatch):
    df, keys_df = spark.range(100), spark.range(3)
    assert joins.prefilter_by_keys(df, keys_df, "id").count() == 3
    monkeypatch.setattr(joins, "_MOST_BROADCAST_KEYS", 2)
    assert joins.prefilter_by_keys(df, keys_df, "id") is df


@pytest.mark.parametrize(
    ("value_bytes", "strategy"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_adaptive_join_broadcasts_lookup_only_below_size_threshold(
    spark, value_bytes, strategy
):
    df = make_skewed_df(spark, 200)
    lookup_df = df.select("key").distinct().withColumn("note", F.lit("x" * value_bytes))
    with settings(
        spark,
        NO_AQE_OR_BROADCAST_CONF
        | {BROADCAST_BYTES_SETTING: "5000", HOT_KEY_ROWS_SETTING: "20"},
    ):
        joined_df = joins.adaptive_join(
            df, lookup_df, ["key"], row_bytes=F.length("note"), spread_by="id"
        )
        assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            df.join(lookup_df, "key", "left")
        )
