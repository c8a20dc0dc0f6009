import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runlake.llm.queries import document_shards
from runlake.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents, read_sample_rows, table
from tests.support.compare import collect_sorted_tuples


def sized(spark, rows):
    return table(spark, rows, "major long, minor long, size long").withColumn(
        "shard", F.lit("replaced")
    )


def get_sharding_args():
    return {"key": [F.col("major"), F.col("minor")], "size": F.col("size")}


def group_by_shard(rows):
    rows_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        rows_by_shard[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return rows_by_shard


@pytest.mark.parametrize("shards", [1, 3, 17])
def test_shard_boundaries_match_global_sort(spark, shards):
    # Keys cover the int64 extremes, a dense range and a hot key with a third of the rows. Sizes are long-tailed.
    rng = random.Random(shards)
    major_keys = [
        -(2**63),
        2**63 - 1,
        *(
            rng.choice([7, rng.randrange(100), rng.getrandbits(63)])
            for _ in range(3000)
        ),
    ]
    rows = sorted(
        (major, i, int(rng.paretovariate(1.5) * 100))
        for i, major in enumerate(major_keys)
    )
    shuffled_df = sized(spark, rng.sample(rows, len(rows)))
    result = group_by_shard(
        assign_shards(shuffled_df, shards, **get_sharding_args(), tolerance=0).collect()
    )
    assert [row[:3] for shard_rows in result.values() for row in shard_rows] == rows
    cumulative_sizes = [0, *accumulate(size for *_, size in rows)]
    for i, boundary in enumerate(
        accumulate(sum(row.size for row in result[n]) for n in range(shards)), 1
    ):
        target = cumulative_sizes[-1] * i / shards
        assert abs(boundary - target) == pytest.approx(
            min(abs(offset - target) for offset in cumulative_sizes)
        )


def test_tolerance_keeps_key_groups_in_one_shard(spark):
    df = sized(spark, [(i // 10, i, 5) for i in range(10_000)])
    result = group_by_shard(
        assign_shards(df, 9, **get_sharding_args(), tolerance=0.02).collect()
    )
    assert all(
        len(shard_rows) % 10 == 0 and abs(len(shard_rows) - 1111) <= 45
        for shard_rows in result.values()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, 10),
        (1, 1, None),
        (2, 2, 10),
        (2, 2, 10),
        (3, 3, -5),
        (4, 4, 10**12),
    ]
    result = assign_shards(sized(spark, rows), 4, **get_sharding_args())
    assert result.columns == [*sized(spark, rows).columns, "slot"]
    major_keys = [
        [row.major for row in shard_rows]
        for shard_rows in group_by_shard(result.collect()).values()
    ]
    assert major_keys == [[None, 1, 2, 2, 3], [4]]
    zero_size_df = assign_shards(
        sized(spark, [(1, 1, 0), (2, 2, 0)]), 4, **get_sharding_args()
    )
    assert collect_sorted_tuples(zero_size_df, "shard", "slot") == [(0, 0), (0, 1)]
    assert assign_shards(sized(spark, []), 4, **get_sharding_args()).count() == 0


def test_rows_are_shuffled_once_and_written_in_order(spark, tmp_path):
    df = sized(spark, [(i * 7919 % 1000, i, 1) for i in range(1000)])
    plan = (
        assign_shards(df, 2, **get_sharding_args())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
    write_shards(df, str(tmp_path / "shards"), 2, **get_sharding_args())
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        major
        for file in files
        for major in pq.ParquetFile(file).read()["major"].to_pylist()
    ] == list(range(1000))


@pytest.mark.parametrize(
    "rows", [[(1, "one"), (2, None), (3, "thr\u00e9e"), (4, "")], []]
)
def test_query_reports_size_and_checksum_of_written_texts(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = document_shards(spark, str(tmp_path), shards=2)
    files = result.inputFiles()
    assert all("/shard=" in file for file in files)
    assert (
        collect_sorted_tuples(spark.read.parquet(*files), "doc_id", "text")
        if files
        else []
    ) == rows
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert collect_sorted_tuples(result, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    ]


def test_query_balances_sample_shards_by_bytes(spark, large_sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(large_sample_dir, "documents")
    }
    result = document_shards(spark, large_sample_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in result) == sorted(expected)
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(result).values()
    ]
    assert len(shard_sizes) == 40 and max(
        abs(size - sum(shard_sizes) / 40) for size in shard_sizes
    ) <= max(row.size for row in result)
