"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows

_SYLLABLES = "ba ke ri mo lu sha tin ved qua zor é ß ñ".split()
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "key bucket node root line lines site score text_hash document removed kept words position host".split()


def prose(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_words(text, seed, num_changes):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def table(spark, rows, schema):
    """Create a DataFrame from the rows, with extra columns to catch collisions with internal column names."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        {name: F.lit("extra") for name in INTERNAL_COLUMN_NAMES}
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", (*rest, "site")[0], text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return table(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_reference_sql(df, statement, data_dir):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(statement)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def label_connected_components(num_nodes, edges):
    """Label each of ``num_nodes`` nodes with the smallest node in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
