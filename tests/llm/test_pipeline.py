import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from runlake.llm.__main__ import main
from runlake.llm.corpus import default_tokenizer_file
from tests.llm.support import documents, prose
from tests.support.compare import assert_same_rows

LEAKED_BENCHMARK_TEXT = (
    "what is the capital of the largest country on the smallest continent"
)
DUPLICATED_TEXT = prose("copied", 2000)
CLEAN_DOCS = [(i, prose(i, 100), f"site {i % 10}") for i in range(60)]
LOW_QUALITY_DOCS = [
    (100 + i, prose(i, 100).upper().replace(" ", "!! ")) for i in range(40)
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, f"Accept our terms\n{text}", site) for doc_id, text, site in CLEAN_DOCS
    ]
    rows += [
        *LOW_QUALITY_DOCS,
        (200, DUPLICATED_TEXT),
        (200, DUPLICATED_TEXT),
        (201, f"{DUPLICATED_TEXT} more"),
        (202, f"{prose(-1, 90)} {LEAKED_BENCHMARK_TEXT}"),
    ]
    rows += [(300 + i, DUPLICATED_TEXT, f"site {i}") for i in range(10)]
    rows += [
        (203, None),
        (204, ""),
        (None, prose("no id", 100), None),
        (205, prose("long", 50_000)),
    ]
    labels = [
        *((row[0], 1) for row in CLEAN_DOCS),
        *((row[0], 0) for row in LOW_QUALITY_DOCS),
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, LEAKED_BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    retained_docs = [
        *CLEAN_DOCS,
        (200, DUPLICATED_TEXT),
        (None, prose("no id", 100)),
        (205, prose("long", 50_000)),
    ]
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text, *_ in retained_docs
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "ids").collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_empty_input_and_all_null_rows(
    spark, corpus_dir, name, stage
):
    empty_df = documents(spark, []).selectExpr(
        "*", "map('a', current_timestamp()) AS `dotted.name`"
    )
    result = stage(spark, empty_df, corpus_dir)
    assert result.count() == 0 and (
        name == "bpe_encoding" or result.dtypes == empty_df.dtypes
    )
    all_null_df = spark.createDataFrame(
        [[None] * len(empty_df.columns)] * 2, empty_df.schema.toNullable()
    )
    assert stage(spark, all_null_df, corpus_dir).count() == {
        "quality_classifier": 0,
        "simhash_near_dedup": 1,
    }.get(name, 2)


def test_cli_runs_single_operator(spark, corpus_dir, tmp_path):
    main(["benchmark_overlap", corpus_dir, str(tmp_path / "overlap")])
    assert (
        spark.read.parquet(str(tmp_path / "overlap"))
        .filter("contaminated")
        .first()
        .doc_id
        == 202
    )
