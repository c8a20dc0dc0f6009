import random
import re

import pytest

from runlake.llm.decontamination import (
    WORD_PATTERN,
    find_contamination,
    remove_contaminated_documents,
)
from runlake.llm.queries import benchmark_overlap
from runlake.plans.statements import get_sql_statement
from tests.llm.support import (
    assert_matches_reference_sql,
    documents,
    mutate_words,
    prose,
    table,
)
from tests.support.build import LARGE_SCALE_CONF, settings
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def build_ngrams(words, length):
    length = min(length, len(words))
    return (
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        if words
        else []
    )


def brute_force_contamination(text, items, window_words, is_match):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        for item_window in build_ngrams(split_words(item_text), window_words):
            for start, doc_window in enumerate(build_ngrams(words, len(item_window))):
                if is_match(item_window, doc_window):
                    matched_positions.update(range(start, start + len(doc_window)))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("session_settings", [{}, LARGE_SCALE_CONF])
def test_verbatim_windows_match_brute_force(spark, session_settings):
    # With such a small vocabulary, most document windows contain a benchmark window's shingles in a different order.
    rng = random.Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([7, 9, 10, 11, 14, 25])
    ]
    items += [
        (10, items[2][1]),
        (11, "Solo"),
        (12, "two words"),
        (13, None),
        (14, "?!"),
        (None, "no id"),
        (15, "É"),
    ]
    rows = [(doc_id, generate_text(rng.randint(0, 120))) for doc_id in range(40)]
    rows += [
        (50, None),
        (51, ""),
        (None, "solo"),
        (None, "two, WORDS solo two"),
        (52, "no id"),
        (53, "solos"),
    ]
    rows += [rows[0], rows[1], (50, None), (None, "solo")]
    with settings(spark, session_settings):
        result = find_contamination(documents(spark, rows), benchmark(spark, items))
        expected = [
            (doc_id, *brute_force_contamination(text, items, 10, tuple.__eq__))
            for doc_id, text in rows
        ]
        assert_same_rows(
            result.select("doc_id", "n_words", "n_hit", "items").collect(), expected
        )


def test_whole_item_containment_matches_brute_force(spark):
    def is_match(item_window, doc_window):
        item_shingles = set(build_ngrams(item_window, 3))
        return 10 * len(item_shingles & set(build_ngrams(doc_window, 3))) >= 7 * len(
            item_shingles
        )

    items = [(item_id, prose(item_id, 42)) for item_id in range(3)]
    quotes = [mutate_words(items[n % 3][1], n, n % 8) for n in range(32)]
    rows = [
        (n, f"{prose(100 + n, n % 7)} {quote} {prose(200 + n, n % 5)}")
        for n, quote in enumerate(quotes)
    ]
    rows.append((40, " ".join(items[0][1].split()[:35])))
    match_options = {
        "window_words": None,
        "shingle_words": 3,
        "min_containment": 0.7,
        "verbatim": False,
    }
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), **match_options
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 1000, is_match))
        for doc_id, text in rows
    ]
    assert 10 < sum(n_hit > 0 for _, _, n_hit, _ in expected) < 30
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "items").collect(), expected
    )


def test_reports_span_at_end_of_very_long_text(spark):
    item_text = "one two three four five six seven eight nine ten eleven"
    docs_df = documents(spark, [(1, f"{item_text} {prose(1, 200_000)} {item_text}")])
    (row,) = find_contamination(docs_df, benchmark(spark, [(7, item_text)])).collect()
    assert list(map(tuple, row.spans)) == [(0, 11), (200_011, 200_022)]


def test_removal_preserves_schema_and_handles_empty_inputs(spark):
    docs_df = documents(
        spark,
        [
            (1, "a leaked answer"),
            (1, "clean"),
            (None, "Leaked answer!"),
            (2, None),
            (2, None),
        ],
    )
    benchmark_df = benchmark(spark, [(1, "leaked answer")])
    result = remove_contaminated_documents(docs_df, benchmark_df)
    assert result.dtypes == docs_df.dtypes and collect_sorted_tuples(
        result, "doc_id", "text"
    ) == [(1, "clean"), (2, None), (2, None)]
    assert remove_contaminated_documents(docs_df, benchmark(spark, [])).count() == 5
    assert find_contamination(documents(spark, []), benchmark_df).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    result = benchmark_overlap(spark, sample_dir)
    assert result.filter("contaminated").count() > 0
    assert_matches_reference_sql(
        result, get_sql_statement(benchmark_overlap), sample_dir
    )
