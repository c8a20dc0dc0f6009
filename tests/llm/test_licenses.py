import textwrap

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from runlake.llm.license_templates import LicenseTemplate, standard_templates
from runlake.llm.licenses import LicenseIndex, align, scan_licenses, winnow
from runlake.llm.queries import license_matches
from tests.llm.support import documents, prose, read_sample_rows
from tests.support.compare import collect_sorted_tuples

LICENSE_INDEX = LicenseIndex(standard_templates(), min_coverage=0.8, band=16)
MIT = standard_templates()[0].text


def find_licenses(text):
    return [
        (match["license"], text[match["start"] : match["end"]])
        for match in LICENSE_INDEX.scan([text.encode()])[0]
    ]


@pytest.mark.parametrize(
    "template", standard_templates(), ids=lambda template: template.license
)
def test_each_template_matches_only_its_own_license(template):
    (match,) = LICENSE_INDEX.scan(
        [f"{prose(1, 30)} {template.text} {prose(2, 30)}".encode()]
    )[0]
    assert (match["license"], match["coverage"]) == (template.license, 1.0)


def test_span_offsets_are_in_code_points():
    text = "Ünï 😀 © 2020 “ALL rights\u00a0reserved” – Released under the MIT License."
    assert find_licenses(text) == [
        ("All-Rights-Reserved", "ALL rights\u00a0reserved"),
        ("MIT", "Released under the MIT License"),
    ]


def test_reflowed_and_edited_license_has_partial_coverage():
    edited_text = MIT.replace("free of charge, ", "").replace(
        "any person", "any natural or legal person"
    )
    (match,) = LICENSE_INDEX.scan(
        [textwrap.indent(textwrap.fill(edited_text, 30), " * ").encode()]
    )[0]
    (full_match,) = LICENSE_INDEX.scan([MIT.encode()])[0]
    assert (
        match["matched_words"] == full_match["matched_words"] - 3
        and 0.9 < match["coverage"] < 1
    )


def test_fragments_and_similar_notices_do_not_match():
    assert (
        find_licenses(MIT[:150])
        == find_licenses("Released under the Imaginary License.")
        == []
    )


def test_reports_every_occurrence_without_matching_across_texts():
    assert len(find_licenses("All rights reserved. " * 5)) == 5
    assert LICENSE_INDEX.scan([b"All rights", b"reserved"]) == [[], []]


def test_rejects_template_with_fewer_than_three_words():
    with pytest.raises(ValueError, match="fewer than 3"):
        LicenseIndex([LicenseTemplate("short", "public domain")], 0.8, 4)


@given(st.lists(st.integers(0, 5), min_size=4, max_size=30))
def test_winnowing_selects_a_minimum_hash_in_every_window(hashes):
    selected_indices = winnow(np.array(hashes), 4)
    for start in range(len(hashes) - 3):
        assert any(
            start <= index < start + 4
            and hashes[index] == min(hashes[start : start + 4])
            for index in selected_indices
        )


@given(st.text("abc", max_size=9), st.text("abc", max_size=9))
def test_wide_band_alignment_score_matches_full_matrix(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, template_word in enumerate(template):
        for column, word in enumerate(words):
            diagonal = scores[row, column] + (2 if word == template_word else -1)
            scores[row + 1, column + 1] = max(
                0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
            )
    assert align(template, words, -10, 10).score == scores.max()


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (4, f"{prose(3, 300_000)} {notice}"),
    ]
    result = scan_licenses(documents(spark, rows)).selectExpr("doc_id", "size(matches)")
    assert collect_sorted_tuples(result) == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 1),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_query_finds_license_notices_in_sample_data(spark, sample_dir):
    expected = {
        (row["doc_id"], template.license)
        for row in read_sample_rows(sample_dir, "documents")
        for template in standard_templates()
        if template.text in row["text"]
    }
    result = license_matches(spark, sample_dir).filter("coverage IS NOT NULL")
    matches = set(collect_sorted_tuples(result, "doc_id", "license"))
    assert expected and expected <= matches and len(matches) < 1.2 * len(expected)
