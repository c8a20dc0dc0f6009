"""Tests for page parsing, type casting and validation. The malformed response bodies are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from runlake.entities import ENTITIES, Field, FieldKind
from runlake.functions.documents import string_elements
from runlake.operators.records import validate_pages, parse_pages
from runlake.plans.ingest import extract
from runlake.plans.ingest import queries as ingest
from tests.support.build import make_df, page, read_export
from tests.support.compare import assert_same_rows, collect_sorted_tuples

EXPECTED_TIMESTAMP = datetime(2024, 3, 1, 10)
TYPED_VALUES = {
    FieldKind.TEXT: {
        '"a\\u00e9 "': "aé ",
        '""': "",
        "12": "12",
        "1.50": "1.5",
        "0.000000010": "0.00000001",
        "1e2": "100",
        "-1.250E+1": "-12.5",
        "1e-7": "0.0000001",
        "0e5": "0",
        '{"a": 2.5e1, "b": "\\" 1e2,", "c": [1e22 ]}': '{"a":25,"b":"\\" 1e2,","c":[10000000000000000000000]}',
        "false": "false",
        '{"b": 1.0, "a": ["é"]}': '{"a":["é"],"b":1}',
        "null": None,
    },
    FieldKind.TIMESTAMP: {
        '"2024-03-01"': datetime(2024, 3, 1),
        '"2024-03-01 10:00:00"': EXPECTED_TIMESTAMP,
        '"2024-03-01T10:00:00+02:00"': EXPECTED_TIMESTAMP,
        '"2024-03-01T10:00:00.5-05:30"': EXPECTED_TIMESTAMP.replace(
            microsecond=500_000
        ),
        '"2024-03-01T10:00:00.123456999999999Z"': EXPECTED_TIMESTAMP.replace(
            microsecond=123_456
        ),
        **dict.fromkeys(
            [
                '"junk"',
                '""',
                "1709287200",
                '"2024"',
                '"2024-3-1"',
                '"2023-02-29"',
                '"0000-01-01"',
            ]
        ),
        **dict.fromkeys(
            [
                '"2024-03-01T10:00"',
                '"2024-03-01T24:00:00"',
                '"2024-03-01T10:00:60"',
                '"2024-03-01Z"',
            ]
        ),
        **dict.fromkeys(
            [
                '" 2024-03-01"',
                '"2024-03-01\\n"',
                '"2024-03-01T10:00:00+0200"',
                '"٢٠٢٤-03-01"',
                "true",
            ]
        ),
    },
    FieldKind.NUMBER: {
        "2.5": Decimal(3),
        "-2.5": Decimal(-3),
        "0.49": Decimal(0),
        '"7"': Decimal(7),
        '"1.5e2"': Decimal(150),
        '"1e-999999999"': Decimal(0),
        "12345678901234567890123.5": Decimal(12345678901234567890124),
        "1.2345678901234567890123e22": Decimal(12345678901234567890123),
        "9" * 38: Decimal("9" * 38),
        **dict.fromkeys(
            ["1" + "0" * 38, f'"{"9" * 38}.5"', '"1e999999999"', "true", "[1]"]
        ),
        **dict.fromkeys(['""', '" 7"', '"+7"', '"07"', '"7."', '".5"', '"1,204"']),
    },
    FieldKind.FLOAT: {
        "17": 17.0,
        "0.1": 0.1,
        '"-2.5e-3"': -0.0025,
        **dict.fromkeys(['"NaN"', '"Infinity"', '"1e999"', '"1d"', '"0x1p3"', "false"]),
    },
    FieldKind.JSON: {
        "null": "null",
        '"x"': '"x"',
        '{ "z": [1.50, {}], "a": "\\u00e9" }': '{"a":"é","z":[1.5,{}]}',
        '[1e2, 1.05, "\\" 1.0", {"2.0": 2.0e0}]': '[100,1.05,"\\" 1.0",{"2.0":2}]',
    },
}


def make_pages_df(spark, bodies):
    return make_df(
        spark,
        "api_pages",
        [page(response_id, body=body) for response_id, body in enumerate(bodies)],
    )


@pytest.mark.parametrize("kind", FieldKind)
def test_values_are_cast_strictly(spark, kind):
    cases = TYPED_VALUES[kind]
    pages_df = make_pages_df(
        spark, [f'{{"results":[{{"someValue":{text}}}]}}' for text in cases]
    )
    rows = collect_sorted_tuples(
        extract.extract_fields(pages_df, [Field("some_value", kind)]),
        "response_id",
        "some_value",
    )
    assert dict(zip(cases, (value for _, value in rows))) == cases


def test_keys_are_case_sensitive_and_missing_key_is_not_json_null(spark):
    pages_df = make_df(
        spark,
        "api_pages",
        [page(1, [{"runstatus": "X", "RunStatus": "Y", "other": 1}, "text", None])],
    )
    fields_df = extract.extract_fields(
        pages_df, [Field("run_status"), Field("run_parameters", FieldKind.JSON)]
    )
    assert collect_sorted_tuples(fields_df) == [
        (1, pos, None, None) for pos in range(3)
    ]


def test_body_must_be_single_well_formed_json_value(spark):
    valid = ["{}", " [1] \n", "null", "7", '"x"', '{"a":{"k":1},"b":{"k":2}}']
    invalid = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        "[1,]",
        "NaN",
        "{'a':1}",
        '{"a":[{"k":1,"k":1}]}',
    ]
    invalid += ["[01e2]", "[1.e2]", "[1e2e3]", "[1e2] 3", '[1e2, "open]']
    parsed_df = parse_pages(make_pages_df(spark, valid + invalid))
    assert dict(collect_sorted_tuples(parsed_df, "body", "valid_json")) == {
        body: body in valid for body in valid + invalid
    }


def test_string_elements_split_and_parse_paths_agree(spark):
    arrays = [
        [],
        [""],
        ["a", ",", "", "😀"],
        ['a","b'],
        ["a", 1, None, ["b"], "\n"],
        list(map(str, range(50_000))),
    ]
    expected = {
        json.dumps(array, separators=separators, ensure_ascii=False): [
            x for x in array if isinstance(x, str)
        ]
        for array in arrays
        for separators in [(",", ":"), (", ", ": ")]
    } | dict.fromkeys(['["a"', '["a"]\n]', '["a\n"]', '"a"', '{"a":"b"}', None])
    pages_df = make_pages_df(spark, expected)
    assert (
        dict(pages_df.select("body", string_elements(pages_df.body)).collect())
        == expected
    )


def test_response_status_distinguishes_errors_from_successes(spark):
    expected = {
        '{"error":"x"}': "Error: x",
        '{"error":{"b":1,"a":2},"results":[]}': 'Error: {"a":2,"b":1}',
        '{"error":5e2}': "Error: 500",
        '{"error":null}': None,
        '{"Error":"x","results":[{"error":"x"}]}': "Success",
        "[]": "Success",
        "<html>": "Error: invalid JSON",
        None: "Error: invalid JSON",
    }
    labelled_df = extract.response_status(make_pages_df(spark, expected))
    assert collect_sorted_tuples(labelled_df, "response_id", "status") == list(
        enumerate(expected.values())
    )


def test_processed_counts_match_load_report(spark, awkward_dir):
    totals_df = (
        ingest.processed_count(spark, awkward_dir)
        .groupBy("entity")
        .sum("processed", "records")
    )
    report_df = ingest.load_all(spark, awkward_dir)
    assert collect_sorted_tuples(
        totals_df, "entity", "sum(processed)"
    ) == collect_sorted_tuples(report_df, "entity", "processed")
    assert all(processed < records for _, processed, records in totals_df.collect())


def test_page_is_validated_against_its_entity_schema(spark):
    records = [{"id": "a", "insertedAt": "soon"}, {"id": 0, "startedAt": None}, {}]
    pages_df = make_df(
        spark,
        "api_pages",
        [page(1, records[:2]), page(2, records, entity="operations")],
    )
    assert collect_sorted_tuples(
        validate_pages(pages_df, ENTITIES), "response_id", "rejected", "faults"
    ) == [
        (1, False, []),
        (
            2,
            True,
            [(0, "inserted_at", "bad_value", "soon"), (2, "id", "null_id", None)],
        ),
    ]


def test_raw_records_preserve_numeric_precision_up_to_38_digits(spark):
    numbers = [
        "1234567.12345678",
        "12345678901234567890123.25",
        "0.10000000000000000001",
        "9" * 38,
    ]
    pages_df = make_pages_df(
        spark, [f'{{"results":[{{"n":{number}}}]}}' for number in numbers]
    )
    raw_rows = collect_sorted_tuples(
        extract.raw_records(pages_df), "response_id", "record"
    )
    assert [json.loads(text, parse_float=Decimal)["n"] for _, text in raw_rows] == list(
        map(Decimal, numbers)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_flatten_results_preserves_every_source_record(spark, request, folder):
    folder, expected = request.getfixturevalue(folder), {}
    for page_row in read_export(folder, "api_pages"):
        try:
            results = json.loads(page_row["body"])["results"]
        except (TypeError, KeyError, ValueError):
            continue
        for pos, record in enumerate(results if isinstance(results, list) else []):
            is_object = isinstance(record, dict)
            record_id = (
                str(record["id"])
                if is_object and record.get("id") is not None
                else None
            )
            metadata = (page_row["entity"], page_row["page"], page_row["fetched_at"])
            expected[page_row["response_id"], pos] = (
                *metadata,
                record_id,
                len(record) if is_object else None,
                record,
            )
    actual = [
        (*row[:-1], json.loads(row.record))
        for row in ingest.flatten_results(spark, folder).collect()
    ]
    assert_same_rows(actual, [(*key, *values) for key, values in expected.items()])
