"""Strict JSON parsing on top of Spark's VARIANT type.

``try_parse_json`` stops after the first value, so it accepts ``{} <html>`` as JSON. Here the text is
parsed as the first element of an array whose second element is a sentinel. The sentinel only ends up
in that position if the text was exactly one value.

``try_parse_json`` also reads any number with an exponent as a double, which loses precision and prints 1e2 as 100.0.
Such numbers are first expanded to plain decimal notation. Only those that then exceed 38 digits still become doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target type for values that are only counted. Scalars and objects become null at no cost, whereas
# a failing cast to a scalar type raises and catches an exception each time.
VARIANT_ARRAY_TYPE = "array<variant>"

_END_SENTINEL = "end of document 5f0c9e1b7a3d4c68"
_OPENING, _CLOSING = "[", f',"{_END_SENTINEL}"]'

# JSON type names, keyed by the first two letters of the schema_of_variant result. All other types are numbers.
_JSON_TYPES = {
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    "AR": "array",
    "OB": "object",
}
_EXPONENT_HINT_PATTERN = r"[0-9][eE][+-]?[0-9]++\s*+(?:[,}\]]|\z)"
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\w.+-]++|.'
_SCIENTIFIC_NOTATION_PATTERN = (
    r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?[eE]([+-]?0*[0-9]{1,2})\z"
)
# Spark prints doubles with a redundant ".0", e.g. 1e40 as 1.0E40. String literals are matched so they are skipped.
_TRAILING_ZERO_PATTERN = r'("(?:[^"\\]++|\\.)*+")|\.0(?!\d)'
_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_UNESCAPED_STRING_ARRAY_PATTERN = (
    rf"\A\[{_UNESCAPED_STRING_PATTERN}(?:,{_UNESCAPED_STRING_PATTERN})*+\]\z"
)
_TRAVERSAL_STATE_TYPE = """struct<
    leaves: array<struct<path: string, json_type: string>>,
    level: array<struct<path: string, value: variant, children: array<struct<step: string, value: variant>>>>
>"""


def parse_document(column: str) -> Column:
    """Parse JSON text for ``is_valid`` and ``value_at``. Select the result as its own column to parse only once."""
    return _parse_with_sentinel(F.expr(expand_exponents_sql(column)))


def expand_exponents_sql(text: str) -> str:
    """Build SQL that losslessly expands scientific notation in JSON text, e.g. ``2.5e1`` to ``25``."""
    sign, integer, fraction, exponent = (
        f"regexp_extract(token, r'{_SCIENTIFIC_NOTATION_PATTERN}', {group})"
        for group in range(1, 5)
    )
    # Pad with 100 zeros on each side so the decimal point can shift by any two-digit exponent.
    padded_digits = f"concat(repeat('0', 100), {integer}, {fraction}, repeat('0', 100))"
    shifted = f"overlay({padded_digits} PLACING '.' FROM 101 + length({integer}) + int({exponent}) FOR 0)"
    expanded = (
        rf"concat({sign}, regexp_replace({shifted}, r'\A0+(?=[0-9])|\.?0+\z', ''))"
    )
    tokens = f"regexp_extract_all({text}, r'{_JSON_TOKEN_PATTERN}', 0)"
    rewritten = f"transform({tokens}, token -> if(token RLIKE r'{_SCIENTIFIC_NOTATION_PATTERN}', {expanded}, token))"
    return f"if({text} RLIKE r'{_EXPONENT_HINT_PATTERN}', array_join({rewritten}, ''), {text})"


def is_valid(document: Column | str) -> Column:
    """Return whether the text was exactly one JSON value with no duplicate keys in any object. Never null."""
    return F.try_variant_get(document, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def is_valid_sql(text: str) -> str:
    """Return ``is_valid(parse_document(text))`` as SQL, for use in the body of a SQL function."""
    document = f"try_parse_json(concat('{_OPENING}', {text}, '{_CLOSING}'))"
    return f"(try_variant_get({document}, '$[1]', 'string') <=> '{_END_SENTINEL}')"


def value_at(document: Column | str, path: str, data_type: str) -> Column:
    """Extract the value at a path such as ``$.results``; null for a missing path, type mismatch or invalid JSON.

    When read as ``string``, a JSON string is returned as is, JSON null as null, and anything else as JSON text.
    """
    return F.when(
        is_valid(document),
        F.try_variant_get(document, "$[0]" + path.removeprefix("$"), data_type),
    )


def json_text(value: Column) -> Column:
    """Serialize a VARIANT as compact JSON with sorted keys and no trailing zeros, so equal values give equal text."""

    def strip_trailing_zeros(text: Column) -> Column:
        return F.when(
            text.contains(".0"), F.regexp_replace(text, _TRAILING_ZERO_PATTERN, "$1")
        ).otherwise(text)

    # Binding the JSON to a lambda argument serializes it once, however often ``strip_trailing_zeros`` references it.
    return F.transform(F.array(F.to_json(value)), strip_trailing_zeros)[0]


def canonical_json(column: str) -> Column:
    """Normalize JSON with any whitespace or key order to its ``json_text`` form; null for invalid JSON."""
    return json_text(value_at(parse_document(column), "$", "variant"))


def json_type(value: Column) -> Column:
    """Return a VARIANT's JSON type: string, number, boolean, null, array or object."""
    type_names = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 2)),
        F.lit("number"),
    )


def string_elements(text: Column) -> Column:
    """Extract the string elements of a JSON array; null for any other text.

    The input is nearly always a compact array of strings without escapes, so a fast path splits it without parsing.
    """
    elements = value_at(_parse_with_sentinel(text), "$", "array<variant>")
    strings = F.filter(
        elements, lambda element: F.schema_of_variant(element) == "STRING"
    )
    inner_text = F.substring(text, 3, F.length(text) - 4)
    return (
        F.when(text == "[]", F.array())
        .when(text.rlike(_UNESCAPED_STRING_ARRAY_PATTERN), F.split(inner_text, '","'))
        .otherwise(strings.cast("array<string>"))
    )


def json_leaves(text: Column | str) -> Column:
    """Return an array of (path, json_type) for each scalar, null or empty container in JSON text, at any depth.

    A path is ``$`` followed by ``.key`` or ``[]`` for each nesting level. Invalid JSON has no leaves.
    """

    def build_node(path: Column, value: Column) -> Column:
        members = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
        elements = F.try_variant_get(value, "$", "array<variant>")
        children = F.coalesce(
            F.transform(
                members,
                lambda member: _path_step(
                    F.concat(F.lit("."), member["key"]), member["value"]
                ),
            ),
            F.transform(elements, lambda element: _path_step(F.lit("[]"), element)),
            F.array(),
        )
        return F.struct(
            path.alias("path"), value.alias("value"), children.alias("children")
        )

    def expand_children(parent: Column) -> Column:
        return F.transform(
            parent["children"],
            lambda c: build_node(F.concat(parent["path"], c["step"]), c["value"]),
        )

    def build_leaf(node: Column) -> Column:
        return F.struct(
            node["path"].alias("path"), json_type(node["value"]).alias("json_type")
        )

    def visit_level(state: Column, _: Column) -> Column:
        level = state["level"]
        new_leaves = F.transform(
            F.filter(level, lambda node: F.size(node["children"]) == 0), build_leaf
        )
        next_state = _traversal_state(
            F.concat(state["leaves"], new_leaves),
            F.flatten(F.transform(level, expand_children)),
        )
        return F.when(F.size(level) > 0, next_state).otherwise(state)

    root = F.array_compact(
        F.array(value_at(_parse_with_sentinel(text), "$", "variant"))
    )
    initial_state = _traversal_state(
        F.array(), F.transform(root, lambda value: build_node(F.lit("$"), value))
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    levels = F.array_repeat(F.lit(0), F.regexp_count(text, F.lit(r"[\[{]")) + 1)
    return F.aggregate(
        levels, initial_state, visit_level, lambda state: state["leaves"]
    )


def _parse_with_sentinel(text: Column | str) -> Column:
    return F.try_parse_json(F.concat(F.lit(_OPENING), text, F.lit(_CLOSING)))


def _traversal_state(leaves: Column, level: Column) -> Column:
    return F.struct(leaves, level).cast(_TRAVERSAL_STATE_TYPE)


def _path_step(step: Column, value: Column) -> Column:
    return F.struct(step.alias("step"), value.alias("value"))
