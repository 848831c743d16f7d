"""Tests for strict JSON parsing. All records, including the malformed ones, are synthetic."""

import json
import random
from decimal import Decimal

import pytest

from spinmart.sources import mapping
from spinmart.sources.records import count_object_shapes, parse_records
from tests.support import physical_plan, settings

COLUMNS = {
    "name": "string",
    "count": "int",
    "big": "bigint",
    "ratio": "float",
    "size": "double",
}


def raw_frame(spark, bodies):
    return spark.createDataFrame([(body,) for body in bodies], "body string")


def parse(spark, bodies, keys=None):
    keys = mapping.map_by_name(COLUMNS) if keys is None else keys
    return {
        row.body: row
        for row in parse_records(raw_frame(spark, bodies), COLUMNS, keys).collect()
    }


def parse_json_literals(spark, column, literals):
    """Map each JSON literal to its parsed value in the column, or to its rejection reason."""
    bodies = {literal: f'{{"{column}": {literal}}}' for literal in literals}
    rows = parse(spark, bodies.values())
    return {
        literal: rows[body].reason or rows[body][column]
        for literal, body in bodies.items()
    }


def test_blank_bodies_are_skipped(spark):
    assert parse(spark, ["", " ", "\t\r\n", " "]) == {}


def test_record_must_be_a_single_valid_json_object(spark):
    malformed = [
        '{"name": "a"',
        '{"name": "a"} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"end":"1"}]',
        "[{}]",
    ]
    malformed += [
        "null",
        "1",
        '"text"',
        "plain",
        "{'name': 1}",
        '{"name": 1,}',
        '{"size": NaN}',
    ]
    malformed += [
        '{"other": 01}',
        '{"name": 01.5}',
        '{"name": "a\tb"}',
        '{"other": "\\x"}',
        "{} // x",
    ]
    rows = parse(spark, [*malformed, ' {\n"end": 1\n}\n'])
    assert {body for body, row in rows.items() if row.reason == "not_an_object"} == set(
        malformed
    )
    assert {row.column_name for row in rows.values()} == {None}


def test_string_columns_preserve_strings_and_raw_text_of_other_types(spark):
    expected = {
        '""': "",
        '" a "': " a ",
        r'"é\n\""': 'é\n"',
        "null": None,
        '":1.50"': ":1.50",
    }
    expected |= {
        text: text for text in ("5069", "1.50", "1e3", "true", '{"a":[1,"b"]}')
    }
    expected[json.dumps("x" * 100_000)] = "x" * 100_000
    assert parse_json_literals(spark, "name", expected) == expected


def test_string_over_default_parser_limit_is_not_truncated(spark):
    raw_df = spark.range(1).selectExpr(
        "to_json(map('name', repeat(id, 21000000))) AS body"
    )
    parsed_df = parse_records(raw_df, COLUMNS, mapping.map_by_name(COLUMNS))
    assert parsed_df.selectExpr("length(name)", "reason").first() == (21_000_000, None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_columns_accept_only_whole_numbers_in_range(spark, ansi):
    expected = {"12": 12, '"12"': 12, "12.0": 12, "1.2e1": 12, '"120E-1"': 12}
    expected |= {"-0": 0, "0e99999": 0}
    expected |= {
        '""': None,
        "null": None,
        "2147483647": 2**31 - 1,
        "-2147483648.00": -(2**31),
    }
    invalid = [
        "12.5",
        "2147483648",
        "1e10",
        "1e400",
        "1e-400",
        "12.0000000000000000000001",
    ]
    invalid += ["true", "[1]", "0.1", "9.5", "1e-999999999", "0.99999999999999999999"]
    invalid += [
        '" 1"',
        '"1\\n"',
        '"+1"',
        '"01"',
        '"1."',
        '"0x1"',
        '"١"',
        '"n/a"',
        "1e99999999999",
    ]
    expected |= dict.fromkeys(invalid, "bad_number")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_json_literals(spark, "count", expected) == expected


def test_bigint_columns_do_not_lose_precision(spark):
    rng = random.Random(6)
    literals = ["9007199254740993.0", "9223372036854775807.0", "9223372036854775808"]
    for _ in range(300):
        digits = str(rng.randrange(10 ** rng.randrange(1, 21)))
        fraction = rng.choice(["", ".0", ".50", f".{rng.randrange(1000):03}"])
        sign = rng.choice(["", "-"])
        exponent = rng.choice(["", "e2", "E-1", "e+3"])
        literals.append(sign + digits + fraction + exponent)
    expected = {}
    for literal in literals:
        value = Decimal(literal)
        is_valid_bigint = value == int(value) and -(2**63) <= value < 2**63
        expected[literal] = int(value) if is_valid_bigint else "bad_number"
    assert parse_json_literals(spark, "big", literals) == expected


def test_floating_point_columns_accept_only_finite_numbers(spark):
    valid = {"0.5": 0.5, '"-2.5e1"': -25.0, "3": 3.0}
    invalid = dict.fromkeys(
        ['"NaN"', '"Infinity"', '"1d"', '"3:41"', "1e999"], "bad_number"
    )
    assert parse_json_literals(spark, "size", [*valid, *invalid, "1e39"]) == {
        **valid,
        **invalid,
        "1e39": 1e39,
    }
    assert parse_json_literals(spark, "ratio", [*valid, "1e39"]) == {
        **valid,
        "1e39": "bad_number",
    }


def test_reports_first_invalid_column_in_schema_order(spark):
    (row,) = parse(spark, ['{"size": "x", "big": "y", "count": 1}']).values()
    assert (row.reason, row.column_name) == ("bad_number", "big")


def test_keys_are_case_sensitive_and_top_level(spark):
    body = '{"n": 1, "N": 2, "a.b": 3, "end": 4, "deep": {"n": "x"}}'
    keys = {"name": "n", "count": "n", "big": "N", "ratio": "a.b", "size": "end"}
    assert parse(spark, [body], keys)[body][1:] == ("1", 1, 2, 3.0, 4.0, None, None)
    assert parse(spark, [body], {})[body][1:] == (None,) * 7


def test_decimal_digits_are_preserved_with_special_character_and_nested_keys(spark):
    key = "it's ${env:HOME} \\"
    bodies = [
        '{"name" :\n 1.50 }',
        '{"name": 1.5, "deep": {"name": 7.0}}',
        json.dumps({key: 2.5}),
    ]
    rows = parse(spark, bodies)
    assert [rows[body].name for body in bodies] == ["1.50", "1.5", None]
    assert parse(spark, bodies, {"name": key})[bodies[2]].name == "2.5"


@pytest.mark.parametrize("order", [1, -1])
def test_unmapped_keys_do_not_affect_parsed_values(spark, order):
    cases = [
        ("name", '"1.50"', '"x":{"name":1.5}', "1.50"),
        ("name", "1.50", '"page":"name"', "1.50"),
        ("name", "1e400", '"x":"\\" 1.0, "', "1e400"),
        ("name", "-0", '"x":[-0.0]', "-0"),
        (
            "name",
            '[1.50,"2.50",{"[":"{1.0}"}]',
            '"x":1.0',
            '[1.50,"2.50",{"[":"{1.0}"}]',
        ),
        ("name", '"[1.50]"', '"x":' + "9" * 2000, "[1.50]"),
        ("big", "9007199254740993.0", '"x":{"big":1}', 9007199254740993),
        ("big", '"+12.0"', '"x":{"big":12}', "bad_number"),
        ("count", "200.00000000000000001", '"x":{"count":1}', "bad_number"),
        ("count", "1", "1.5:2", "not_an_object"),
        ("count", "1.0", f'"x":{[0.5] * 20_000 + ["a"] * 20_000}'.replace("'", '"'), 1),
    ]
    members = ([f'"{key}":{literal}', unmapped] for key, literal, unmapped, _ in cases)
    bodies = ["{" + ",".join(pair[::order]) + "}" for pair in members]
    rows = parse(spark, bodies)
    for body, (key, *_, expected) in zip(bodies, cases):
        assert (rows[body].reason or rows[body][key]) == expected


def test_nested_paths_require_matching_json_structure(spark):
    keys = mapping.map_by_paths(["$.c.flags[1]", "$['c'].build"], COLUMNS)
    expected = {
        '{"c": {"flags": [{}, 1.50], "build": "7.0"}}': ("1.50", 7, None),
        '{"c": {"build": 1.5, "flags": [1, true]}}': ("true", None, "bad_number"),
        '{"c": {"Build": 1, "flags": ["a"], "x": {"build": 2}}, "build": 3}': (
            None,
            None,
            None,
        ),
        r'{"c": "{\"build\": 1}"}': (None, None, None),
        r'{"c": {"flags": "\u005b1, 2]", "build": null}}': (None, None, None),
        '{"c": [{"build": 1}]}': (None, None, None),
        '{"c": {"flags": {"1": "a"}, "build": {}}}': (None, None, "bad_number"),
    }
    rows = parse(spark, expected, keys)
    assert {
        body: (row.name, row["count"], row.reason) for body, row in rows.items()
    } == expected


def test_paths_support_dot_and_bracket_notation(caplog):
    paths = ["$.a", "$['b.c']", "size", None]
    assert mapping.map_by_paths(paths, COLUMNS) == {"name": "a", "count": "b.c"}
    assert "big, ratio, size" in caplog.text


def test_filter_does_not_duplicate_json_parsing(spark):
    parsed_df = parse_records(
        raw_frame(spark, ["{}"]), COLUMNS, mapping.map_by_name(COLUMNS)
    )
    assert physical_plan(parsed_df.filter("reason IS NULL")).count("from_json(") == 1


def test_json_type_detection_distinguishes_quoted_and_unquoted_values(spark):
    body = r'{"a": "1", "A": 1e999, " é\"": "{", "": {"x": 1, "x": 2}, '
    body += '"e": [], "f": false, "g": null, "g": null}'
    (row,) = count_object_shapes(raw_frame(spark, [body, "[]", "{} x"])).collect()
    json_types = ["string", "number", "string", "object", "array", "boolean", "null"]
    assert row.kinds == list(zip(["a", "A", ' é"', "", "e", "f", "g"], json_types))
