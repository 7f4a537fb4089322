"""Tests for column expressions and strict JSON parsing."""

from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from cupel.functions import casts, keys, ratios, text, times
from cupel.operators.payloads import text_fields_schema, with_json_object
from cupel.operators.shapes import create_literal_df
from tests.builders import at
from tests.support import collect_by_key

PARSING_CASES = {
    text.clean: {
        " a b ": "a b",
        "  ": None,
        "": None,
        None: None,
        "a\t": "a\t",
        "\xa0": "\xa0",
    },
    text.email_address: {" ÉVA@Corp.Example ": "éva@corp.example", " ": None},
    casts.read_int: {
        "4": 4,
        "-7": -7,
        "2147483648": None,
        "2.5": None,
        "": None,
        "high": None,
    },
    casts.read_long: {
        "21000000001": 21000000001,
        "9223372036854775808": None,
        "1e2": None,
    },
    casts.read_boolean: {
        "true": True,
        "false": False,
        "yes": None,
        "1": None,
        None: None,
    },
    casts.read_timestamp: {
        "2025-03-09T02:30:00Z": at("2025-03-09T02:30"),
        "2025-01-02T03:04:05+02:00": at("2025-01-02T03:04:05"),
        "2025-01-02T03:04:05.120-0530": at("2025-01-02T03:04:05.120"),
        "2025-01-02T03:04Z": at("2025-01-02T03:04"),
        "2025-01-02": at("2025-01-02"),
        "2025": None,
        "0000-01-01T00:00:00Z": None,
        "2025-02-30T00:00:00Z": None,
        "2025-01-02T03:04:05 CET": None,
        "2025-01-02T03:04:05Z\n": None,
        "02/01/2025 03:04": None,
    },
}


def create_string_df(spark, values):
    return create_literal_df(spark, [(value,) for value in values], "given string")


@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parsers_return_value_or_null(spark, read):
    df = create_string_df(spark, PARSING_CASES[read]).withColumn(
        "read", read(F.col("given"))
    )
    assert collect_by_key(df, "given", "read") == PARSING_CASES[read]


def test_only_valid_json_objects_are_parsed(spark):
    # Synthetic payloads; the second set is intentionally malformed.
    valid = {
        ' {"id": 4} ': "4",
        '{"id": "4"}': "4",
        '{"id": "a\\u00e9\\n"}': "aé\n",
        '{"id": {"b": 1, "a": [null]}}': '{"b":1,"a":[null]}',
        '{"id": 1, "id": 2}': "2",
        '{"ID": 1, "nested": {"id": 2}}': None,
        "{}": None,
        '{"id": 12345678.9}': "12345678.9",
        '{"a": "\\" 2.50,", "id": 1.50 }': "1.50",
        '{"id": 1e2, "b": -0}': "1e2",
        '{"id": [1e400, "x", 1e-400, -0, 7]}': '[1e400,"x",1e-400,-0,7]',
        '{"id": "[1.50]", "b": 2.0}': "[1.50]",
    }
    invalid = [
        None,
        "",
        "null",
        "4",
        '"{}"',
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1}}',
        '{"id": 1}]',
    ]
    invalid += [
        '{"id": 1} x',
        '{"id": 1},{"id": 2}',
        '{"id": 1},null',
        "{'id': 1}",
        '{"id": NaN}',
    ]
    invalid += [
        '{"id":2},null]',
        '{"id":2},{}]',
        '{"id": 01.5}',
        '{"id": 1.}',
        '{1.5: 2, "a": 1.5}',
    ]
    parsed_df = with_json_object(
        create_string_df(spark, [*valid, *invalid]),
        "given",
        text_fields_schema(["id"]),
        "read",
    )
    expected = {payload: (value,) for payload, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert collect_by_key(parsed_df, "given", "read") == expected


def test_json_number_literals_are_preserved_at_any_depth(spark):
    digits = ["0", "7", "1234567", "12345678", "9" * 19, "9" * 45]
    suffixes = ["", ".0", ".50", ".0001", "e2", "E+2", "e-400", "e400"]
    numbers = ["".join(parts) for parts in product(["", "-"], digits, suffixes)]
    templates = [
        "#",
        "[#]",
        "[[#]]",
        '["a",#]',
        "[true,#]",
        "[false,#]",
        "[null,#]",
        '{"a":#}',
    ]
    values = [
        template.replace("#", number)
        for template in [*templates, '[{"":#}]']
        for number in numbers
    ]
    expected = {
        f'{{"a": "[note] 0\\n", "b": {value}}}': ("[note] 0\n", value, None)
        for value in values
    }
    parsed_df = with_json_object(
        create_string_df(spark, list(expected)),
        "given",
        text_fields_schema("abc"),
        "read",
    )
    assert collect_by_key(parsed_df, "given", "read") == expected


def test_to_string_array_formats_values(spark):
    df = spark.sql(
        "SELECT -0.0D a, 12345678.9D b, 3D c, 1.5::decimal(28, 2) d, DATE'2025-07-28' e, NULL f"
    )
    formatted = df.select(text.to_string_array(df.schema, places=1)).first()[0]
    assert formatted == ["0.0", "12345678.9", "3.0", "1.50", "2025-07-28", None]


def test_percentage_rounds_half_away_from_zero(spark):
    pairs_df = spark.range(-40_000, 40_000).selectExpr(
        "id div 200 AS n", "pmod(id, 200) + 1 AS d"
    )
    rounded_df = pairs_df.select("n", "d", ratios.percentage(F.col("n"), F.col("d")))
    for numerator, denominator, percent in rounded_df.collect():
        exact = (Decimal(100 * numerator) / denominator).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )
        assert percent == float(exact)


def test_division_by_zero(spark):
    zero = F.lit(0)
    row = (
        spark.range(1)
        .select(ratios.percentage(zero, zero), times.mean_hours(zero, zero))
        .first()
    )
    assert tuple(row) == (0.0, None)


def test_durations_ignore_session_timezone_dst(spark):
    start, end = (
        times.timestamp_literal(at(ts)) for ts in ("2025-03-09T02:30", "2025-03-10")
    )
    assert spark.range(1).select(times.hours_between(start, end)).first()[0] == 21.5


def test_row_uuids_are_unique_and_sort_in_fetch_order(spark):
    positions = [
        (page, index) for page in (-5, 0, 9, 10, 2**62) for index in (0, 9, 10, 70_000)
    ]
    df = create_literal_df(spark, positions, "page bigint, place int")
    row_id = keys.sortable_row_uuid("users", F.col("page"), F.col("place"))
    ids = [row[0] for row in df.orderBy("page", "place").select(row_id).collect()]
    assert ids == sorted(set(ids))
    assert {UUID(value).version for value in ids} == {8}


def test_xref_surrogate_key(spark):
    key = keys.xref_surrogate_key(F.lit("microsoft_365"), F.lit("u1"))
    assert spark.range(1).select(key).first()[0] == "3c2fe73163f59da8eaae5900184dc496"
