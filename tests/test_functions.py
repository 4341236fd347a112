"""Tests comparing column expressions with exact arithmetic and Python's built-in parsers."""

import json
import random
from decimal import Decimal
from fractions import Fraction
from math import floor, inf

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.functions import json_text, numbers, text
from tests.awkward_rows import MALFORMED_PAYLOADS, make_event_payload
from tests.helpers import assert_rows_equal, create_df, collect_sorted_tuples


def assert_column_mapping(spark, column_fn, data_type, expected):
    df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(collect_sorted_tuples(df.select("value", column_fn(F.col("value")))))
        == expected
    )


def test_null_if_marker_requires_exact_match(spark):
    expected = dict.fromkeys(text.MISSING_MARKERS) | {
        value: value for value in (" ", "na", "NA ", "none", "0")
    }
    assert_column_mapping(spark, text.null_if_marker, "string", expected)


def test_read_int_accepts_only_sign_and_digits_within_range(spark):
    invalid_cases = dict.fromkeys(
        ("2147483648", "1.0", " 1", "1\n", "1e2", "+", "", "١")
    )
    assert_column_mapping(
        spark,
        text.read_int,
        "string",
        {"+007": 7, "-2147483648": -(2**31)} | invalid_cases,
    )


def test_read_double_requires_digits_on_both_sides_of_decimal_point(spark):
    invalid_cases = dict.fromkeys(("1.", ".5", "1,5", "1e2", "1d", "NaN", "Infinity"))
    assert_column_mapping(
        spark, text.read_double, "string", {"2.50": 2.5, "-3": -3.0} | invalid_cases
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {
        0.125: Decimal("0.13"),
        -0.125: Decimal("-0.13"),
        2.675: Decimal("2.68"),
        inf: None,
    }
    assert_column_mapping(spark, numbers.to_cents, "double", expected)


def test_widen_float_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    floats = [
        np.float32(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 15)) for _ in range(5000)
    ]
    expected = {float(value): float(str(value)) for value in floats}
    assert_column_mapping(
        spark, numbers.widen_float, "float", expected | {float(np.float32(3.35)): 3.35}
    )


def test_plain_digits_avoids_scientific_notation_and_preserves_precision(spark):
    expected = {
        1.5: "1.5",
        1.25e7: "12500000",
        -1.5e-7: "-0.00000015",
        1e300: "1" + "0" * 300,
    }
    assert_column_mapping(spark, numbers.plain_digits, "double", expected)


def test_money_ratio_matches_exact_quotient_rounded_once(spark):
    rng = random.Random(2)
    pairs = [(100.25, 2), (-100.25, 2), (1.005, 1), (2e17, 7), (5.0, -(2**31))]
    for _ in range(3000):
        shares = rng.randint(1, 5000)
        pairs.append(((rng.randint(100, 90_000) + 0.5) * shares / 100, shares))
    pairs = [(float(np.float32(amount)), shares) for amount, shares in pairs]

    def compute_expected_ratio(amount, shares):
        cents = Fraction(amount) * 100 / shares
        return (
            Decimal(floor(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1)) / 100
        )

    df = create_df(spark, "amount float, shares int", [*pairs, (1.0, 0)])
    expected = [(*pair, compute_expected_ratio(*pair)) for pair in pairs] + [
        (1.0, 0, None)
    ]
    assert_rows_equal(
        df.selectExpr("*", numbers.money_ratio_sql("amount", "shares")), expected
    )


def is_json_object_in_python(candidate):
    try:
        return isinstance(json.loads(candidate or "", parse_constant=int), dict)
    except ValueError:
        return False


def test_json_validation_matches_python_parser(spark):
    # Corrupt a synthetic payload at one position at a time.
    valid_payload = make_event_payload(
        'a"\\é', 0, tags=["x", None], other={"n": [-1.5e3, 0, True, {}]}
    )
    positions = range(len(valid_payload) + 1)
    candidates = {*MALFORMED_PAYLOADS, *(valid_payload[:pos] for pos in positions)}
    candidates |= {
        '{"id":"a"},{"_end_of_text":true}]}',
        '{"id":"a"},{"_end_of_text":true}]',
    }
    for replacement in ("", *'{}[]",:\\0-.e x'):
        candidates |= {
            valid_payload[:pos] + replacement + valid_payload[pos + num_deleted :]
            for pos in positions
            for num_deleted in (0, 1)
        }
    value_col = F.col("value")
    result_df = create_df(
        spark, "value string", [(candidate,) for candidate in candidates]
    ).select(
        value_col,
        json_text.is_json_object(value_col),
        json_text.is_json_object(json_text.json_shape(value_col)),
        json_text.parse_object(
            value_col, {"visitor.id": "string", "response.bytes": "bigint"}
        ).isNotNull(),
    )
    assert_rows_equal(
        result_df,
        [
            (candidate, *[is_json_object_in_python(candidate)] * 3)
            for candidate in candidates
        ],
    )


def test_parse_object_nulls_only_fields_with_mismatched_types(spark):
    def parse_and_serialize(value_col):
        return F.to_json(
            json_text.parse_object(
                value_col, {"a.size": "bigint", "a.code": "int", "id": "string"}
            )
        )

    expected = {
        '{"a": {"size": "12", "code": 5}, "id": "x"}': '{"a":{"code":5},"id":"x"}',
        "{}": "{}",
        "[]": None,
    }
    assert_column_mapping(spark, parse_and_serialize, "string", expected)


def test_json_shape_preserves_only_keys_and_types(spark):
    payload = '{"a1": "x\\": 2", "b" : [-1.5e3, true, null], "c": {"d": ""}}'
    assert_column_mapping(
        spark,
        json_text.json_shape,
        "string",
        {payload: '{"a1": "0", "b" : [0, true, null], "c": {"d": "0"}}'},
    )


def test_extract_leaf_fields_handles_deep_nesting_and_deduplicates_paths(spark):
    nested_json = '{"k": ' * 70 + '{"a b": [], "": null}' + "}" * 70
    df = create_df(
        spark, "value string", [(nested_json,), ('{"a": {"b": 1, "c": {}}, "a.b": 2}',)]
    )
    expected = [("k." * 70 + "a b", "array"), ("k." * 70, "null"), ("a.b", "number")]
    assert_rows_equal(
        df.select(F.inline(json_text.extract_leaf_fields(F.col("value")))), expected
    )
