import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from flowtally.functions import json_values as js
from flowtally.functions.numbers import parse_double, parse_int, rounded_ratio
from flowtally.functions.text import preview, tokens
from flowtally.functions.times import format_iso_timestamp, parse_instant
from tests.odd_rows import INVALID_JSON_OBJECTS
from tests.support import create_dataframe, rows


def evaluate_expression(spark, column_fn, texts):
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(rows(df.select("text", column_fn(F.col("text")))))


def test_parse_double_accepts_only_decimal_strings(spark):
    valid_cases = {" 12 ": 12.0, "-.5": -0.5, "7.": 7.0, "+1.2E2": 120.0}
    invalid_inputs = [
        None,
        "",
        "1e",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1,204",
        "\t3",
        "1 2",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(spark, parse_double, expected) == expected


def test_parse_int_truncates_toward_zero_within_int32_range(spark):
    expected = {
        "-1.9": -1,
        "1.2e1": 12,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    expected |= dict.fromkeys(["2147483648", "1e999", "N/A"])
    assert evaluate_expression(spark, parse_int, expected) == expected


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    pairs = [(n, d) for n in range(-250, 251) for d in (1, 3, 8, 40, 200)] + [
        (2**44 + 1, 8)
    ]
    df = create_dataframe(spark, pairs, "n bigint, d bigint")
    for n, d, ratio in rows(df.select("*", rounded_ratio(F.col("n"), F.col("d")))):
        assert ratio == float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_parse_instant_defaults_to_utc_and_rejects_invalid_dates(spark):
    expected = {
        # This local time falls in a DST gap in the session time zone.
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T08:00:00.25+05:30": datetime(2024, 3, 10, 2, 30, 0, 250000),
        "2024-03-09T03:30:00-23:00": datetime(2024, 3, 10, 2, 30),
        "1969-12-31T23:59:59.9999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
    }
    expected |= dict.fromkeys([None, "", "2024-03-10", "2024-03-10 02:30:00"])
    expected |= dict.fromkeys(["2023-02-29T00:00:00", "2024-03-10T24:00:00"])
    assert evaluate_expression(spark, parse_instant, expected) == expected


def test_timestamps_are_formatted_in_utc(spark):
    texts = ["2024-03-10T02:30:00Z", "2024-11-03T06:30:00.5Z"]
    formatted = evaluate_expression(
        spark, lambda text: format_iso_timestamp(parse_instant(text)), texts
    )
    assert formatted == dict(zip(texts, texts))


def test_preview_truncates_by_code_points(spark):
    expected = {None: "", "abc": "abc", "abcd": "abc...", "🥊🥊🥊": "🥊🥊🥊"}
    assert (
        evaluate_expression(spark, lambda text: preview(text, 3), expected) == expected
    )


def test_tokens_are_split_on_unicode_whitespace(spark):
    expected = {
        "": [],
        " a\u00a0b\t\u2003c ": ["a", "b", "c"],
        "a\u200bb": ["a\u200bb"],
    }
    assert evaluate_expression(spark, tokens, expected) == expected


def test_body_is_null_unless_message_is_a_valid_json_object(spark):
    # Intentionally malformed JSON.
    invalid_json = [
        *INVALID_JSON_OBJECTS,
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": 1} x',
        '{"b": [1,,2]}',
    ]
    invalid_json += [
        '{"a": 1},"x":1',
        '{"a": 1},"x":null',
        '{}},"all":{"x":{}',
        '{"a": {"b":1,"b":2}} x',
    ]
    valid_json = [
        "{}",
        ' {"b": {"a": 1}}\n',
        '{"a": 1, "a": 2}',
        '{"a": {"b": 1, "b": 2}}',
    ]
    messages = create_dataframe(
        spark, [(text,) for text in invalid_json + valid_json], "message_value string"
    )
    for fields in (["a"], []):
        parsed_df = js.with_json_body(messages, fields).filter(
            F.col("body").isNotNull()
        )
        assert [
            text for (text,) in rows(parsed_df.select("message_value"))
        ] == valid_json


def test_field_accessors_respect_json_types(spark):
    # Expected results of (as_string, as_int, as_long, as_double, is_unset) for each value.
    expected = {
        "12": (None, 12, 12, 12.0, False),
        "12.0": (None, None, None, 12.0, False),
        "1e2": (None, None, None, 100.0, False),
        '"12"': ("12", None, None, None, False),
        "2147483648": (None, None, 2**31, 2.0**31, False),
        "100000000000000000000": (None, None, None, 1e20, False),
        "true": (None, None, None, None, False),
        "[1]": (None, None, None, None, False),
        "null": (None, None, None, None, True),
    }
    records = [(text, f'{{"a": {text}}}') for text in expected]
    parsed_df = js.with_json_body(
        create_dataframe(spark, records, "text string, message_value string"), ["a"]
    )
    accessors = (js.as_string, js.as_int, js.as_long, js.as_double, js.is_unset)
    typed_df = parsed_df.select(
        "text", *[accessor(js.field("a")) for accessor in accessors]
    )
    assert {row[0]: row[1:] for row in rows(typed_df)} == expected


def test_nested_duplicate_keys_do_not_affect_other_fields(spark):
    text = '{"a": [{"x": {"c": 1, "c": "]\\""}, "b": 0}], "b": "}\\\\", "c": 7}'
    parsed_df = js.with_json_body(
        create_dataframe(spark, [(text,)], "message_value string"), "abc"
    )
    a, b, c = map(js.field, "abc")
    values = parsed_df.select(
        js.as_string(a), js.is_unset(a), js.as_string(b), js.as_int(c)
    )
    assert rows(values) == [(None, False, "}\\", 7)]


def test_string_elements_skips_non_strings_and_invalid_arrays(spark):
    expected = {json.dumps(["a", 5, None, ["b"], {"c": 1}, "", "a"]): ["a", "", "a"]}
    expected |= {
        text: [] for text in (None, "", '"a"', '{"a": 1}', '["a"', '["a"] b', "['a']")
    }
    expected |= {'["a"],"x":1': [], '["a",{"k":1,"k":2},"b"]': ["a", "b"]}
    assert evaluate_expression(spark, js.string_elements, expected) == expected
