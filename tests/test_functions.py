import json
import struct
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bandwatch.functions import json_values
from bandwatch.functions.numbers import is_ratio_at_least, round_to_type, plain_decimal
from bandwatch.functions.text import ascii_lower, escape_html
from bandwatch.functions.times import epoch_micros, hour_start, parse_quote_time
from bandwatch.schemas import RAW_DECIMAL, STORED_DECIMAL
from tests.rows import make_df


def evaluate(spark, sql_type: str, inputs, column_fn) -> dict:
    result_df = make_df(spark, {"x": sql_type}, [(value,) for value in inputs]).select(
        column_fn(F.col("x"))
    )
    return dict(zip(inputs, [row[0] for row in result_df.collect()], strict=True))


def test_parse_quote_time_converts_valid_timestamps_to_utc(spark):
    expected = {
        "2024-04-01T12:00:00Z": datetime(2024, 4, 1, 12),
        "2024-04-01T12:00:00": datetime(2024, 4, 1, 12),
        "2024-04-01T12:00:00+02:00": datetime(2024, 4, 1, 10),
        "2024-04-01T23:45:00.5-00:30": datetime(2024, 4, 2, 0, 15, 0, 500000),
        "2024-02-29T00:00:00.123456+23:59": datetime(2024, 2, 28, 0, 1, 0, 123456),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    }
    assert evaluate(spark, "string", expected, parse_quote_time) == expected


def test_parse_quote_time_returns_null_for_invalid_timestamps(spark):
    inputs = [
        None,
        "",
        "x",
        "2024-04-01",
        "2024-04-01 12:00:00",
        "2023-02-29T00:00:00Z",
        "2024-04-01T24:00:00Z",
    ]
    inputs += [
        "2024-04-01T12:00:00.1234567Z",
        "2024-04-01T12:00:00+0200",
        " 2024-04-01T12:00:00Z",
        "2024-4-1T1:2:3",
    ]
    inputs += [
        "2024-04-01T12:00:00Z\n",
        "0000-01-01T00:00:00Z",
        "2024-04-01T12:00:00+02:60",
        "２０２４-04-01T12:00:00Z",
    ]
    assert set(evaluate(spark, "string", inputs, parse_quote_time).values()) == {None}


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 7)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    timestamps = [in_dst_gap, before_epoch]
    assert list(
        evaluate(spark, "timestamp_ntz", timestamps, epoch_micros).values()
    ) == [1710037800000007, -1]
    expected_hours = [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert (
        list(evaluate(spark, "timestamp_ntz", timestamps, hour_start).values())
        == expected_hours
    )


@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        (
            "bigint",
            {"2.5": 3, "-2.5": -3, "2.49": 2, "9007199254740993": 9007199254740993},
        ),
        (
            "bigint",
            {"9223372036854775807.49": 2**63 - 1, "9223372036854775807.5": None},
        ),
        (
            "bigint",
            {"-9223372036854775808.49": -(2**63), "-9223372036854775808.5": None},
        ),
        (
            STORED_DECIMAL,
            {"1.005": Decimal("1.01"), "-0.105": Decimal("-0.11"), "0.00002": 0},
        ),
        (
            STORED_DECIMAL,
            {
                "9999999999999999.994": Decimal("9999999999999999.99"),
                "9999999999999999.995": None,
            },
        ),
    ],
)
def test_round_to_type_rounds_half_away_from_zero(spark, sql_type, expected):
    assert (
        evaluate(
            spark, RAW_DECIMAL, expected, lambda value: round_to_type(value, sql_type)
        )
        == expected
    )


def test_ratio_comparison_is_exact_at_full_precision(spark):
    pairs = [
        ("0.000000000000000005", "0.000000000000000001"),
        ("0.000000000000000004", "0.000000000000000001"),
        ("4.999999999999999995", "0.999999999999999999"),
        ("4.999999999999999994", "0.999999999999999999"),
        (
            "50000000000000000000.000000000000000005",
            "10000000000000000000.000000000000000001",
        ),
        (
            "50000000000000000000.000000000000000004",
            "10000000000000000000.000000000000000001",
        ),
        ("1", "99999999999999999999"),
        ("99999999999999999999", "1"),
    ]
    result_df = make_df(spark, {"a": RAW_DECIMAL, "b": RAW_DECIMAL}, pairs).select(
        is_ratio_at_least(F.col("a"), F.col("b"), 5)
    )
    assert [row[0] for row in result_df.collect()] == [
        Fraction(a) >= 5 * Fraction(b) for a, b in pairs
    ]


def test_doubles_format_as_shortest_plain_decimal(spark):
    rng = Random(1)
    numbers = [
        0.0,
        5.0,
        -0.1,
        0.002,
        1e-4,
        -1.5e-7,
        1e7,
        12345678.9,
        1e21,
        2e23,
        1e-30,
        0.1 + 0.2,
    ]
    numbers += [round(rng.uniform(-100, 100), rng.randrange(12)) for _ in range(300)]
    numbers += [
        struct.unpack("d", struct.pack("Q", rng.randrange(2**61, 2**62 + 2**56)))[0]
        for _ in range(300)
    ]

    def format_shortest(number: float) -> str:
        text = format(Decimal(repr(number)), "f")
        return text if "." in text else f"{text}.0"

    assert evaluate(spark, "double", numbers, plain_decimal) == {
        number: format_shortest(number) for number in numbers
    }


def test_text_helpers_change_only_targeted_characters(spark):
    assert evaluate(spark, "string", ["AbÉİ"], ascii_lower) == {"AbÉİ": "abÉİ"}
    assert evaluate(spark, "string", ["<a&lt;'>"], escape_html) == {
        "<a&lt;'>": "&lt;a&amp;lt;'&gt;"
    }


def collect_parsed_records(spark, payloads) -> dict:
    schema = {"s": "string", "n": RAW_DECIMAL, "i": "int"}
    parsed = evaluate(
        spark,
        "string",
        payloads,
        lambda payload: json_values.parse_records(payload, schema),
    )
    return {
        payload: rows and [row[:3] if row else (None,) * 3 for row in rows]
        for payload, rows in parsed.items()
    }


def test_parse_records_returns_null_for_malformed_or_non_array_json(spark):
    # Synthetic, deliberately malformed JSON.
    payloads = [
        None,
        "",
        "null",
        "{}",
        '"[]"',
        "[",
        '[{"n": 1}',
        '[{"n": 1},]',
        "[] x",
        "[]]",
        "[],[]",
        "[1 2]",
    ]
    payloads += [
        "[{'n': 1}]",
        '[{"n": NaN}]',
        '[{"n": 01}]',
        '[{"n": 1.}]',
        '[{"n": +1}]',
        "[{1: 2}]",
        '["a\\1]',
    ]
    payloads += [
        '[{"n": 1 "i": 2}]',
        '[{"x": {"a": 1 "b": 2}}]',
        '["line\nbreak"]',
        '[]],"_pair":[[]',
        '[],["end"]]',
    ]
    assert collect_parsed_records(spark, payloads) == dict.fromkeys(payloads)


@pytest.mark.parametrize(
    "neighbour", ["", ", 7", ', {"s": 7}'], ids=["usual", "non-object", "wrong kind"]
)
def test_parse_records_preserves_numeric_precision(spark, neighbour):
    literals = [
        "1234567890.123456789012345678",
        "1.2345678901234567891e5",
        "9007199254740993",
        "3.84342E-08",
        "-0",
    ]
    payloads = [f'[{{"n": {number}}}{neighbour}]' for number in literals]
    assert [
        rows[0][1] for rows in collect_parsed_records(spark, payloads).values()
    ] == [Decimal(number) for number in literals]


@pytest.mark.parametrize("neighbour", ["", ', {"s": 7}'], ids=["usual", "wrong kind"])
def test_numeric_parsing_and_overflow_detection_are_independent_of_notation(
    spark, neighbour
):
    expected = {
        **dict.fromkeys(["0e1000", "0e50", "-0.0E+99999999999999999999"], (0, 0, [])),
        **dict.fromkeys(
            ["1e1", "10.0", "100e-1", "0.0001e+0005", f"1{'0' * 2001}e-2000"],
            (10, 10, []),
        ),
        **dict.fromkeys(["1e-999", "1e-1000", "4.9e-19"], (0, None, [])),
        "-5e-19": (Decimal("-1e-18"), None, []),
        "2.5": (Decimal("2.5"), None, []),
        "-2147483648.0": (-(2**31), -(2**31), []),
        "9.9e19": (Decimal("9.9e19"), None, ["i"]),
        **dict.fromkeys(
            ["1e20", "-1e30", "1e9999", "1e99999999999999999999"],
            (None, None, ["i", "n"]),
        ),
    }
    payloads = [f'[{{"n": {number}, "i": {number}}}{neighbour}]' for number in expected]
    schema = {"n": RAW_DECIMAL, "i": "int"}
    parsed = evaluate(
        spark,
        "string",
        payloads,
        lambda payload: json_values.parse_records(payload, schema),
    )
    actual = [
        (rows[0].n, rows[0].i, sorted(rows[0][json_values.OVERFLOWS_FIELD] or {}))
        for rows in parsed.values()
    ]
    assert dict(zip(expected, actual)) == expected


def test_type_mismatch_nulls_only_affected_field(spark):
    expected = {
        '[{"s": 5, "n": 1}]': [(None, 1, None)],
        '[{"s": {"s": "inner"}, "i": 2}]': [(None, None, 2)],
        '[{"s": true, "n": [1], "i": 2}]': [(None, None, 2)],
        '[{"s": "1|", "n": "1.5", "i": "2"}]': [("1|", None, None)],
        '[{"\\u006e": "1.5", "\\u0073": 5}]': [(None, None, None)],
        '[{"s": "x", "n": 1e30, "i": 3000000000}]': [("x", None, None)],
        '[{"s": "x", "i": 2.5}, "{\\"i\\": 1}", null]': [
            ("x", None, None),
            (None,) * 3,
            (None,) * 3,
        ],
        '[{"s": "x", "n": 1e99999999}, {"n": -2.5E-99999999}]': [
            ("x", None, None),
            (None, 0, None),
        ],
        " [ ] ": [],
    }
    assert collect_parsed_records(spark, expected) == expected


def test_long_strings_are_not_truncated(spark):
    long_text = '"quoted" \\ \n' * 100_000
    payloads = [
        json.dumps([{"s": long_text}]),
        json.dumps([{"s": long_text, "n": "wrong kind"}]),
    ]
    assert (
        list(collect_parsed_records(spark, payloads).values())
        == [[(long_text, None, None)]] * 2
    )


def test_duplicate_keys_keep_last_value_in_large_object(spark):
    payload = "{" + ", ".join(f'"k{n % 20_000}": {n}' for n in range(30_000)) + "}"
    (actual,) = evaluate(
        spark,
        "string",
        [payload],
        lambda value: json_values.members(json_values.parse(value)),
    ).values()
    expected = {f"k{n % 20_000}": (f"{n}|", n >= 20_000) for n in range(30_000)}
    assert len(actual) == len(expected)
    assert {
        member.key: (member.value, member.repeated) for member in actual
    } == expected


JSON_TEXT = st.text(
    st.characters(exclude_categories=["Cs"]) | st.sampled_from('"\\|:1{'), max_size=6
)
JSON_VALUE = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | JSON_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("sni") | JSON_TEXT, children, max_size=4),
    max_leaves=8,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(JSON_VALUE, max_size=4), min_size=10, max_size=20), st.booleans()
)
def test_parse_records_matches_stdlib_json(spark, arrays, ensure_ascii):
    def get_typed_field(element, name: str, expected_type: type):
        value = element.get(name) if isinstance(element, dict) else None
        return value if type(value) is expected_type else None

    expected = {
        json.dumps(array, ensure_ascii=ensure_ascii): [
            (
                get_typed_field(element, "s", str),
                get_typed_field(element, "n", int),
                get_typed_field(element, "i", int),
            )
            for element in array
        ]
        for array in arrays
    }
    assert collect_parsed_records(spark, expected) == expected


def test_fuzzed_json_validation_matches_stdlib_json(spark):
    rng = Random(11)
    valid_json = '[{"s": "a\\"b\\u00e9", "n": -1.50e2, "x": {"y": [1, true, null]}, "i": 10}, {"s": null}]'

    def mutate(payload: str) -> str:
        pos = rng.randrange(len(payload))
        return (
            payload[:pos]
            + rng.choice(["", *'"\\{}[],:0-.e| \n'])
            + payload[pos + rng.randrange(3) :]
        )

    def try_parse_json(payload: str):
        try:
            return json.loads(payload)
        except ValueError:
            return None

    # Synthetic JSON, deliberately corrupted by random mutations.
    payloads = {mutate(valid_json) for _ in range(2000)} | {
        mutate(mutate(valid_json)) for _ in range(2000)
    }
    expected = {payload: try_parse_json(payload) for payload in payloads}
    record_counts = {
        payload: rows and len(rows)
        for payload, rows in collect_parsed_records(spark, expected).items()
    }
    assert record_counts == {
        payload: len(value) if isinstance(value, list) else None
        for payload, value in expected.items()
    }
    is_valid = evaluate(
        spark,
        "string",
        expected,
        lambda payload: json_values.parse(payload).isNotNull(),
    )
    assert is_valid == {
        payload: value is not None for payload, value in expected.items()
    }
