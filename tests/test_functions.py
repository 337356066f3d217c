"""Unit tests for column expressions. The malformed JSON inputs are synthetic."""

import hashlib
import json
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillhouse.functions import casts, json_values, times
from tillhouse.functions.amounts import rounded_ratio
from tillhouse.functions.hashing import hash_key, surrogate_key


def check(spark, expression, expected_by_text):
    input_df = spark.createDataFrame(
        pa.table({"text": pa.array(expected_by_text, pa.string())})
    )
    assert (
        dict(input_df.select("text", expression(F.col("text"))).collect())
        == expected_by_text
    )


def test_try_amount_rounds_half_away_from_zero_and_rejects_invalid_input(spark):
    valid = {
        "12.345": "12.35",
        "-12.345": "-12.35",
        "1e2": "100",
        ".5": "0.5",
        "+7": "7",
    }
    invalid = [
        "100000000",
        "99999999.995",
        " 5",
        "5\n",
        "1,299.00",
        "NaN",
        "",
        "١٢",
        "1e99999999",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        [*invalid, None]
    )
    check(spark, casts.try_amount, expected)


def test_try_integer_rounds_and_supports_full_int64_range(spark):
    int64_max = 2**63 - 1
    expected = {
        "12.5": 13,
        "-12.5": -13,
        str(int64_max): int64_max,
        str(int64_max + 1): None,
        "x": None,
    }
    check(spark, casts.try_integer, expected)


def test_numeric_casts_handle_extreme_exponents_without_hanging(spark):
    rounds_to_zero = ["1e-10000", "-1E-99999999999999999999", "0e99999", "0.00e+7"]
    equals_one = [f"1{'0' * 20_000}e-20000", f"0.{'0' * 19_999}1e20000"]
    expected = (
        dict.fromkeys(rounds_to_zero, 0)
        | dict.fromkeys(equals_one, 1)
        | {"1e10000": None}
    )
    for cast in (casts.try_amount, casts.try_integer):
        check(spark, cast, expected)


def test_try_wall_clock_ignores_utc_offset(spark):
    invalid = [
        "1714521600",
        "04/30/2026",
        "2026",
        "2026-02-30",
        "2026-4-3",
        "2026-04-30T23:30",
    ]
    invalid += [" 2026-04-30", "2026-04-30\n", "2026-04-30Z", "2026-04-30T24:00:00"]
    valid = {
        "2026-04-30T23:30:00-05:00": datetime(2026, 4, 30, 23, 30),
        "2026-04-30 23:30:00.1234567Z": datetime(2026, 4, 30, 23, 30, 0, 123456),
        "2026-04-30": datetime(2026, 4, 30),
    }
    check(spark, casts.try_wall_clock, valid | dict.fromkeys(invalid))


def test_try_instant_applies_offset_and_defaults_to_utc(spark):
    expected = {
        "2026-04-30T23:30:00-05:00": datetime(2026, 5, 1, 4, 30),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-11-01T06:30:00Z": datetime(2026, 11, 1, 6, 30),
        "2026-04-30": datetime(2026, 4, 30),
        "2026-04-30T10:00:00 Europe/Paris": None,
    }
    check(spark, lambda text: times.to_utc_ntz(casts.try_instant(text)), expected)


def test_format_timestamp_uses_microsecond_precision_in_dst_gap(spark):
    expected = {
        "2026-03-08T02:30:00": "2026-03-08 02:30:00.000000",
        "2026-03-08T02:30:00.25": "2026-03-08 02:30:00.250000",
        None: None,
    }
    check(
        spark, lambda text: times.format_timestamp(casts.try_wall_clock(text)), expected
    )


def test_hours_between_ignores_dst(spark):
    start = times.timestamp_ntz_literal(
        datetime.fromisoformat("2026-03-08T02:00+02:00")
    )
    expected = {"2026-03-09": 24.0, "2026-03-07T22:30:00": -1.5}
    check(
        spark,
        lambda text: times.hours_between(start, casts.try_wall_clock(text)),
        expected,
    )


def test_hash_key_uses_null_token_and_fixed_decimal_scale(spark):
    digest = hashlib.md5(b"delivered|100.00|<null>").digest()
    check(
        spark,
        lambda text: hash_key(F.lit("delivered"), casts.try_amount(text), F.lit(None)),
        dict.fromkeys(["100", "100.0", "1e2"], digest),
    )


def test_surrogate_key_accepts_custom_separator_and_null_token(spark):
    check(
        spark,
        lambda text: surrogate_key(text, F.lit(None), separator="-", null_token="?"),
        {"é": hashlib.md5("é-?".encode()).hexdigest()},
    )


def test_extract_object_fields_reads_only_top_level_keys_of_single_valid_object(spark):
    valid = {
        '{"k": " \\u00e9 "}': " é ",
        '{"k": 12345678901234567890}': "12345678901234567890",
        ' {"k": {"a": [1, true]}}\n': '{"a":[1,true]}',
        '{"k": "}"}': "}",
        '{"k": ""}': "",
    }
    null_cases = [
        '{"K": 1}',
        '{"k": null}',
        '{"a": {"k": 1}}',
        '[{"k": 1}]',
        "{'k': 1}",
        '"k"',
        None,
    ]
    null_cases += [
        '{"k": 1} x',
        '{"k": 1}}',
        '{"k": 1}]',
        '{"k": 1},{"k": 2}',
        '{"k": 1, "a":',
    ]
    check(
        spark,
        lambda text: json_values.extract_object_fields(text, ["k"])["k"],
        valid | dict.fromkeys(null_cases),
    )


def test_extract_object_fields_preserves_numeric_literals(spark):
    numbers = [
        "1.10",
        "1.1",
        "12345678.5",
        "-0",
        "1e400",
        "1E+2",
        '{"a":[1.10,"2.50"]}',
    ]
    valid = {f'{{"x": "\\" 1.50,", "k": {number} }}': number for number in numbers}
    valid['{"k": "1.50, 2.50]"}'] = "1.50, 2.50]"
    valid[json.dumps({"x": ['"', 0.5] * 50_000, "k": 2.5})] = "2.5"
    invalid = ['{"k": 01.5}', '{"k": 1.}', '{"k": 1.5.2}', '{1.5: 1, "k": 1}']
    check(
        spark,
        lambda text: json_values.extract_object_fields(text, ["k"])["k"],
        valid | dict.fromkeys(invalid),
    )


def test_json_numbers_are_rounded_from_full_precision(spark):
    def make_field_parser(cast):
        return lambda text: cast(json_values.extract_object_fields(text, ["k"])["k"])

    check(
        spark,
        make_field_parser(casts.try_amount),
        {'{"k": 1.00499999999999999}': Decimal("1.00")},
    )
    check(
        spark, make_field_parser(casts.try_integer), {'{"k": 12.4999999999999999}': 12}
    )


def test_split_records_preserves_values_and_types(spark):
    elements = [
        '{"a":1,"a":2}',
        '"7"',
        r'"{\"order_id\":\"ghost\"}"',
        "1e400",
        '""',
        "true",
    ]
    elements += ['{"n":[0.10,-0]}', r'"\ud800\\u"', r'{"é":"\ud800\\u\b"}', '"null"']
    check(spark, json_values.split_records, {f"[{', '.join(elements)}]": elements})


def test_split_records_accepts_only_single_array_or_object(spark):
    valid = {
        '[{"a": 1}, null, "x", 0, []]': ['{"a":1}', "null", '"x"', "0", "[]"],
        ' {"a": 0.12345678901234567890123}': ['{"a":0.12345678901234567890123}'],
        json.dumps([{"a": 1}], indent=2): ['{"a":1}'],
        '[{"a": 1, "a": 2}, "x", null]': ['{"a":1,"a":2}', '"x"', "null"],
        "[]": [],
    }
    invalid = [
        '[{"a": 1}, {',
        '{"a": 1}\n{"a": 2}',
        "[1],[2]",
        "[1]]",
        '{"a": 1},',
        "7",
        "<html>",
        "",
    ]
    check(spark, json_values.split_records, valid | dict.fromkeys(invalid))


CENTS = st.integers(-(10**19), 10**19)


@settings(max_examples=4, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(CENTS, CENTS), min_size=40, max_size=40))
def test_rounded_ratio_avoids_double_rounding(spark, pairs):
    just_below_half = (5 * 10**14 - 1, 10**19)
    pairs = [*pairs, just_below_half, (1, 20000), (-1, 20000), (1, -20000), (3, 0)]
    amounts = [
        [Decimal(cents).scaleb(-2) for cents in column] for column in zip(*pairs)
    ]
    table = pa.table(
        [pa.array(column, pa.decimal128(38, 2)) for column in amounts], ["n", "d"]
    )
    ratios = (
        spark.createDataFrame(table)
        .select(rounded_ratio(F.col("n"), F.col("d")))
        .collect()
    )
    for (numerator, denominator), (ratio,) in zip(pairs, ratios, strict=True):
        if denominator == 0:
            assert ratio is None
            continue
        scaled_ratio = Fraction(numerator, denominator) * 10**4
        rounded_magnitude = int(abs(scaled_ratio) + Fraction(1, 2))
        assert ratio == Decimal(
            rounded_magnitude if scaled_ratio > 0 else -rounded_magnitude
        ).scaleb(-4)
