"""Boundary value tests for row-level SQL expressions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from changewake.functions import numbers, text, times
from tests.building import make_df, parse_utc
from tests.comparing import collect_sorted_rows


def assert_maps(spark, data_type: str, build_expr, expected: dict) -> None:
    input_df = make_df(spark, f"place int, given {data_type}", enumerate(expected))
    results = [
        result
        for _, result in collect_sorted_rows(input_df, "place", build_expr("given"))
    ]
    assert dict(zip(expected, results)) == expected


def test_iso_parsing_truncates_to_millis_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "2024-01-15": parse_utc("2024-01-15"),
        "2024-01-15 12:30:00": parse_utc("2024-01-15T12:30"),
        "2024-01-15T12:30:00.123956+02:00": parse_utc("2024-01-15T10:30:00.123"),
        "2024-01-15T12:30:00.9999999999Z": parse_utc("2024-01-15T12:30:00.999"),
        "1969-12-31T23:59:59.9995-00:00": parse_utc("1969-12-31T23:59:59.999"),
    }
    invalid_inputs = [
        None,
        "",
        "2024",
        "2024-1-5",
        "2024-02-30",
        "2024-01-15\n",
        "now",
        "infinity",
    ]
    invalid_inputs += [
        "0000-00-00 00:00:00",
        "1705321800000",
        "2024-01-15T25:00:00",
        "12:30:00",
    ]
    assert_maps(
        spark, "string", times.iso_instant, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_out_of_range_epoch_millis_return_null(spark):
    expected = {
        0: times.EPOCH,
        -1: parse_utc("1969-12-31T23:59:59.999"),
        2**63 - 1: None,
        None: None,
    }
    assert_maps(spark, "bigint", times.instant, expected)


def test_timestamps_are_formatted_with_microsecond_precision(spark):
    expected = {
        parse_utc("2024-02-03T04:05:06.0007"): "2024-02-03T04:05:06.000700Z",
        None: None,
    }
    assert_maps(spark, "timestamp", times.iso_text, expected)


def test_naive_datetime_is_treated_as_utc():
    assert times.epoch_millis(datetime(1970, 1, 1, 0, 0, 1)) == 1000
    assert (
        times.epoch_millis(datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == 0
    )


def test_money_rounds_half_up_from_decimal_representation(spark):
    expected = {
        1.005: 1.01,
        2.675: 2.68,
        -0.005: -0.01,
        0.1 + 0.2: 0.3,
        None: 0,
        float("inf"): 0,
    }
    assert_maps(
        spark, "double", lambda amount: f"double({numbers.to_money(amount)})", expected
    )


def test_plain_decimals_have_no_exponent_and_no_trailing_zeros(spark):
    expected = {
        100.0: "100",
        0.0: "0",
        -4e-7: "0",
        1.2e7: "12000000",
        5e-7: "0.000001",
        -19.990000000000002: "-19.99",
        1e40: "1" + "0" * 40,
    }
    assert_maps(spark, "double", numbers.plain_decimal, expected)


def test_readable_size_uses_largest_applicable_unit(spark):
    expected = {
        0: "0.00 B",
        1023: "1023.00 B",
        1024: "1.00 KiB",
        3 * 2**19: "1.50 MiB",
        2**51: "2048.00 TiB",
    }
    assert_maps(spark, "bigint", numbers.readable_size, expected)


def test_search_terms_preserve_accents_and_non_breaking_spaces(spark):
    expected = {" CAFÉ \t\r\n Noir ": "café noir", "a b": "a b", " \n": ""}
    assert_maps(spark, "string", text.search_term, expected)


def test_quoted_literal_round_trips_through_sql_parser(spark):
    special_chars = "it's \\ a '' ${env:HOME} ${spark.app.name} \\n \n {x} %"
    assert (
        spark.range(1).selectExpr(text.quoted(special_chars)).first()[0]
        == special_chars
    )
