"""Tests for raw value parsing, hash keys and calendar year filters."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tests.rows import row_multiset, to_epoch_millis, create_df, md5_hex
from vaultloom.functions import parsing, years
from vaultloom.functions.hashing import business_key, hash_key


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate an expression over the `raw` column and map each input value to its result."""
    df = create_df(spark, f"raw {data_type}", [(value,) for value in values])
    return dict(row_multiset(df.withColumn("result", expression)).keys())


PARSING_CASES = {
    "time": (
        parsing.ISO_TIMESTAMP,
        {
            "2016-02-29": datetime(2016, 2, 29),
            "  2016-05-31 23:59:59 ": datetime(2016, 5, 31, 23, 59, 59),
            "2016-05-31T01:02:03.5": datetime(2016, 5, 31, 1, 2, 3, 500_000),
            "9999-12-31 23:59:59.999999": datetime.max,
            "0001-01-01": datetime.min,
        },
        [
            "2015-02-29",
            "2016",
            "2016-5-1",
            "31.05.2016",
            "2016-05-31 24:00:00",
            "2016-05-31 10:00",
        ]
        + [
            "2016-05-31T10:00:00Z",
            "2016-05-31 10:00:00.1234567",
            "2016-05-31\n",
            "0000-01-01",
        ],
    ),
    "day": (
        parsing.ISO_DATE,
        {"2016-12-31 23:59:59.9": date(2016, 12, 31)},
        ["2016-12-31 noon"],
    ),
    "amount": (
        parsing.AMOUNT,
        {
            " +7 ": Decimal(7),
            "-0.5": Decimal("-0.5"),
            "9" * 15 + ".99": Decimal("9" * 15 + ".99"),
        },
        ["340,50", "1e3", "1.", ".5", "1.234", "1" * 16, "- 1", "NaN", "\t1", "١٢"],
    ),
    "id": (
        parsing.NUMERIC_ID,
        {" 0042 ": 42, "9" * 18: 10**18 - 1},
        ["guest", "-1", "1" * 19],
    ),
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parses_valid_text_and_returns_null_for_invalid(spark, kind):
    parser, valid_cases, invalid_values = PARSING_CASES[kind]
    expected = valid_cases | dict.fromkeys([*invalid_values, "", " ", None])
    assert (
        evaluate_expression(spark, "string", expected, expr(parser.read("raw")))
        == expected
    )


def test_parses_epoch_millis_from_1970_to_9999(spark):
    expected = {
        0: datetime(1970, 1, 1),
        1_600_000_000_999: datetime(2020, 9, 13, 12, 26, 40, 999_000),
        parsing.MAX_EPOCH_MILLIS: datetime(9999, 12, 31, 23, 59, 59, 999_000),
    } | dict.fromkeys([-1, parsing.MAX_EPOCH_MILLIS + 1, 2**63 - 1, None])
    parse_expr = expr(parsing.EPOCH_MILLIS.read("raw"))
    assert evaluate_expression(spark, "bigint", expected, parse_expr) == expected


def test_truncate_amount_rounds_toward_zero_and_nulls_int32_overflow(spark):
    cases = {"12.75": 12, "-12.75": -12, "2147483647.99": 2**31 - 1, "2147483648": None}
    expected = {Decimal(text): truncated for text, truncated in cases.items()}
    assert (
        evaluate_expression(
            spark, "decimal(18,2)", expected, parsing.truncate_amount("raw")
        )
        == expected
    )


def test_truncate_to_seconds_does_not_round_into_next_year(spark):
    expected = {
        datetime(2019, 12, 31, 23, 59, 59, 999_000): datetime(2019, 12, 31, 23, 59, 59)
    }
    assert (
        evaluate_expression(
            spark, "timestamp", expected, parsing.truncate_to_seconds("raw")
        )
        == expected
    )


def test_single_column_hash_key_ignores_only_case_and_surrounding_spaces(spark):
    expected = {
        " visa ": "93d207a5540aa38f404ae593385a7b64",
        "мир": md5_hex("МИР"),
        "télé": md5_hex("TÉLÉ"),
        "\tvisa": md5_hex("\tVISA"),
        "^^": md5_hex("^^"),
    } | dict.fromkeys(["", "  ", None])
    assert evaluate_expression(spark, "string", expected, hash_key("raw")) == expected


def test_composite_hash_key_preserves_order_and_uses_null_placeholder(spark):
    expected = [
        ("10", " visa", md5_hex("10||VISA")),
        ("10", None, md5_hex("10||^^")),
        ("10", " ", md5_hex("10||^^")),
        (None, "10", md5_hex("^^||10")),
        ("a||b", "c", md5_hex("A||B||C")),
        ("a", "b||c", md5_hex("A||B||C")),
        (None, "", None),
        ("^^", None, None),
    ]
    df = create_df(spark, "a string, b string", [row[:2] for row in expected])
    assert row_multiset(df.withColumn("key", hash_key("a", "b"))) == Counter(expected)


def test_hash_key_uses_string_representation_of_typed_values(spark):
    schema = "id bigint, amount decimal(18,2), at timestamp, vip boolean"
    timestamp = datetime(2020, 1, 2, 3, 4, 5, 250_000)
    df = create_df(spark, schema, [(2**40, Decimal("12.5"), timestamp, True)])
    hash_input = "1099511627776||12.50||2020-01-02 03:04:05.25||TRUE"
    for numeric_columns in [], ["id", "amount"]:
        assert row_multiset(
            df.select(hash_key(*df.columns, numbers=numeric_columns))
        ) == {md5_hex(hash_input): 1}


def test_business_key_preserves_case_and_spaces(spark):
    assert evaluate_expression(spark, "string", [" tv "], business_key("raw")) == {
        " tv ": " tv "
    }


def test_hash_key_requires_at_least_one_column():
    with pytest.raises(ValueError, match="at least one column"):
        hash_key()


def test_year_filters_use_half_open_intervals(spark):
    one_ms = timedelta(milliseconds=1)
    year_starts = [datetime(year, 1, 1) for year in range(2013, 2018)]
    target_years = [2013, 2015, 2016]
    expected = {
        ts: ts.year in target_years
        for start in year_starts
        for ts in (start - one_ms, start)
    }
    assert (
        evaluate_expression(
            spark, "timestamp", expected, years.time_in("raw", target_years)
        )
        == expected
    )
    expected_millis = {to_epoch_millis(ts): matches for ts, matches in expected.items()}
    assert (
        evaluate_expression(
            spark, "bigint", expected_millis, years.epoch_millis_in("raw", target_years)
        )
        == expected_millis
    )


def test_year_filter_matches_date_strings_with_leading_spaces(spark):
    cases = {
        "2012-12-31": False,
        "2013-01-01": True,
        "2013-12-31": True,
        "2014-01-01": False,
    }
    expected = {
        pad + day: matches for day, matches in cases.items() for pad in ("", "  ")
    }
    assert (
        evaluate_expression(spark, "string", expected, years.iso_text_in("raw", [2013]))
        == expected
    )


def test_timestamp_literal_preserves_instant_across_time_zones(spark):
    timestamp = datetime(2021, 1, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    assert row_multiset(spark.range(1).select(years.timestamp_literal(timestamp))) == {
        datetime(2021, 1, 1): 1
    }


@pytest.mark.parametrize("first, last", [(2020, 2019), (0, 5), (2020, 10_000)])
def test_rejects_invalid_year_ranges(first, last):
    with pytest.raises(ValueError, match="not a range of years"):
        years.year_range(first, last)
