"""Test column expressions against hand-computed values. Malformed inputs are synthetic."""

from __future__ import annotations

import hashlib
import hmac
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from swipelake.functions import clock, csv_text, parsing
from swipelake.functions.bands import AGE_GROUPS, DISTANCE_BUCKETS, Bands
from swipelake.functions.hashing import hmac_sha256
from swipelake.functions.measures import exact_product, wilson_lower_bound
from tests.builders import session_options, make_df


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, enumerate(inputs), position="int", value=data_type)
    results = sorted(df.select("position", column_fn(col("value"))).collect())
    return [result for _, result in results]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


@pytest.fixture(
    params=[("true", "America/New_York"), ("false", "Asia/Kathmandu")], ids=str
)
def any_session(request, spark):
    ansi_enabled, time_zone = request.param
    options = {
        "spark.sql.ansi.enabled": ansi_enabled,
        "spark.sql.session.timeZone": time_zone,
    }
    with session_options(spark, options):
        yield spark


def test_parse_timestamp_preserves_wall_clock_time(any_session):
    valid_cases = {
        "2024-01-01 22:00:00": datetime(2024, 1, 1, 22),
        "2024-01-01T22:00:00-05:00": datetime(2024, 1, 1, 22),
        "2024-01-01T22:00Z": datetime(2024, 1, 1, 22),
        "2024-01-01 22:00+02": datetime(2024, 1, 1, 22),
        "   2024-01-01 22:00": datetime(2024, 1, 1, 22),
        "2024-03-10 02:30:00.25 ": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "n/a",
            "2024",
            "03/14/2024 10:22",
            "2023-02-29",
            "2024-01-01Z",
            "22:00:00",
        ),
        *(
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "0000-01-01 00:00:00",
            "2024-01-01 10",
        ),
        *(
            "2024-01-01 10:00:00.1234567",
            "2024-01-01 10:00:00 UTC",
            "\t\t\t2024-01-01 10:00",
        ),
        *("2024-01-01x10:00:00", "2024/01/01 10:00:00", "2024-01-01 10:00:00\n"),
    ]
    assert_cases(
        any_session,
        parsing.parse_timestamp,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_date_drops_time_and_offset(any_session):
    cases = {
        "1990-06-15": date(1990, 6, 15),
        "1990-12-31T23:30:00-05:00": date(1990, 12, 31),
        **dict.fromkeys(
            ["15.06.1990", "1990-13-01", "1990-06-15 25:00", "1990-06-15 junk"]
        ),
    }
    assert_cases(any_session, parsing.parse_date, cases)


def test_five_digit_year_parses_to_null_even_with_valid_string_length(spark):
    assert_cases(
        spark, parsing.parse_date, dict.fromkeys(["19900-6-15", "19900-06-15"])
    )
    assert_cases(spark, parsing.parse_timestamp, {"12024-01-1 22:00:00": None})


def test_parse_integer_accepts_only_signed_digits_in_range(any_session):
    cases = {
        **{" +7 ": 7, "-2147483648": -(2**31), "007": 7},
        **dict.fromkeys(
            ["2147483648", "1.0", "1e3", "yes", "", "−4", "١٢", "1 2", "7\t"]
        ),
    }
    assert_cases(any_session, lambda text: parsing.parse_integer(text, "int"), cases)
    assert_cases(
        any_session, parsing.parse_integer, {"9007199254740993": 9007199254740993}
    )


def test_parse_double_accepts_decimal_and_scientific_notation(any_session):
    cases = {
        **{
            " 12.31 ": 12.31,
            "12.31e0": 12.31,
            ".5": 0.5,
            "5.": 5.0,
            "-Infinity": -math.inf,
        },
        **dict.fromkeys(
            ["$5", "12,31", "1f", "1d", "0x1p3", "inf", "nan", ".", "1e", "42.1N"]
        ),
    }
    assert_cases(any_session, parsing.parse_double, cases)
    assert math.isnan(*evaluate(any_session, parsing.parse_double, ["NaN"]))


def test_epoch_micros_ignores_daylight_saving(any_session):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30, 0, 1),
        datetime(1969, 1, 1),
    ]
    micros = [clock.to_micros(ts - datetime(1970, 1, 1)) for ts in timestamps]
    assert (
        evaluate(any_session, clock.epoch_micros, timestamps, "timestamp_ntz") == micros
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    def age_on(as_of):
        return clock.age_in_years(lit(date(2000, 2, 29)), as_of.cast("date"))

    assert_cases(
        spark,
        age_on,
        {"2023-02-28": 22, "2023-03-01": 23, "2024-02-29": 24, "2000-02-28": -1},
    )


def test_band_lower_bounds_are_inclusive(spark):
    distance_cases = {
        9.999: "<10km",
        10.0: "10-50km",
        50.0: "50-200km",
        200.0: ">200km",
    }
    missing_cases = {None: ">200km", math.nan: ">200km"}
    assert_cases(
        spark, DISTANCE_BUCKETS.label, distance_cases | missing_cases, "double"
    )
    age_cases = {
        -6: "18-24",
        24: "18-24",
        25: "25-34",
        35: "35-49",
        49: "35-49",
        50: "50+",
        None: "50+",
    }
    assert_cases(spark, AGE_GROUPS.label, age_cases, "int")


def test_bands_support_separate_null_label(spark):
    bands = Bands((1,), ("low", "high"), "none")
    assert_cases(spark, bands.label, {0: "low", 1: "high", None: "none"}, "int")


@pytest.mark.parametrize(
    ("edges", "labels"), [((), "a"), ((2, 1), "abc"), ((1, 2), "ab")]
)
def test_bands_reject_invalid_edges_or_labels(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, tuple(labels))


def test_csv_field_splitting_and_quote_validation(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        ',"x,y","say ""hi""",""': ["", "x,y", 'say "hi"', ""],
        'a\\,5" nail': ["a\\", '5" nail'],
        '"' + '""' * 20_000 + '"': ['"' * 20_000],
    }
    assert_cases(spark, csv_text.split_fields, cases)
    quoting_cases = {
        **dict.fromkeys(cases, True),
        '"open': False,
        '"a"b,c': False,
        'a,"b""': False,
    }
    assert_cases(spark, csv_text.is_well_quoted, quoting_cases)


@pytest.mark.parametrize("secret", ["k", "ü" * 100])
def test_hmac_sha256_matches_standard_library(spark, secret):
    # The secrets are dummy test values.
    expected = hmac.new(secret.encode(), b"42", hashlib.sha256).hexdigest()
    assert_cases(
        spark, lambda text: hmac_sha256(text, secret), {"42": expected, None: None}
    )


def test_exact_product_preserves_precision_for_large_counts(spark):
    def square_exceeds_neighbour_product(count):
        return exact_product(count, count) > exact_product(count - 1, count + 1)

    assert_cases(spark, square_exceeds_neighbour_product, {10**15: True}, "bigint")


def test_wilson_lower_bound(spark):
    bounds = evaluate(
        spark,
        lambda successes: wilson_lower_bound(successes, lit(10), 1.96),
        [1, 10],
        "int",
    )
    assert bounds == pytest.approx([0.017876, 0.722460], abs=1e-6)
