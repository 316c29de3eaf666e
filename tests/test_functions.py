"""Tests for row-level functions, using Python's arbitrary-precision integers as the reference."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from tallyhouse.functions import amounts, times, wide, words
from tallyhouse.functions.sql import double, is_in, quote, case_when
from tallyhouse.operators.payouts import with_hex_units
from tests.chain import encode_word
from tests.frames import create_df, collect_tuples


def evaluate_expressions(spark, schema, rows, *expressions):
    return collect_tuples(create_df(spark, schema, rows).selectExpr(*expressions))


def generate_numbers_below(limit):
    rng = Random(0)
    boundaries = [
        base**power + offset
        for base in (2, 10)
        for power in range(257)
        for offset in (-1, 0)
    ]
    return [
        number
        for number in boundaries + [rng.getrandbits(bits) for bits in range(1, 257)]
        if number < limit
    ]


def test_words_decode_exactly_at_every_bit_width(spark):
    numbers = generate_numbers_below(2**256)
    decoded = evaluate_expressions(
        spark,
        "w STRING",
        [(encode_word(number),) for number in numbers],
        words.word_to_text("w"),
        words.word_to_amount("w"),
    )
    assert decoded == [
        (str(number), number if number < 10**29 else None) for number in numbers
    ]


def test_is_amount_accepts_only_ascii_digits(spark):
    valid = ["0", "007", "9" * 78]
    invalid = ["", " 1", "1\n", "-1", "+1", "1.0", "1e3", "١", "9" * 79]
    results = evaluate_expressions(
        spark, "v STRING", [(text,) for text in valid + invalid], amounts.is_amount("v")
    )
    assert results == [(True,)] * len(valid) + [(False,)] * len(invalid)


def test_amount_precision_limit_ignores_leading_zeros(spark):
    texts = ["0" * 78, "0" * 49 + "9" * 29, "1" + "0" * 29]
    results = evaluate_expressions(
        spark,
        "v STRING",
        [(text,) for text in texts],
        amounts.fits_amount("v"),
        amounts.to_amount("v"),
    )
    assert results == [(True, 0), (True, 10**29 - 1), (False, None)]


def test_dropping_digits_rounds_down(spark):
    truncated_expr = amounts.to_amount(amounts.drop_last_digits("v", 3))
    assert evaluate_expressions(
        spark, "v STRING", [("7",), ("999",), ("1999",)], truncated_expr
    ) == [(0,), (0,), (1,)]


def test_ratios_round_half_up_to_nine_decimals(spark):
    rng = Random(0)
    pairs = [
        (1, 2 * 10**9),
        (10**19 - 1, 2 * 10**28),
        (10**29 - 1, 1),
        (3 * 10**29 + 5, 10**10),
        (10**33, 3 * 10**33),
    ]
    pairs += [
        (rng.randrange(10**digits), rng.randrange(10**6, 10**24))
        for digits in range(1, 34)
    ]
    quotients = evaluate_expressions(
        spark, "a DECIMAL(38,0), b DECIMAL(38,0)", pairs, amounts.ratio("a", "b")
    )
    assert quotients == [
        (Decimal(f"{math.floor(Fraction(a * 10**9, b) + Fraction(1, 2))}E-9"),)
        for a, b in pairs
    ]


def test_wide_sums_avoid_catastrophic_cancellation(spark):
    terms = [1e50, 0.125, 3e-9, -1e50, 7e30, -7e30]
    limbs_df = create_df(spark, "x DOUBLE", [(term,) for term in terms]).selectExpr(
        f"{wide.split('x', -52)} AS x"
    )
    total = (
        limbs_df.selectExpr(f"{wide.total('x')} AS x")
        .selectExpr(wide.to_double("x"))
        .first()[0]
    )
    assert total == pytest.approx(0.125000003, rel=1e-14)


def test_hex_units_are_exact_at_every_magnitude(spark):
    def to_hex_units(tokens):
        units = math.floor(tokens) * 10**18 + math.floor(
            (tokens - math.floor(tokens)) * 1e18
        )
        return hex(units - units % 10**12)

    rng = Random(0)
    valid = [
        0.0,
        4e-7,
        0.5,
        400.0,
        1400.000001,
        1 - 2**-53,
        1.7e308,
        *map(float, generate_numbers_below(2**90)),
    ]
    valid += [rng.random() * 10**exponent for exponent in range(-8, 60)]
    invalid = [-1e-9, -400.0, math.inf, math.nan, None]
    result_df = with_hex_units(
        create_df(spark, "tokens DOUBLE", [(tokens,) for tokens in valid + invalid]),
        "tokens",
        "hex",
    )
    assert [row.hex for row in result_df.collect()] == [
        *map(to_hex_units, valid),
        *[None] * len(invalid),
    ]
    assert to_hex_units(400.0) == "0x15af1d78b58c400000"


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    end_of_day = times.timestamp_literal(datetime(2020, 6, 30, 23, 59, 59, tzinfo=UTC))
    seconds_since_midnight = times.seconds_between(
        times.start_of_day(times.utc_day(end_of_day)), times.utc_hour(end_of_day)
    )
    date_exprs = (
        times.utc_day(end_of_day),
        times.utc_month(end_of_day),
        times.utc_quarter(end_of_day),
    )
    result_df = session.range(1).selectExpr(*date_exprs, seconds_since_midnight)
    assert collect_tuples(result_df) == [
        (date(2020, 6, 30), date(2020, 6, 1), date(2020, 4, 1), 23 * 3600)
    ]


def test_sql_literals_round_trip(spark):
    unsafe_text = "it's a \\ and a '); -- ${system:user.dir}"
    literals = (
        quote(unsafe_text),
        double(1e-300),
        is_in("'a'", []),
        case_when("'b'", {"a": 1, "b": 2}),
    )
    assert collect_tuples(spark.range(1).selectExpr(*literals)) == [
        (unsafe_text, 1e-300, False, 2)
    ]
