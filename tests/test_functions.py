"""Test data quality rules, rounding and calendar arithmetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import copysign

import pytest
from pyspark.sql.functions import col

from barlake.functions import dates, numeric, quality
from barlake.schemas import DOUBLE, LONG, TICK_SCHEMA, struct_of
from barlake.sources.frames import create_dataframe
from tests.builders import NAN, make_bar, day, frame, make_tick, values

VALID_BAR = make_bar("ACME", 1, 40.0, open=39.5, high=41.0, low=39.0, volume=2500)


@pytest.mark.parametrize(
    ("change", "status"),
    [
        ({}, "valid"),
        ({"close": 41.0}, "valid"),
        ({"close": 39.0}, "valid"),
        ({"open": 55.0}, "valid"),
        ({"high": None, "low": None, "volume": None}, "valid"),
        ({"high": NAN, "low": NAN}, "valid"),
        ({"close": None}, "invalid_null"),
        ({"close": NAN}, "invalid_null"),
        ({"open": NAN}, "invalid_null"),
        ({"close": 0.0}, "invalid_price"),
        ({"open": -2.0}, "invalid_price"),
        ({"high": 38.0}, "invalid_high_low"),
        ({"close": 41.01}, "invalid_close_range"),
        ({"close": 38.99}, "invalid_close_range"),
        ({"close": 38.99, "high": None}, "invalid_close_range"),
        ({"volume": 0}, "invalid_volume"),
        ({"volume": -7}, "invalid_volume"),
        ({"open": None, "close": -1.0, "volume": 0}, "invalid_null"),
        ({"open": 0.0, "high": 1.0}, "invalid_price"),
        ({"close": 50.0, "volume": 0}, "invalid_close_range"),
    ],
    ids=str,
)
def test_bar_status_reports_first_failed_rule(spark, change, status):
    assert values(
        quality.with_status(frame(spark, [VALID_BAR | change])), "status"
    ) == [status]


def test_valid_ticks_require_positive_price_and_size(spark):
    cases = [(5.0, 1), (NAN, 1), (None, 1), (0.0, 1), (5.0, None), (5.0, 0), (5.0, -1)]
    ticks = frame(
        spark,
        [
            make_tick(tick_id, "ACME", day(1), *case)
            for tick_id, case in enumerate(cases)
        ],
        TICK_SCHEMA,
    )
    assert values(quality.filter_valid_ticks(ticks), "tick_id") == [0]


@pytest.mark.parametrize("decimals", [2, 4])
def test_rounding_matches_decimal_arithmetic(spark, decimals):
    rng = random.Random(decimals)
    midpoints = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 10**decimals
        for digits in list(range(1, 15)) * 100
    ]
    numbers = [
        midpoint + offset
        for midpoint in midpoints
        for offset in (0, 1e-12, -4e-9, -6e-9, 1e-5, rng.random())
    ]

    def round_with_decimal(number):
        denoised = Decimal(repr(number)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        return float(denoised.quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))

    df = create_dataframe(spark, zip(numbers), struct_of(x=DOUBLE)).select(
        "x", numeric.round_half_up("x", decimals)
    )
    assert values(df) == sorted(
        (number, round_with_decimal(number)) for number in numbers
    )


def test_rounding_preserves_null_and_avoids_negative_zero(spark):
    df = create_dataframe(
        spark, zip([None, -0.001, (10.01 + 10.02) / 2, 1e300]), struct_of(x=DOUBLE)
    )
    result = values(df.select(numeric.round_half_up("x")))
    assert result == [None, 0.0, 10.02, 1e300]
    assert copysign(1, result[1]) == 1


def test_integer_mean_is_exact_beyond_double_precision(spark):
    df = create_dataframe(
        spark,
        [(0, 0), (4, 3), (5, 2), (2**62 + 1, 2)],
        struct_of(total=LONG, count=LONG),
    )
    assert values(df.select(numeric.integer_mean("total", "count"))) == [
        None,
        1,
        3,
        2**61 + 1,
    ]


def test_pearson_is_null_for_constant_column(spark):
    df = create_dataframe(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], struct_of(x=DOUBLE, y=DOUBLE)
    )
    result = df.agg(numeric.pearson("x", "y"), numeric.pearson("y", -col("y"))).first()
    assert tuple(result) == (None, pytest.approx(-1))


def test_period_starts_clamp_to_end_of_shorter_months(spark):
    starts = (
        spark.range(1).select(*dates.period_starts(date(2024, 5, 31)).values()).first()
    )
    assert tuple(starts) == (
        datetime(2024, 1, 1),
        datetime(2024, 4, 30),
        datetime(2024, 2, 29),
    )


def test_calendar_arithmetic_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    # This local time does not exist in New York because it falls in the DST gap.
    ts = dates.timestamp(datetime(2025, 3, 9, 2, 34, 59, 999999))
    df = session.range(1).select(
        dates.truncate_to_day(ts), dates.truncate_to_month(ts), dates.time_bucket(ts, 5)
    )
    assert values(df) == [
        (datetime(2025, 3, 9), datetime(2025, 3, 1), datetime(2025, 3, 9, 2, 30))
    ]
    assert values(session.range(1).select(dates.epoch_seconds(ts) % 86_400)) == [9299]
