"""Tests for column expressions, using Python's exact arithmetic and date handling as the reference."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.clock import month_starts_before
from shopfloor.functions import arithmetic, business, dates
from tests.rows import parse_utc, listed


def test_percent_rounds_half_away_from_zero(frame):
    pairs = [
        (numerator, denominator)
        for numerator in range(-210, 211)
        for denominator in (-800, -3, 7, 160, 800, 20000)
    ]
    expected = [
        float((Decimal(100 * a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    assert (
        listed(frame(pairs, "a int, b int").select(arithmetic.percent("a", "b")))
        == expected
    )


def test_division_returns_null_for_zero_divisor_or_null_operand(frame):
    df = frame([(1, 0), (0, 0), (1, None), (None, 1)], "a int, b int")
    assert (
        listed(
            df.select(arithmetic.safe_divide("a", "b"), arithmetic.percent("a", "b"))
        )
        == [(None, None)] * 4
    )


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.lit(0.1))
    summary = df.agg(
        arithmetic.sample_stddev("x"),
        arithmetic.correlation("x", "id"),
        arithmetic.exact_mean("x"),
    )
    assert listed(summary) == [(0.0, None, 0.1)]


def test_weighted_mean_includes_weights_of_null_values(frame):
    df = frame([(1.0, 1), (None, 3)], "value double, weight int")
    assert listed(df.agg(arithmetic.weighted_mean("value", "weight"))) == [0.25]


def test_dates_and_keys_are_in_utc(frame):
    timestamps = [
        parse_utc(text)
        for text in (
            "1969-12-31 23:59:59.999999",
            "2026-01-01 00:00",
            "2026-03-08 10:30",
        )
    ]
    date_col = dates.utc_date("t")
    result = frame(zip(timestamps), "t timestamp").select(
        dates.date_from_key(dates.date_key(date_col)),
        dates.time_key("t"),
        dates.floor_time("t", dates.HOUR),
    )
    assert listed(result) == [
        (
            t.date(),
            t.hour * 100 + t.minute,
            t.replace(minute=0, second=0, microsecond=0),
        )
        for t in timestamps
    ]


def test_parse_timestamp_defaults_to_utc(frame):
    inputs = [
        "2026-03-08 02:30:00",
        "2026-03-08T03:30:00.000+01:00",
        "2026-03-08T02:30:00Z",
        "2026-03-08",
        "open",
        None,
    ]
    parsed = frame(zip(inputs), "text string").select(
        dates.parse_timestamp(F.col("text"))
    )
    assert listed(parsed) == [
        *[parse_utc("2026-03-08 02:30")] * 3,
        parse_utc("2026-03-08"),
        None,
        None,
    ]


def test_unknown_grain_raises(spark):
    with pytest.raises(ValueError, match="grain"):
        dates.period_start("day", "fortnight")


def test_month_starts_before_excludes_upper_bound():
    assert month_starts_before(parse_utc("2026-02-01"), 2) == [
        parse_utc("2025-12-01"),
        parse_utc("2026-01-01"),
    ]
    assert month_starts_before(parse_utc("2026-02-01 00:01"), 1) == [
        parse_utc("2026-02-01")
    ]


def test_scheduled_hours_exclude_sundays(frame):
    days = [date(2026, 3, 1) + timedelta(n) for n in range(16)]
    date_ranges = [(start, end) for start in days for end in days if start <= end]
    expected = [
        22.5 * sum(start <= day <= end and day.isoweekday() != 7 for day in days)
        for start, end in date_ranges
    ]
    assert (
        listed(
            frame(date_ranges, "a date, b date").select(
                business.scheduled_hours("a", "b")
            )
        )
        == expected
    )


def test_stop_category_uses_first_matching_substring(frame):
    expected = {
        "pm-tool": "Equipment Failure",
        " SETUP": "Planned Stop",
        "NO-MAT": "Material Shortage",
        "UNKNOWN": "Other",
        "": "Unknown",
        None: "Unknown",
    }
    assert listed(
        frame(zip(expected), "code string").select(business.stop_category("code"))
    ) == [*expected.values()]


def test_yield_is_zero_without_production_and_rounds_half_to_even(frame):
    orders = frame(
        [(5, None), (5, 0), (None, 5), (1, 800), (3, 800), (6, 5)],
        "good_units int, actual_units int",
    )
    assert listed(orders.select(business.yield_pct())) == [
        0.0,
        0.0,
        None,
        0.12,
        0.38,
        120.0,
    ]
