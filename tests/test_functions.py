import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kpiwatch.clock import DAY, QUARTER_HOUR, TimeRange, as_utc, floor_time, yesterday
from kpiwatch.functions import numeric, text, timegrid
from tests.helpers import at, points, collect_sorted_rows


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_time_ranges_use_utc_date():
    as_of = datetime(2024, 1, 11, 1, 7, tzinfo=timezone(timedelta(hours=3)))
    assert yesterday(as_of) == date(2024, 1, 9)
    assert TimeRange.complete_days(as_of, 7) == TimeRange(
        at("2024-01-03"), at("2024-01-10")
    )
    assert TimeRange.complete_days(as_of, 7).last_day == date(2024, 1, 9)
    assert TimeRange.lookback(as_of, 2) == TimeRange(
        at("2024-01-08"), at("2024-01-10 22:00")
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=20,
        unique=True,
    )
)
def test_time_grid_matches_python_datetime(spark, timestamps):
    daylight_saving_change = at("2024-03-10 05:00")
    timestamps = sorted({*map(as_utc, timestamps), daylight_saving_change})
    grid = points(spark, [("m", ts) for ts in timestamps]).select(
        "ts",
        timegrid.bucket_start("ts"),
        timegrid.utc_date("ts"),
        timegrid.slot_label(timegrid.minute_of_day("ts")),
        timegrid.hour_of_day("ts"),
        timegrid.shifted("ts", DAY),
    )
    assert collect_sorted_rows(grid) == [
        (ts, floor_time(ts, QUARTER_HOUR), ts.date(), f"{ts:%H:%M}", ts.hour, ts + DAY)
        for ts in timestamps
    ]


def test_round_hundredths_rounds_scaled_double_half_to_even(spark):
    ratios = [1 / 8, 3 / 8, 23 / 40, 0.025]
    rounded = evaluate(
        spark, *[numeric.round_hundredths(lit(ratio)) for ratio in ratios]
    )
    assert rounded == [0.12, 0.38, 0.57, 0.02]


def test_non_finite_values_and_division_by_zero_return_null(spark):
    undefined_exprs = [
        numeric.finite_or_null(lit(value)) for value in (math.nan, math.inf, -math.inf)
    ]
    undefined_exprs += [
        ratio_fn(lit(1), lit(0)) for ratio_fn in (numeric.change_pct, numeric.deviation)
    ]
    assert evaluate(spark, *undefined_exprs) == [None] * 5


@pytest.mark.parametrize(
    ("value", "expected"),
    [(1.0, False), (1 + 1e-10, False), (1 + 1e-8, True), (-1e-8, True), (None, False)],
)
def test_band_check_is_strict_and_tolerates_rounding_error(spark, value, expected):
    is_outside = numeric.outside(lit(value).cast("double"), lit(0.0), lit(1.0))
    assert evaluate(spark, is_outside) == [expected]


def test_formats_decimals_and_signed_percentages(spark):
    null = lit(None).cast("double")
    tiny_decrease = numeric.change_pct(lit(999_999), lit(1_000_000))
    formatted = [text.two_decimals(value) for value in (lit(12345.5), lit(0.125), null)]
    formatted += [
        text.format_signed_percent(value)
        for value in (lit(12.5), lit(-3.0), tiny_decrease, null)
    ]
    expected = ["12345.50", "0.12", "n/a", "+12.50%", "-3.00%", "+0.00%", "n/a"]
    assert evaluate(spark, *formatted) == expected
