"""Check range functions against hand-computed values and compare the dense and packed paths."""

import random

import pytest

from rampline.functions.labels import label
from rampline.functions.times import MINUTE, SECOND
from rampline.operators.chunks import Series
from rampline.operators.ranges import (
    align_to_grid,
    counter_rates,
    gauge_deltas,
    instant_rates,
)
from rampline.operators.samples import label_in, label_matches, select_series
from tests.support.sql import assert_same_rows
from tests.support.tables import HOUR, at, collect_dicts, frame, rows, run, sample

RESET_AT_35 = [(5, 10), (20, 20), (35, 5), (50, 15)]


def make_series(spark, points, **options) -> Series:
    return Series.of(
        frame(spark, "metric_samples", [sample(*point) for point in points]), **options
    )


def get_row_at_tick(df, second: int) -> dict:
    (row,) = [row for row in collect_dicts(df) if row["tick_ts"] == at(second)]
    return row


def test_range_functions_with_one_counter_reset(spark):
    series = make_series(spark, RESET_AT_35)
    rates = get_row_at_tick(counter_rates(series), 60)
    assert (rates["n"], rates["increase"], rates["rate"]) == pytest.approx(
        (4, 100 / 3, 5 / 9)
    )
    assert get_row_at_tick(instant_rates(series), 60)["rate"] == pytest.approx(2 / 3)
    assert get_row_at_tick(instant_rates(series), 45)["rate"] == pytest.approx(1 / 3)
    assert get_row_at_tick(gauge_deltas(series), 60)["delta"] == pytest.approx(20 / 3)


def test_counter_is_not_extrapolated_below_zero(spark):
    rates = counter_rates(make_series(spark, [(30, 1), (45, 16), (60, 31)]))
    assert get_row_at_tick(rates, 60)["increase"] == pytest.approx(31)


@pytest.mark.parametrize(("first", "head"), [(10.999, 10.999), (11, 5)])
def test_extrapolation_is_limited_when_gap_reaches_110_percent_of_interval(
    spark, first, head
):
    points = [(first + 10 * n, 100 + n) for n in range(5)]
    expected = 4 * (40 + head + (20 - first)) / 40
    assert get_row_at_tick(gauge_deltas(make_series(spark, points)), 60)[
        "delta"
    ] == pytest.approx(expected)


def test_single_sample_has_no_rate_and_is_forward_filled_for_under_five_minutes(spark):
    series = make_series(spark, [(HOUR - 15, 7), (HOUR - 15, 3), (HOUR, float("nan"))])
    assert counter_rates(series).isEmpty()
    expected = [(at(HOUR - 15 + second), 7) for second in range(0, 300, 15)]
    assert rows(align_to_grid(series), "tick_ts", "value") == expected


def test_steps_and_windows_that_do_not_divide_an_hour(spark):
    rng = random.Random(1)
    times = sorted(rng.sample(range(-HOUR, HOUR), 400))
    origin, expected = int(at(0).timestamp()), []
    for tick in range(-HOUR - (origin - HOUR) % 7, HOUR + 50, 7):
        window_times = [time for time in times if tick - 45 < time <= tick]
        expected += [(at(tick), window_times[-1])] if window_times else []
    series = make_series(spark, [(time, time) for time in times])
    assert (
        rows(align_to_grid(series, 7 * SECOND, 45 * SECOND), "tick_ts", "value")
        == expected
    )


def test_rejects_fractional_second_step(spark):
    with pytest.raises(ValueError, match="whole numbers of seconds"):
        counter_rates(make_series(spark, RESET_AT_35), MINUTE, SECOND / 2)


@pytest.mark.parametrize(
    "evaluate",
    [Series.samples, align_to_grid, instant_rates, counter_rates, gauge_deltas],
)
def test_dense_path_matches_packed_path(spark, evaluate):
    rng = random.Random(2)
    dense = [(HOUR - rng.randrange(400) / 2, rng.randrange(50)) for _ in range(600)]
    dense += [(time, float(text)) for time, _ in dense[::9] for text in ("nan", "inf")]
    sparse = [(HOUR + 10 * n, 60 + n) for n in range(12)]
    split = make_series(spark, dense + sparse, max_packed=100)
    assert split.dense is not None and not split.pieces.isEmpty()
    assert_same_rows(
        evaluate(split).toArrow(),
        evaluate(make_series(spark, dense + sparse)).toArrow(),
    )


def test_many_small_series_of_one_metric_are_not_classified_as_dense(spark):
    samples = frame(
        spark, "metric_samples", [sample(0, 1, pod=str(n)) for n in range(20)]
    )
    assert Series.of(samples, max_packed=5).dense is None


@pytest.mark.parametrize(
    ("matcher", "expected"),
    [
        (lambda: label_matches("pod", "web|db"), ["db", "web"]),
        (lambda: label_matches("pod", ".*"), ["", "db", "web", "web\n", "web-1"]),
        (lambda: label("pod") != "web", ["", "db", "web\n", "web-1"]),
        (lambda: label_in("pod", ["we"], by_prefix=True), ["web", "web\n", "web-1"]),
        (lambda: label_in("pod", None), ["", "db", "web", "web\n", "web-1"]),
        (lambda: label_in("pod", []), []),
    ],
)
def test_label_matchers(spark, matcher, expected):
    records = [
        sample(0, 1),
        *[sample(0, 1, pod=pod) for pod in ("web", "web\n", "web-1", "db")],
    ]
    samples = frame(spark, "metric_samples", records)
    matched = select_series(samples, "hits_total", matcher(), labels=["pod"]).samples()
    assert [pod for (pod,) in rows(matched, "pod")] == expected
