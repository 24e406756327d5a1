"""Test row-level expressions on boundary values."""

import math
import random
import statistics
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from airshed.functions import confidence, numbers, scoring, text, times
from airshed.plans.frames import project, aggregate_by
from airshed.settings import Settings
from tests.support import timestamp_at, collect_tuples


@pytest.fixture
def evaluate(frame):
    """Return a function that evaluates a SQL expression over column `v` for each input value."""

    def evaluate_expr(sql: str, dtype: str, values) -> list:
        df = frame({"position": "int", "v": dtype}, list(enumerate(values)))
        return [
            result for _, result in collect_tuples(project(df, "position", result=sql))
        ]

    return evaluate_expr


@pytest.mark.parametrize("digits", [1, 2])
def test_half_even_rounding_uses_exact_binary_value(evaluate, digits):
    rng = random.Random(1)
    values = [k / 1000 for k in range(-3000, 3000)] + [
        total / n for n in (4, 8, 20) for total in range(2000)
    ]
    values += [rng.uniform(-1e6, 1e6) for _ in range(500)] + [1e300, 1.7e308, 5e-324]
    assert evaluate(numbers.round_half_even("v", digits), "double", values) == [
        round(v, digits) for v in values
    ]


def test_format_decimal_has_no_grouping_or_exponent(evaluate):
    values = [0.0, 0.05, 0.15, 0.25, 1234567.85, 2.5e11]
    assert evaluate(numbers.format_decimal("v"), "double", values) == [
        f"{v:.1f}" for v in values
    ]


def test_half_up_rounds_ties_toward_positive_infinity(evaluate):
    assert evaluate(
        numbers.round_half_up("v"), "double", [0.25, -0.25, -0.26, 1e300, None]
    ) == [
        0.3,
        -0.2,
        -0.3,
        1e300,
        None,
    ]


def test_exact_mean_rounding_matches_decimal_arithmetic(frame):
    rng = random.Random(2)
    groups = {
        key: [rng.randint(-400, 400) / 10 for _ in range(rng.choice([1, 2, 4, 10]))]
        for key in range(300)
    }
    groups |= {
        300: [30.6, 30.7],
        301: [-30.6, -30.7],
        302: [30.649999999999995],
        303: [3e12, 1.0],
    }
    df = frame(
        {"key": "int", "v": "double"},
        [(key, v) for key, values in groups.items() for v in values],
    )
    means_df = aggregate_by(
        df.repartition(3),
        ["key"],
        mean=numbers.exact_mean_half_up(numbers.exact_sum("v")),
    )

    def reference_mean(values: list[float]) -> float:
        mean = Fraction(sum(Decimal(repr(v)) for v in values)) / len(values)
        return math.floor(mean * 10 + Fraction(1, 2)) / 10

    assert collect_tuples(means_df) == [
        (key, reference_mean(values)) for key, values in groups.items()
    ]


def test_population_stddev_is_accurate_near_int_max(frame):
    values = [2**31 - 1, 2**31 - 2, 2**31 - 6]
    stddev_expr = numbers.population_stddev(
        "count(*)", "sum(v)", f"sum({numbers.square('v')})"
    )
    actual = (
        frame({"v": "int"}, [(v,) for v in values]).selectExpr(stddev_expr).first()[0]
    )
    assert actual == pytest.approx(statistics.pstdev(values))


def test_city_keys(evaluate):
    names = [
        "\t New  Arden, Ostria \r\n",
        "\x0bÉCLAIR\x0c",
        "ЗАРЯ",
        " x\x01",
        " \t",
        "",
        None,
    ]
    keys_expr = f"array({text.live_key('v')}, {text.history_key('v')}, string({text.is_blank('v')}))"
    assert evaluate(keys_expr, "string", names) == [
        ["new  arden, ostria", "new arden", "false"],
        ["éclair", "éclair", "false"],
        ["заря", "заря", "false"],
        [" x\x01", " x\x01", "false"],
        ["", "", "true"],
        ["", "", "true"],
        [None, None, "true"],
    ]


def test_display_names(evaluate):
    keys = ["new arden-on-sea", "o'kell's ford", "ncr", "ncr east", "éclair"]
    expected = ["New Arden-on-sea", "O'kell's Ford", "NCR", "Ncr East", "Éclair"]
    assert evaluate(text.display_name("v"), "string", keys) == expected


def test_literal_escapes_special_characters(evaluate):
    special_text = 'it\'s \\ ${env:HOME} "quoted"\n'
    assert evaluate(f"v = {text.literal(special_text)}", "string", [special_text]) == [
        True
    ]


def test_days_and_hours_are_utc(evaluate):
    timestamps = [
        timestamp_at(-0.000001),
        timestamp_at(hours=23, minutes=59),
        times.EPOCH.replace(year=1969, month=12, day=31, hour=5),
    ]
    assert evaluate(times.utc_date("v"), "timestamp", timestamps) == [
        date(2025, 11, 22),
        date(2025, 11, 23),
        date(1969, 12, 31),
    ]
    hours = evaluate(times.period_start("v", times.HOUR), "timestamp", timestamps)
    assert hours == [timestamp_at(hours=-1), timestamp_at(hours=23), timestamps[2]]


def test_category_and_band_bounds_are_inclusive(evaluate):
    assert evaluate(
        scoring.aqi_category("v"), "int", [50, 51, 150, 200, 300, 301, None]
    ) == [
        "Good",
        "Moderate",
        "Unhealthy-S",
        "Unhealthy",
        "Very Unhealthy",
        "Hazardous",
        None,
    ]
    bands = evaluate(
        scoring.score_band("v"), "double", [75, 74.9, 25, 24.9, math.nan, None]
    )
    assert [band.split()[0] for band in bands] == [
        "Excellent",
        "Good",
        "Elevated",
        "Critical",
        "Critical",
        "Critical",
    ]


def test_reported_confidence_is_normalised(evaluate):
    values = [None, 0, -1, math.nan, math.inf, 87, 0.125, 0.615]
    assert evaluate(confidence.normalised_confidence("v"), "double", values) == [
        0.5
    ] * 5 + [1.0, 0.12, 0.61]


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="window_size"):
        Settings(window_size=0)
