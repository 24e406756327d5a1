"""Test catalog queries on ties and boundary values against hand-computed results."""

import math
from datetime import date

import pytest
from pytest import approx

from airshed.queries.catalog import QUERIES
from tests.support import timestamp_at, make_reading, collect_tuples, write_archive

DAY = timestamp_at().date()
NEXT_DAY = timestamp_at(days=1).date()
ONE_MICROSECOND = 0.000001


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the selected columns (all by default)."""
    return lambda name, *columns, **tables: collect_tuples(
        QUERIES[name](spark, write_archive(tmp_path, **tables)), *columns
    )


def series(*aqis: int | None, city: str = "Arden", first: int = 1) -> list[dict]:
    return [make_reading(n, city, aqi) for n, aqi in enumerate(aqis, first)]


def make_timed_readings(*points: tuple) -> list[dict]:
    """Build readings from (observation time, AQI) pairs."""
    return [
        make_reading(n, aqi=aqi, observed_at=time)
        for n, (time, aqi) in enumerate(points, 1)
    ]


def history(city: str, day: date, aqi: float) -> tuple:
    return city, day, aqi, 1.0, 2.0, None, None


def test_incident_ends_on_recovery_and_unmatched_recovery_is_ignored(ask):
    assert ask("alert_incidents", readings=series(160, 119, 201, 119, 300)) == [
        (3, "arden", timestamp_at(minutes=3), timestamp_at(minutes=4), 60, 1, 1, 201),
        (5, "arden", timestamp_at(minutes=5), None, None, 1, 0, 300),
    ]


def test_reading_exactly_at_multiplier_threshold_is_not_an_anomaly(ask):
    readings = series(None, 150, 150)
    actual = ask(
        "anomaly_settings_sweep",
        "multiplier_pct",
        "tested_count",
        "anomaly_count",
        readings=readings,
    )
    assert actual == [(120, 1, 1)] * 3 + [(130, 1, 1)] * 3 + [(150, 1, 0)] * 3


def test_coverage_merges_only_equal_keys(ask):
    tables = {
        "cities": [(1, " ARDEN", 90, 180)],
        "city_days": [history("Arden, Ostria", DAY, 5)] * 2,
    }
    assert ask(
        "city_coverage", readings=series(1, 1, city="Arden, Ostria"), **tables
    ) == [
        ("arden", 1, True, 2, 0, None),
        ("arden, ostria", 2, False, 0, 2, timestamp_at(minutes=2)),
    ]


def test_city_coordinates_come_from_first_valid_registry_entry(ask):
    cities = [
        (1, "Arden", 90.1, 0),
        (2, "arden\t", -90, 180),
        (3, "ARDEN", 0, 0),
        (4, "Brill", 0, math.nan),
    ]
    tables = {
        "cities": cities,
        "readings": [make_reading(1, aqi=100, latitude=5.0), make_reading(2, "brill")],
    }
    assert ask("city_registry", **tables) == [("arden", 2, "arden", -90, 180, 2)]
    assert ask("city_map_snapshot", "latitude", "aqi_category", **tables) == [
        (-90, "Moderate")
    ]
    assert ask("list_cities", "list_position", "city", **tables) == [
        (1, "Arden"),
        (2, "brill"),
    ]


def test_rollups_split_on_hour_boundary_and_treat_null_aqi_as_zero(ask):
    readings = make_timed_readings(
        (timestamp_at(), None),
        (timestamp_at(-ONE_MICROSECOND, hours=1), 60),
        (timestamp_at(hours=1), 30),
    )
    rollups = [
        ("DAY", timestamp_at(), 3, 30),
        ("HOUR", timestamp_at(), 2, 30),
        ("HOUR", timestamp_at(hours=1), 1, 30),
    ]
    actual = ask(
        "city_time_rollups",
        "city_key",
        "grain",
        "period_start",
        "reading_count",
        "avg_aqi",
        readings=readings,
    )
    assert actual == [(key, *row) for key in ("", "arden") for row in rollups]


def test_ranks_break_ties_by_key_and_compare_only_with_previous_day(ask):
    days = [(0, "a", 10), (0, "b", 10), (1, "a", 10), (1, "b", 99), (3, "a", 10)]
    readings = [
        make_reading(n, city, aqi, observed_at=timestamp_at(days=day))
        for n, (day, city, aqi) in enumerate(days)
    ]
    actual = ask(
        "daily_rank_movement",
        "record_date",
        "city_key",
        "city_rank",
        "rank_change",
        readings=readings,
    )
    assert [row[2:] for row in actual] == [
        (1, None),
        (2, None),
        (2, 1),
        (1, -1),
        (1, None),
    ]


def test_feed_quality_accepts_values_exactly_at_limits(ask):
    valid_values = {
        "pm25": 11.0,
        "pm10": 10.0,
        "temperature": 55.0,
        "humidity": 100,
        "pressure": 1,
        "wind_speed": 0.0,
    }
    readings = [
        make_reading(5, aqi=500, observed_at=timestamp_at(), **valid_values),
        make_reading(6, "arden ", 501, observed_at=timestamp_at(), **valid_values),
        make_reading(7, None, **valid_values | {"wind_speed": math.nan}),
    ]
    actual = ask("feed_quality_daily", readings=readings)
    assert actual == [(DAY, "", 1, 1, 0, 0, 1, 0), (DAY, "arden", 2, 0, 1, 1, 0, 1)]


def test_neighbour_correlation_crosses_antimeridian_and_requires_twelve_common_hours(
    ask,
):
    cities = [
        (1, "a", 0, 179.9),
        (2, "b", 0, -179.9),
        (3, "flat", 0, -179.5),
        (4, "short", 0, 180),
    ]
    hours = range(0, 12 * 30, 30)
    aqis_by_city = {
        "a": hours,
        "b": [999 - 2 * hour for hour in hours],
        "flat": [7] * 12,
        "short": hours[:11],
    }
    points = [
        (city, hour, aqi)
        for city, aqis in aqis_by_city.items()
        for hour, aqi in zip(hours, aqis)
    ]
    readings = [
        make_reading(n, city, aqi, observed_at=timestamp_at(hours=hour))
        for n, (city, hour, aqi) in enumerate(points)
    ]
    actual = ask("neighbour_correlation", cities=cities, readings=readings)
    assert actual == [("a", "b", 12, approx(-1)), ("b", "flat", 12, None)]


def test_timeline_starts_at_third_city_and_forward_fills_inactive_cities(ask):
    readings = [
        make_reading(0, "a", 151),
        make_reading(59, "b", 151),
        make_reading(60, "c", 151),
        make_reading(180, "c", 148),
    ]
    actual = ask(
        "network_report_timeline",
        "hour_start",
        "city_count",
        "avg_aqi",
        "regional_event",
        readings=readings,
    )
    assert actual == [
        (timestamp_at(hours=1), 3, 151, True),
        (timestamp_at(hours=3), 3, 150, False),
    ]


def test_poll_is_counted_once_using_city_and_date_of_pollution_row(ask):
    # The malformed response body is synthetic.
    weather = [(1, "Other", 0, 0, timestamp_at(-ONE_MICROSECOND), "{}")] * 2 + [
        (2, None, 0, 0, timestamp_at(), "<html>")
    ]
    assert ask(
        "poll_outcomes",
        weather_polls=weather,
        pollution_polls=[(1, " Arden", 0, 0, timestamp_at(), '{"list":[]}')],
    ) == [
        (DAY, "", "UNUSABLE", "MISSING", 1),
        (DAY, "arden", "OK", "UNUSABLE", 1),
    ]


def test_episode_spans_nulls_and_gaps_up_to_three_hours(ask):
    readings = make_timed_readings(
        (timestamp_at(), 151),
        (timestamp_at(hours=1), None),
        (timestamp_at(hours=3), 200),
        (timestamp_at(ONE_MICROSECOND, hours=6), 151),
        (timestamp_at(hours=7), 150),
        (timestamp_at(hours=7), 160),
    )
    actual = ask(
        "pollution_episodes",
        "first_reading_id",
        "reading_count",
        "peak_aqi",
        readings=readings,
    )
    assert actual == [(1, 2, 200), (4, 1, 151), (6, 1, 160)]


def test_range_request_includes_both_bounds_and_does_not_trim_parameters(ask):
    readings = make_timed_readings(
        (timestamp_at(-ONE_MICROSECOND), 9),
        (timestamp_at(), None),
        (timestamp_at(hours=1), 30),
        (timestamp_at(hours=1), 60),
        (timestamp_at(ONE_MICROSECOND, hours=1), 9),
    )
    request_params = [("ARDEN", "1H"), ("arden", " 1h"), (" arden", "1h")]
    requests = [
        (n, timestamp_at(hours=1), "range", *params)
        for n, params in enumerate(request_params)
    ]
    actual = ask("range_request_summaries", readings=readings, api_requests=requests)
    assert actual == [(0, 1, 3, 30, 4), (1, 6, 4, 24.75, 4), (2, 1, 0, None, None)]


def test_only_baseline_lookups_are_trimmed(ask):
    request_params = [
        ("latest", "ARDEN"),
        ("latest", " arden"),
        ("baseline", " arden"),
        ("baseline", None),
    ]
    tables = {"readings": series(70, None), "city_days": [history("arden", DAY, 5)]}
    requests = [
        (n, timestamp_at(), *params, None) for n, params in enumerate(request_params)
    ]
    actual = ask(
        "lookup_cities", "request_id", "found", "aqi", api_requests=requests, **tables
    )
    assert actual == [(0, True, 0), (1, False, None), (2, True, 5), (3, False, None)]


def test_seasonal_baseline_uses_same_month_across_years(ask):
    days = [
        history("Arden", date(2023, 11, 30), 40),
        history("Arden", DAY, 60),
        history("Arden", date(2024, 12, 1), 0),
    ]
    readings = [
        *series(60, -1),
        make_reading(3, observed_at=timestamp_at(days=8)),
        make_reading(4, "Brill"),
    ]
    assert ask("seasonal_baseline_deviation", readings=readings, city_days=days) == [
        ("arden", DAY, 60, 2, 50, 0.5, 20),
        ("arden", date(2025, 12, 1), 80, 1, 0, 1, None),
        ("brill", DAY, 80, 0, None, None, None),
    ]


def test_source_agreement_requires_only_primary_value_to_be_positive(ask):
    pairs = [(10.0, 11.0), (5.0, -2.0), (0.0, 1.0), (1.0, math.nan)]
    readings = [
        make_reading(n, pm25=primary, open_aq_pm25=secondary)
        for n, (primary, secondary) in enumerate(pairs)
    ]
    assert ask("source_agreement", readings=readings) == [
        ("arden", "pm25", 2, 7.5, 4.5, 4, 5, approx(75))
    ]


def test_risk_level_duration_is_capped_at_three_hours_and_split_at_midnight(ask):
    readings = make_timed_readings(
        (timestamp_at(), 201),
        (timestamp_at(), 100),
        (timestamp_at(hours=23), 101),
        (timestamp_at(hours=24), None),
    )
    assert ask(
        "time_in_risk_level",
        "record_date",
        "risk_level",
        "seconds_held",
        readings=readings,
    ) == [
        (DAY, "ELEVATED", 3_600),
        (DAY, "NORMAL", 10_800),
        (NEXT_DAY, "ELEVATED", 7_200),
    ]


def test_chart_min_and_max_break_ties_by_earliest_reading(ask):
    readings = make_timed_readings(
        *(
            (timestamp_at(hours=hour), aqi)
            for hour, aqi in enumerate([5, 9, 1, 9, 1, 5, 7])
        )
    )
    actual = ask(
        "trend_chart_points",
        "reading_id",
        "is_first",
        "is_last",
        "is_low",
        "is_high",
        readings=readings,
    )
    assert actual == [
        (1, 1, 0, 0, 0),
        (2, 0, 0, 0, 1),
        (3, 0, 0, 1, 0),
        (6, 0, 1, 0, 0),
        (7, 1, 1, 1, 1),
    ]


def test_viewer_exposure_uses_latest_reading_received_as_of_visit(ask):
    readings = [
        make_reading(1, aqi=300, received_at=timestamp_at()),
        make_reading(2, aqi=None, received_at=timestamp_at()),
    ]
    positions = [
        (1, timestamp_at(-ONE_MICROSECOND), 1, 1),
        (2, timestamp_at(), 1, 1),
        (3, timestamp_at(), 91, 1),
    ]
    tables = {
        "cities": [(1, "Arden", 0, 0)],
        "readings": readings,
        "viewer_positions": positions,
    }
    actual = ask("viewer_exposure", "risk_level", "position_count", "avg_aqi", **tables)
    assert actual == [("NORMAL", 1, 0), ("UNKNOWN", 1, None)]


def test_spotlights_break_ties_by_key_and_most_improved_may_exceed_baseline(ask):
    falling_aqis = [40] * 5 + [30] * 5
    readings = [
        *series(*falling_aqis, city="z"),
        *series(99, city="b", first=20),
        *series(51, city="a", first=30),
    ]
    actual = ask(
        "spotlight_cities", readings=readings, city_days=[history("z", DAY, 10)]
    )
    assert [(row[0], row[1], row[-1]) for row in actual] == [
        ("MOST_IMPROVED", "z", 200),
        ("TOP_RISK", "a", 0),
    ]


def test_alert_panels_and_counts(ask):
    readings = series(*[250, 50] * 11)
    assert ask("record_counts", readings=readings) == [("arden", 22, 22)]
    urgent = ask("urgent_alerts", "list_position", "reading_id", readings=readings)
    assert urgent == list(enumerate(range(21, 0, -2), 1))
    panels = ask(
        "recent_alerts",
        "reading_id",
        "network_position",
        "city_position",
        readings=readings,
    )
    assert panels[:3] == [(1, 22, None), (2, 21, None), (3, 20, 20)]


def test_comparison_profile_deduplicates_in_request_order_and_scores_missing_values_as_zero(
    ask,
):
    readings = [
        make_reading(1, aqi=750, pm25=math.nan, humidity=None, wind_speed=-5.0),
        make_reading(2, "Çorum", 50),
    ]
    city_lists = [
        "ÇORUM, ,nowhere,\tArden,çorum,",
        "Arden,ARDEN",
        "a,b,c,d,e,f,g",
        None,
    ]
    requests = [
        (n, timestamp_at(), "compare", cities, None)
        for n, cities in enumerate(city_lists)
    ] + [(9, timestamp_at(), "latest", "a,b", None)]
    axes = [
        ("AQI", 1, 10, 100),
        ("Health", 2, 100, 40),
        ("Humidity", 4, 0, 0),
        ("PM2.5", 3, 0, 0),
        ("Wind", 5, 0, -25),
    ]
    assert ask("comparison_profile", readings=readings, api_requests=requests) == [
        (0, metric, position, "çorum", first, "nowhere", 0, "arden", third, *[None] * 6)
        for metric, position, first, third in axes
    ]


def test_compaction_retains_rows_at_cutoff_and_latest_record_of_inactive_city(ask):
    old = [
        make_reading(1, "Brill", 250, observed_at=timestamp_at(-ONE_MICROSECOND)),
        make_reading(2, aqi=250, observed_at=timestamp_at()),
    ]
    readings = [
        *old,
        make_reading(3, aqi=130),
        make_reading(4, aqi=90, received_at=timestamp_at(days=7)),
    ]
    assert ask("compact_stores", "store_name", "reading_id", readings=readings) == [
        ("alerts", 2),
        ("latest", 1),
        ("latest", 4),
        ("metrics", 2),
        ("metrics", 3),
        ("metrics", 4),
    ]


def test_stored_dashboard_keeps_last_fifty_points_and_counts_duplicate_city_names(ask):
    readings = [*series(250, 50, city="Brill"), *series(*range(120, 172), first=3)]
    columns = (
        "city_key",
        "series_aqi",
        "alert_reading_ids",
        "is_top_risk",
        "times_compared",
        "times_best",
    )
    requests = [(1, timestamp_at(), "compare", "Brill,Arden,brill", None)]
    assert ask(
        "dashboard_from_stores",
        *columns,
        "average_health_score",
        readings=readings,
        api_requests=requests,
    ) == [
        ("arden", list(range(122, 172)), [], True, 1, 0, 85),
        ("brill", [250, 50], [2, 1], False, 2, 1, 85),
    ]


def test_replayed_polls_alert_once_per_cooldown_despite_duplicates(ask):
    levels = {0: 4, 599: 4, 600: 4, 700: 1}
    polls = [
        (
            n,
            "Arden",
            0,
            0,
            timestamp_at(n),
            f'{{"list":[{{"main":{{"aqi":{level}}}}}]}}',
        )
        for n, level in levels.items()
    ]
    assert ask(
        "replay_polls_to_alerts",
        "poll_id",
        "alert_type",
        weather_polls=polls,
        pollution_polls=polls * 2,
    ) == [
        (0, "ESCALATION"),
        (600, "ESCALATION"),
        (700, "RECOVERY"),
    ]


def test_baseline_cities_are_listed_once_by_display_name(ask):
    days = [
        history(city, DAY, 1.0) for city in ("brill, Ostria", " BRILL", "ncr", "NA")
    ] + [history("Kell", DAY, -1.0)]
    assert ask("list_baseline_cities", "city", city_days=days) == [("Brill",), ("NCR",)]
