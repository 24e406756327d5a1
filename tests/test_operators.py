"""Example-based tests for the analytics operators, with boundary values for every threshold."""

import math
from datetime import date

import pytest

from airshed.operators import (
    alerts,
    baselines,
    comparisons,
    dashboard,
    enrichment,
    histories,
    ingestion,
    network,
)
from airshed.operators.geography import impute_baselines_from_neighbours
from airshed.operators.readings import prepare_readings
from airshed.plans.screening import filter_rejected
from airshed.schemas import (
    BASELINE_SCHEMA,
    CITY_DAY_SCHEMA,
    ENRICHED_SCHEMA,
    FETCH_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    METRICS_RECORD_SCHEMA,
    POLL_SCHEMA,
    READING_SCHEMA,
)
from airshed.settings import Settings
from airshed.sources.responses import parse_secondary
from tests.support import (
    timestamp_at,
    column,
    collect_dicts,
    make_reading,
    collect_tuples,
    generate_messy_readings,
)

# Consecutive readings for one city: input AQI, then expected average, trend, anomaly flag, percent change and momentum.
ROLLING_SIGNAL_CASES = [
    (100, None, "STABLE", False, None, None),
    (100, None, "STABLE", False, None, None),
    (100, 100.0, "STABLE", False, None, None),
    (100, 100.0, "STABLE", False, None, None),
    (100, 100.0, "STABLE", False, None, 0),
    (110, 101.7, "STABLE", False, None, 10),
    (120, 104.3, "STABLE", False, None, 20),
    (130, 107.5, "STABLE", False, None, 30),
    (140, 111.1, "STABLE", False, None, 40),
    (220, 122.0, "RISING", True, 120.0, 110),
    (90, 121.0, "RISING", False, -10.0, -30),
    (60, 117.0, "RISING", False, -40.0, -70),
    (50, 112.0, "STABLE", False, -50.0, -90),
    (40, 106.0, "FALLING", False, -60.0, -180),
    (None, 96.0, "FALLING", False, -100.0, -90),
]
SIGNAL_COLUMNS = (
    "rolling_aqi_average",
    "aqi_trend",
    "anomaly",
    "aqi_time_change_pct",
    "momentum",
)


@pytest.fixture
def one_city(frame):
    name_variants = [" Arden", "ARDEN\t", "arden"]
    rows = [
        make_reading(2 * n, name_variants[n % 3], row[0])
        for n, row in enumerate(ROLLING_SIGNAL_CASES)
    ]
    return prepare_readings(
        frame(
            READING_SCHEMA,
            [*reversed(rows), make_reading(3, None), make_reading(5, " \t")],
        )
    )


@pytest.fixture
def snapshot(frame):
    columns = "city aqi pm25 health_score risk_level aqi_trend anomaly aqi_deviation_percent momentum".split()
    cities = [
        ("Dunmore", 350, 150, 20, "SEVERE", "RISING", True, 21.4, 100),
        ("Kell", 250, 90, 35, "SEVERE", "RISING", False, 34.0, 11),
        ("Marlow", 160, 40, 60, "HIGH_RISK", "RISING", False, 9.0, 10),
        ("Pell", 50, 20, 100, "NORMAL", "FALLING", False, -48.4, -50),
    ]
    rows = [dict(zip(columns, city), city_key=city[0].lower()) for city in cities]
    return frame({**network.SNAPSHOT_SCHEMA, "aqi_deviation_percent": "double"}, rows)


def test_rolling_signals(one_city):
    actual = collect_tuples(
        enrichment.score_readings(one_city), "reading_id", *SIGNAL_COLUMNS
    )
    assert [row[1:] for row in actual] == [row[1:] for row in ROLLING_SIGNAL_CASES]
    assert collect_tuples(enrichment.score_latest(one_city), *SIGNAL_COLUMNS) == [
        ROLLING_SIGNAL_CASES[-1][1:]
    ]


def test_short_window_has_no_trend_change_or_momentum(one_city):
    scored_df = enrichment.score_readings(
        one_city, Settings(window_size=4, anomaly_multiplier=1.1)
    )
    actual = collect_tuples(scored_df, "reading_id", *SIGNAL_COLUMNS)
    assert actual[6][1:] == (107.5, "STABLE", True, None, None)
    assert {
        (trend, change, momentum) for _, _, trend, _, change, momentum in actual
    } == {("STABLE", None, None)}


def test_enrichment_is_independent_of_other_cities_and_partitioning(frame):
    readings_df = prepare_readings(frame(READING_SCHEMA, generate_messy_readings(200)))
    baselines_df = frame(BASELINE_SCHEMA, [])
    prefiltered_df = enrichment.enrich_readings(
        readings_df.where("city_key = 'dunmore'").coalesce(1), baselines_df
    )
    postfiltered_df = enrichment.enrich_readings(
        readings_df.repartition(7), baselines_df
    ).where("city_key = 'dunmore'")
    assert collect_tuples(prefiltered_df, *ENRICHED_SCHEMA) == collect_tuples(
        postfiltered_df, *ENRICHED_SCHEMA
    )


def test_health_scores(frame):
    cases = [
        ((None, None, None, None), (100, "NORMAL", "AQI")),
        ((-1, math.nan, math.inf, -5), (100, "NORMAL", "AQI")),
        ((50, 35, 35, 80), (100, "NORMAL", "humidity")),
        ((51, 35.1, 35.1, 81), (70, "NORMAL", "humidity")),
        ((100, 60, 20, 40), (80, "NORMAL", "PM2.5")),
        ((101, 10, 30, 40), (80, "ELEVATED", "temperature")),
        ((150, 50, 25, 50), (70, "ELEVATED", "AQI")),
        ((200, 10, 10, 10), (70, "HIGH_RISK", "AQI")),
        ((300, 10, 10, 10), (55, "SEVERE", "AQI")),
        ((301, 61, 36, 81), (10, "SEVERE", "AQI")),
    ]
    rows = [
        make_reading(n, aqi=aqi, pm25=pm25, temperature=t, humidity=h)
        for n, ((aqi, pm25, t, h), _) in enumerate(cases)
    ]
    scored_df = enrichment.with_health(prepare_readings(frame(READING_SCHEMA, rows)))
    actual = collect_tuples(
        scored_df, "reading_id", "health_score", "risk_level", "primary_driver"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_alert_messages_and_recommendations(frame, one_city):
    enriched_df = enrichment.enrich_readings(
        one_city, frame(BASELINE_SCHEMA, [{"city_key": "arden", "average_aqi": 110.0}])
    )
    actual = collect_tuples(
        enriched_df, "reading_id", "alert_message", "recommendation"
    )
    assert actual[0][1] == "Conditions normal for  Arden. AQI is 9.1% below baseline."
    assert (
        actual[9][1]
        == "AQI is 100.0% above baseline and 80.3% above recent trend; anomaly detected."
    )
    assert actual[9][2].startswith(
        "Air quality is dangerously poor and worsening due to AQI."
    )


def test_history_validation_reports_rejection_reasons(frame):
    day = date(2025, 1, 1)
    cases = {
        ("New   Arden, Ostria", day, 0, 0, 0, math.nan, None): "ACCEPTED",
        (" na ", day, 1, 1, 1, 1, 1): "NO_CITY",
        (", Ostria", day, 2, 1, 1, 1, 1): "NO_CITY",
        ("Arden", None, 3, 1, 1, 1, 1): "NO_DATE",
        ("Arden", day, 4, math.nan, 1, 1, 1): "BAD_PM25",
        ("Arden", day, 5, 1, -1, 1, 1): "BAD_PM10",
        ("Arden", day, math.inf, 1, 1, 1, 1): "BAD_AQI",
    }
    history_df = frame(CITY_DAY_SCHEMA, cases)
    assert column(baselines.validate_history(history_df), "outcome", by="aqi") == list(
        cases.values()
    )
    actual = collect_tuples(
        baselines.compute_city_baselines(baselines.clean_history(history_df))
    )
    assert actual == [("new arden", "New Arden", 0, 0, 0, 0, 0, 1, 0, 0)]


def test_baseline_comparison_classifies_positive_and_negative_deviations(frame):
    inputs = [
        ("ARDEN ", 120),
        ("Arden", 150),
        ("Arden", 49),
        ("Zero", 9),
        ("Nowhere", 9),
        (" ", 9),
        ("Arden", math.nan),
    ]
    observations_df = frame(
        INPUT_TABLE_SCHEMAS["observations"],
        [(n, city, aqi, 1, 1) for n, (city, aqi) in enumerate(inputs)],
    )
    baselines_df = frame(
        BASELINE_SCHEMA,
        [
            {"city_key": "arden", "average_aqi": 100.0},
            {"city_key": "zero", "average_aqi": 0.0},
        ],
    )
    compared_df = baselines.compare_with_baseline(observations_df, baselines_df)
    assert collect_tuples(
        compared_df,
        "observation_id",
        "current_aqi",
        "aqi_deviation_percent",
        "risk_level",
    ) == [
        (0, 120, 20, "NORMAL"),
        (1, 150, 50, "ELEVATED"),
        (2, 49, -51, "HIGH_RISK"),
        (3, 9, 0, "NORMAL"),
        (4, None, None, "UNKNOWN"),
    ]
    reasons = column(
        filter_rejected(baselines.validate_observations(observations_df)),
        "reason",
        by="observation_id",
    )
    assert reasons == ["NO_CITY", "BAD_AQI"]


def test_attach_secondary_uses_latest_fetch_per_location_within_five_minutes(frame):
    valid_body = '{"current":{"pm2_5":5}}'
    fetches = [
        (1, 1.005, -0.001, timestamp_at(0), valid_body),
        (2, 1.01, 0, timestamp_at(400), valid_body),
        (3, 1.01, 0, timestamp_at(400), "{}"),
        (4, None, 0, timestamp_at(0), valid_body),
    ]
    polls = [
        (n, "A", 1.014, 0.004, timestamp_at(second), None)
        for n, second in enumerate([-1, 0, 299.999, 300, 400])
    ]
    joined_df = ingestion.attach_secondary(
        frame(POLL_SCHEMA, [*polls, (5, "A", None, 0, timestamp_at(0), None)]),
        parse_secondary(frame(FETCH_SCHEMA, fetches)),
    )
    assert [
        row[1:]
        for row in collect_tuples(joined_df, "poll_id", "fetch_id", "open_aq_pm25")
    ] == [
        (None, None),
        (1, 5),
        (1, 5),
        (None, None),
        (3, None),
        (None, None),
    ]


def test_validation_and_confidence(frame):
    plausible = {
        "aqi": 100,
        "temperature": 20,
        "humidity": 50,
        "pressure": 1000,
        "wind_speed": 3,
    }
    implausible = {**plausible, "aqi": 600, "temperature": 60, "humidity": 120}
    cases = [
        ((100, 200, 115, 230), {}, ("MATCH", 0.90)),
        ((100, 200, 140, None), {}, ("MINOR_DEVIATION", 0.73)),
        ((100, 200, 200, 400), {}, ("MAJOR_DEVIATION", 0.40)),
        ((100, 200, None, None), plausible, ("UNAVAILABLE", 0.85)),
        ((100, 50, None, None), implausible, ("UNAVAILABLE", 0.65)),
        ((0, None, 10, 10), {}, ("UNAVAILABLE", 0.51)),
        ((None, None, None, None), {}, ("UNAVAILABLE", 0.45)),
    ]
    columns = ("pm25", "pm10", "open_aq_pm25", "open_aq_pm10")
    rows = [
        dict(zip(columns, values), reading_id=n, **extra_fields)
        for n, (values, extra_fields, _) in enumerate(cases)
    ]
    validated_df = ingestion.with_validation(frame(READING_SCHEMA, rows))
    actual = collect_tuples(
        validated_df, "reading_id", "validation_status", "data_confidence_score"
    )
    assert [row[1:] for row in actual] == [expected for _, _, expected in cases]


def test_alert_rules_and_cooldown(frame):
    steps = [
        (0, 250, 70.3, "STABLE", False, "SEVERE", "ESCALATION"),
        (300, 250, 70.3, "STABLE", False, "SEVERE", None),
        (599, 250, 70.4, "STABLE", False, "SEVERE", None),
        (600, 250, 70.3, "STABLE", False, "SEVERE", "ESCALATION"),
        (630, 250, 70.5, "STABLE", False, "SEVERE", "ESCALATION"),
        (660, 350, 138.4, "RISING", True, "SEVERE", "ANOMALY"),
        (690, 180, 22.6, "STABLE", False, "HIGH_RISK", "UPDATE"),
        (720, 180, 20.0, "STABLE", False, "HIGH_RISK", None),
        (750, 119, -18.9, "FALLING", False, "ELEVATED", "RECOVERY"),
        (780, 250, 70.3, "STABLE", False, "SEVERE", "ESCALATION"),
        (810, 120, -18.3, "STABLE", False, "ELEVATED", None),
        (840, 90, -38.7, "STABLE", False, "NORMAL", None),
        (870, 250, 70.3, "STABLE", False, "SEVERE", None),
        (900, None, None, None, None, None, "RECOVERY"),
    ]
    columns = (
        "reading_id",
        "aqi",
        "aqi_deviation_percent",
        "aqi_trend",
        "anomaly",
        "risk_level",
    )
    rows = [
        dict(
            zip(columns, step),
            city="Arden",
            city_key="arden",
            received_at=timestamp_at(step[0]),
        )
        for step in steps
    ]
    alerts_df = alerts.build_alert_records(
        alerts.decide_alerts(frame(ENRICHED_SCHEMA, rows))
    )
    actual = collect_tuples(
        alerts_df, "reading_id", "alert_type", "fingerprint", "alert_state", "message"
    )
    assert [row[:2] for row in actual] == [
        (step[0], step[-1]) for step in steps if step[-1]
    ]
    assert actual[0][2:] == (
        "SEVERE|70|STABLE|false",
        "ESCALATED",
        "Escalation: Environmental update for Arden.",
    )
    recovery_message = (
        "Recovery: Arden returned to normal conditions (AQI 0, score 0.0)."
    )
    assert actual[-1][2:] == ("null|0|null|false", "RESOLVED", recovery_message)


def test_cross_city_report(snapshot):
    (report,) = collect_dicts(
        network.cross_city_report(snapshot).drop("reading_id", "received_at")
    )
    assert report == {
        "city_count": 4,
        "avg_aqi": 202.5,
        "avg_health_score": 53.8,
        "avg_pm25": 75.0,
        "aqi_spread": 110.8,
        "trend_consensus": "MOSTLY_RISING",
        "regional_event": True,
        "pair_count": 1,
        "anomalous_cities": ["Dunmore"],
        "high_risk_cities": ["Dunmore", "Kell", "Marlow"],
        "worst_city": "Dunmore",
        "best_city": "Pell",
        "insight": "Dunmore is under the most stress (score 20), while Pell leads (score 100). Gap: 80 points. "
        "Regional pollution event detected across Dunmore. "
        "Pollution in dunmore and kell is moving together (BOTH_RISING). "
        "Network trend: MOSTLY_RISING. AQI spread: 110.8 (std dev).",
    }


def test_cross_city_report_requires_min_cities(snapshot):
    two_cities_df = snapshot.where("aqi < 200")
    assert network.cross_city_report(two_cities_df).isEmpty()
    (report,) = collect_dicts(
        network.cross_city_report(two_cities_df, Settings(min_cities=2))
    )
    assert report["insight"].endswith(
        "Gap: 40 points. Network trend: MIXED. AQI spread: 55.0 (std dev)."
    )


def test_dashboard_counts_severe_cities_only_as_urgent(spark, snapshot):
    assert collect_tuples(dashboard.dashboard_summary(snapshot, spark.range(130))) == [
        (4, 53.8, 1, 0, 3, 203, 54, 100)
    ]


def test_comparison_tie_breaking(frame):
    city_lists = ["b, A,b,nowhere,,", "a", "a,b,a,b,a,b", None]
    requests_df = frame(
        INPUT_TABLE_SCHEMAS["api_requests"],
        [
            (n, timestamp_at(), "compare", text, None)
            for n, text in enumerate(city_lists)
        ],
    )
    latest_df = frame(
        ENRICHED_SCHEMA,
        [{"city_key": key, "aqi": 80, "health_score": 90.0} for key in "ab"],
    )
    actual = collect_tuples(
        comparisons.compare_cities(requests_df, latest_df),
        "request_id",
        "list_position",
        "is_best",
        "is_worst",
    )
    assert actual == [(0, 1, True, True), (0, 2, False, False), (0, 3, False, False)]
    matrix_df = comparisons.build_comparison_matrix(requests_df, latest_df).where(
        "request_id = 0 AND metric = 'aqi'"
    )
    assert collect_tuples(
        matrix_df, "city_key", "is_best", "is_worst", "scaled_value"
    ) == [
        ("a", False, True, 16),
        ("b", True, False, 16),
        ("nowhere", False, False, 0),
    ]


def test_history_queries_apply_city_filter_time_range_and_limit(frame):
    timestamps = [
        timestamp_at(-21600.000001),
        timestamp_at(-21600),
        timestamp_at(-3600),
        timestamp_at(0),
        timestamp_at(0.000001),
    ]
    rows = [
        dict(reading_id=n, city_key="o'kell", recorded_at=t, record_date=t.date())
        for n, t in enumerate(timestamps)
    ]
    metrics_df = frame(
        METRICS_RECORD_SCHEMA,
        [*rows, {**rows[3], "reading_id": 9, "city_key": "brill"}],
    )

    def collect_ids(df) -> list[int]:
        return column(df, "reading_id", by="city_position")

    assert collect_ids(
        histories.history_range(metrics_df, timestamp_at(), "1H", "O'Kell")
    ) == [3, 2]
    assert collect_ids(
        histories.history_range(metrics_df, timestamp_at(), "fortnight", "O'Kell")
    ) == [3, 2, 1]
    assert collect_ids(histories.newest_records(metrics_df, "O'KELL", limit=2)) == [
        4,
        3,
    ]


def test_baseline_imputation_propagates_across_antimeridian(frame):
    longitudes = {
        "a": 179.5,
        "b": 179.5,
        "c": 179.9,
        "d": -179.7,
        "e": -179.3,
        "far": 0.0,
    }
    registry_schema = {
        "city_key": "string",
        "latitude": "double",
        "longitude": "double",
    }
    registry_df = frame(
        registry_schema,
        [(city, 0.0, longitude) for city, longitude in longitudes.items()],
    )
    baselines_df = frame(
        BASELINE_SCHEMA,
        [{"city_key": "a", "average_aqi": 0.0}, {"city_key": "b", "average_aqi": 90.0}],
    )
    assert collect_tuples(
        impute_baselines_from_neighbours(registry_df, baselines_df)
    ) == [
        ("a", 0, 0),
        ("b", 90, 0),
        ("c", 45, 1),
        ("d", 45, 2),
        ("e", 45, 3),
        ("far", None, None),
    ]
