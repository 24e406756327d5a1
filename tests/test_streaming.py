"""Test that streaming jobs match batch results regardless of micro-batch boundaries or failures."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from airshed.jobs.histories import apply_retention
from airshed.jobs.ingestion import Responses
from airshed.jobs.maintenance import compact_stores
from airshed.queries.plain_sql import load_statement
from airshed.schemas import BASELINE_SCHEMA, READING_SCHEMA
from airshed.sources.stores import BaselineTable
from airshed.streaming import monitoring
from airshed.streaming.analytics import start_analytics
from airshed.streaming.baselines import (
    RefreshingBaselines,
    open_deviation_table,
    start_deviations,
    start_fixed_deviations,
)
from airshed.streaming.notifications import NotificationStores, start_notifications
from airshed.streaming.replay import StreamInputFolder
from tests.support import (
    timestamp_at,
    column,
    make_reading,
    collect_tuples,
)


def test_fixed_baselines_use_stateless_broadcast_join(
    spark, frame, tmp_path, feeder, capsys
):
    table = BaselineTable(spark, tmp_path / "baselines")
    target = f"{tmp_path}/deviations"
    table.replace(
        frame(
            BASELINE_SCHEMA,
            [
                {"city_key": "arden", "average_aqi": 64.0},
                {"city_key": "kell", "average_aqi": 0},
            ],
        )
    )
    feed = feeder(
        READING_SCHEMA,
        partial(start_fixed_deviations, baselines=table.read(), target=target),
    )
    feed([make_reading(1), make_reading(2, None)])
    query = feed(
        [
            make_reading(3, "Brill"),
            make_reading(4, "Kell"),
            make_reading(5, " ARDEN", None),
        ]
    )
    assert collect_tuples(
        spark.read.parquet(target),
        "reading_id",
        "baseline_aqi",
        "aqi_deviation_percent",
    ) == [
        (1, 64, 25),
        (3, None, 0),
        (4, 0, 0),
        (5, 64, -100),
    ]
    query.explain()
    plan, (progress,) = capsys.readouterr().out, query.recentProgress
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert (
        progress.sink.description.startswith("FileSink") and not progress.stateOperators
    )


def test_running_stream_reloads_baselines_only_after_refresh_interval(
    spark, frame, tmp_path
):
    table = BaselineTable(spark, tmp_path / "baselines")
    target = open_deviation_table(spark, tmp_path / "deviations")
    source = StreamInputFolder(spark, tmp_path / "inbox", READING_SCHEMA)
    now = 0
    query = start_deviations(
        source.follow(),
        RefreshingBaselines(table, clock=lambda: now),
        target,
        str(tmp_path),
    )
    try:
        for now in (0, 3599, 3600):
            table.replace(
                frame(
                    BASELINE_SCHEMA, [{"city_key": "arden", "average_aqi": 1.0 + now}]
                )
            )
            source.deliver(frame(READING_SCHEMA, [make_reading(now)]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(target.read(), "baseline_version", "baseline_aqi") == [
        (1, 1),
        (1, 1),
        (3, 3601),
    ]


def test_baseline_cache_ignores_partially_written_table(
    spark, frame, tmp_path, fail_once
):
    table = BaselineTable(spark, tmp_path / "baselines")
    cache = RefreshingBaselines(table, refresh_seconds=0)
    table.replace(frame(BASELINE_SCHEMA, [{"city_key": f"c{n}"} for n in range(20)]))
    assert cache.current().count() == 20

    fail_once("baselines")
    with pytest.raises(OSError, match="storage went away"):
        table.replace(frame(BASELINE_SCHEMA, [{"city_key": "arden"}]))
    assert table.read().count() < cache.current().count() == 20
    table.replace(frame(BASELINE_SCHEMA, [{"city_key": "arden"}]))
    assert collect_tuples(cache.current(), "city_key", "version") == [("arden", 2)]


def test_current_conditions_do_not_depend_on_batch_order(spark, tmp_path, feeder):
    target = monitoring.open_conditions_table(spark, tmp_path / "conditions")
    feed = feeder(READING_SCHEMA, partial(monitoring.start_conditions, target=target))
    feed([make_reading(5, aqi=None), make_reading(6, "Brill")])
    feed([make_reading(1, aqi=300, pm25=9.0), make_reading(7, None)])
    assert collect_tuples(
        target.read(), "city_key", "reading_id", "aqi", "pm25", "reading_count"
    ) == [
        ("arden", 5, 0, None, 2),
        ("brill", 6, 80, None, 1),
    ]


def test_hourly_metrics_tolerate_clock_skew_and_do_not_double_count_on_retry(
    spark, tmp_path, feeder, fail_once
):
    target = monitoring.open_hourly_table(spark, tmp_path / "hours")
    late_table = monitoring.open_reading_table(spark, tmp_path / "late")
    feed = feeder(
        READING_SCHEMA,
        partial(monitoring.start_hourly_figures, target=target, too_late=late_table),
    )
    feed(
        [
            make_reading(1, aqi=100),
            make_reading(2, aqi=None, observed_at=timestamp_at(days=3)),
        ]
    )
    fail_once("late")
    with pytest.raises(StreamingQueryException, match="storage went away"):
        feed(
            [
                make_reading(120, aqi=200, observed_at=timestamp_at()),
                make_reading(121, observed_at=timestamp_at()),
            ]
        )
    feed()
    assert collect_tuples(target.read(), *monitoring.HOURLY_METRICS_SCHEMA) == [
        ("arden", timestamp_at(), 2, 150, 200, 1),
        ("arden", timestamp_at(days=3), 1, None, None, 0),
    ]
    assert collect_tuples(late_table.read(), "reading_id") == [(121,)]


def test_duplicates_are_dropped_regardless_of_lateness(spark, tmp_path, feeder):
    target = monitoring.open_reading_table(spark, tmp_path / "kept")
    feed = feeder(READING_SCHEMA, partial(monitoring.start_first_copies, target=target))
    feed(
        [
            make_reading(2, observed_at=timestamp_at()),
            make_reading(1, " ARDEN", observed_at=timestamp_at()),
            make_reading(3),
            make_reading(4),
        ]
    )
    feed(
        [
            make_reading(10**6, observed_at=timestamp_at()),
            make_reading(10**6 + 1, "Brill", observed_at=timestamp_at()),
        ]
    )
    assert collect_tuples(target.read(), "reading_id") == [
        (1,),
        (3,),
        (4,),
        (10**6 + 1,),
    ]


def test_outage_opens_during_data_gap_and_closes_when_readings_resume(
    spark, tmp_path, feeder
):
    target = monitoring.OutageTracker(spark, tmp_path / "outages")
    feed = feeder(READING_SCHEMA, partial(monitoring.start_outages, target=target))
    feed([make_reading(0), make_reading(180), make_reading(361, None)])
    assert collect_tuples(target.read(), *monitoring.OUTAGE_SCHEMA) == [
        ("arden", timestamp_at(minutes=180), None, 181 * 60)
    ]
    feed([make_reading(400)])
    assert collect_tuples(target.read(), *monitoring.OUTAGE_SCHEMA) == [
        ("arden", timestamp_at(minutes=180), timestamp_at(minutes=400), 220 * 60)
    ]
