"""Tests for the batch jobs that write to tables and topics."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from airshed.jobs import corrections, histories
from airshed.jobs.baselines import (
    DailyHistory,
    IncrementalBaselines,
    build_baselines_from_csv,
)
from airshed.jobs.exports import export_daily_history
from airshed.jobs.reports import publish_report
from airshed.jobs.restatements import (
    snapshot_histories,
    restate_histories,
    restatement_report,
)
from airshed.operators import enrichment, network
from airshed.operators.readings import prepare_readings
from airshed.schemas import (
    BASELINE_SCHEMA,
    CITY_DAY_SCHEMA,
    ENRICHED_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    REPORT_HEADER_SCHEMA,
)
from airshed.sources.exports import read_exports
from airshed.sources.reports import (
    ReportMetadata,
    decode_reports,
    build_report_messages,
)
from airshed.sources.stores import BaselineTable, Histories
from tests.support import (
    timestamp_at,
    column,
    read_parquet_rows,
    make_reading,
    collect_tuples,
)

CSV_HEADER = "City,Date,AQI,PM2.5,PM10\n"


@pytest.fixture
def exports(frame):
    """Return a factory that builds a history_files DataFrame from a mapping of file ID to CSV rows."""
    return lambda files: frame(
        INPUT_TABLE_SCHEMAS["history_files"],
        [(file_id, "f", CSV_HEADER + text) for file_id, text in files.items()],
    )


@pytest.fixture
def latest(frame):
    """Return a snapshot of five cities, with D and E at SEVERE risk."""
    readings_df = prepare_readings(
        frame(
            READING_SCHEMA,
            [make_reading(n, city, 70 * n) for n, city in enumerate("ABCDE")],
        )
    )
    return frame(
        network.SNAPSHOT_SCHEMA,
        collect_tuples(enrichment.score_latest(readings_df), *network.SNAPSHOT_SCHEMA),
    )


def test_report_messages_paginate_cities(frame, latest):
    header_df = network.build_report_header(latest)
    cities_df = network.build_report_cities(latest)
    messages = collect_tuples(
        build_report_messages(
            header_df, cities_df, ReportMetadata(4, 0, 5), page_size=2
        ),
        *MESSAGE_SCHEMA
    )
    _, *pages = sorted(
        (json.loads(payload) for *_, payload in messages), key=lambda page: page["page"]
    )
    assert {key for _, _, key, _ in messages} == {"cross-city"} and {
        page["pageCount"] for page in pages
    } == {3}
    assert [[entry["city"] for entry in page["cities"]] for page in pages] == [
        ["D", "E"],
        ["C", "B"],
        ["A"],
    ]
    assert pages[0]["cities"][0] == {
        "cityKey": "d",
        "cityRank": 1,
        "city": "D",
        "cityHealthScore": 55.0,
        "aqi": 210,
        "riskLevel": "SEVERE",
        "anomaly": False,
        "direction": None,
        "delta": None,
    }
    assert collect_tuples(
        decode_reports(frame(MESSAGE_SCHEMA, messages)), *REPORT_HEADER_SCHEMA
    ) == collect_tuples(header_df, *REPORT_HEADER_SCHEMA)


def test_baseline_job_overwrites_table_and_counts_records(spark, tmp_path):
    source = tmp_path / "days.csv"
    target = str(tmp_path / "baselines")
    for csv_rows in (
        "Old,2025-01-01,1,1,1\n",
        "ncr,2025-01-01,30.6,1,1\nNCR,2025-01-02,30.7,1,1\nncr,soon,1,1,1\n",
    ):
        source.write_text(CSV_HEADER + csv_rows)
        counts = build_baselines_from_csv(spark, str(source), target)
    assert counts == {"ACCEPTED": 2, "NO_DATE": 1}
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        build_baselines_from_csv(spark, str(tmp_path / "missing"), target)
    assert collect_tuples(
        BaselineTable(spark, target).read(), "city", "average_aqi"
    ) == [("NCR", 30.7)]


def test_merge_exports_is_order_independent_and_idempotent(
    spark, frame, exports, tmp_path
):
    history = DailyHistory(spark, tmp_path)
    days = [date(2024, 1, 1)] * 2 + [date(2025, 1, 1)] * 2
    history.load(
        frame(CITY_DAY_SCHEMA, [("Arden", day, 10, 1, 1, 5, 5) for day in days])
    )
    newer_export = {
        7: "arden,2025-01-01,20,1,1\narden,2025-01-01,21,1,1\narden,2025-01-01,NA,1,1\narden,2025-01-02,22,1,1"
    }
    history.merge_exports(exports(newer_export))
    history.merge_exports(exports({**newer_export, 3: "arden,2025-01-02,99,1,1"}))
    assert collect_tuples(
        history.read(), "aqi", "temperature", "change_type", "file_id"
    ) == [
        (10, 5, "KEPT", None),
        (10, 5, "KEPT", None),
        (21, None, "UPDATED", 7),
        (22, None, "INSERTED", 7),
    ]


def test_redelivered_file_is_not_double_counted(spark, frame, exports, tmp_path):
    store = IncrementalBaselines(spark, tmp_path)
    store.load(
        frame(CITY_DAY_SCHEMA, [("Arden", date(2025, 1, 1), 10.04, 1, 1, None, None)])
    )
    csv_row = "Arden,2025-01-01,10.055,1,1"
    store.add_exports(exports({1: csv_row}))
    store.add_exports(exports({1: csv_row, 2: csv_row}))
    assert collect_tuples(store.table.read(), "record_count", "average_aqi") == [
        (3, 10.1)
    ]


def test_reprocessing_archive_appends_only_new_records(spark, frame, tmp_path):
    stores = Histories(spark, tmp_path)
    readings = [
        make_reading(1, aqi=250),
        make_reading(2, aqi=250),
        make_reading(3, aqi=50),
    ]
    for num_readings in (2, 3):
        histories.analyse_archive(
            frame(READING_SCHEMA, readings[:num_readings]),
            frame(BASELINE_SCHEMA, []),
            stores,
        )
    assert column(stores.metrics.read(), "aqi") == [250, 250, 50]
    assert column(stores.alerts.read(), "alert_type") == ["ESCALATION", "RECOVERY"]


def test_retention_keeps_rows_at_cutoff_and_rewrites_only_cutoff_partition(
    spark, frame, tmp_path
):
    stores = Histories(spark, tmp_path)
    timestamps = [
        timestamp_at(days=-1),
        timestamp_at(-0.000001, hours=12),
        timestamp_at(hours=12),
        timestamp_at(days=400),
    ]
    histories.store_metrics(
        frame(
            ENRICHED_SCHEMA,
            [{"reading_id": n, "observed_at": ts} for n, ts in enumerate(timestamps)],
        ),
        stores,
    )
    future_files = stores.metrics.read([str(timestamps[3].date())]).inputFiles()
    report_df = histories.apply_retention(stores, now=timestamp_at(days=7, hours=12))
    assert [
        row[1:]
        for row in collect_tuples(
            report_df, "record_date", "rows_removed", "rows_kept", "oldest_kept"
        )
    ] == [
        (1, 0, None),
        (1, 1, timestamps[2]),
        (0, 1, timestamps[3]),
    ]
    retained_files = set(stores.metrics.read().inputFiles())
    assert (
        read_parquet_rows(tmp_path / "metrics", "reading_id") == [(2,), (3,)]
        and set(future_files) < retained_files
    )

    histories.apply_retention(stores, now=timestamp_at(days=7, hours=12))
    assert set(stores.metrics.read().inputFiles()) == retained_files


def test_export_writes_each_complete_day_once_as_valid_baseline_input(
    spark, frame, tmp_path
):
    def make_metric(
        reading_id: int, city_key: str, aqi: int, day: int = 0, pm25: float | None = 0.1
    ) -> dict:
        return {
            **make_reading(
                reading_id,
                aqi=aqi,
                observed_at=timestamp_at(days=day),
                pm25=pm25,
                pm10=0.0,
            ),
            "city_key": city_key,
        }

    valid_rows = [
        make_metric(1, 'o"kell', 10),
        make_metric(2, 'o"kell, ostria', 11, pm25=0.2),
        make_metric(3, "brill", 50, day=1),
    ]
    excluded_rows = [
        make_metric(4, "brill", 0),
        make_metric(5, "brill", 9, pm25=None),
        make_metric(6, "na", 9),
        make_metric(7, ", x", 9),
    ]
    stores = Histories(spark, tmp_path)
    target = str(tmp_path / "exports")
    histories.store_metrics(frame(ENRICHED_SCHEMA, valid_rows + excluded_rows), stores)

    expected_first_day = ('o"kell', timestamp_at().date(), 10.5, 0.2, 0, None, None)
    export_daily_history(stores, target, now=timestamp_at(-0.000001, days=2))
    assert collect_tuples(read_exports(spark, target), *CITY_DAY_SCHEMA) == [
        expected_first_day
    ]
    for _ in range(2):
        export_daily_history(stores, target, now=timestamp_at(days=2))
    assert collect_tuples(read_exports(spark, target), "city", "aqi") == [
        ("brill", 50),
        ('o"kell', 10.5),
    ]
    assert build_baselines_from_csv(spark, target, str(tmp_path / "baselines")) == {
        "ACCEPTED": 2
    }


def test_restatement_retried_after_failure_matches_full_recompute(
    spark, frame, tmp_path, fail_once
):
    def make_baselines(**averages: float):
        return frame(
            BASELINE_SCHEMA,
            [
                {"city_key": city_key, "average_aqi": average}
                for city_key, average in averages.items()
            ],
        )

    readings_df = frame(
        READING_SCHEMA,
        [
            make_reading(1, "a", 160),
            make_reading(2, "b", 160),
            make_reading(3, "c", 250),
            make_reading(4, "d", 160),
        ],
    )
    old_baselines_df = make_baselines(a=100, c=100, d=100)
    new_baselines_df = make_baselines(a=150, b=100, d=100)
    stores = Histories(spark, tmp_path / "restated")
    expected_stores = Histories(spark, tmp_path / "fresh")
    histories.analyse_archive(readings_df, old_baselines_df, stores)
    histories.analyse_archive(readings_df, new_baselines_df, expected_stores)
    snapshots_before = snapshot_histories(stores)

    fail_once("restated/metrics")
    with pytest.raises(OSError, match="storage went away"):
        restate_histories(readings_df, new_baselines_df, stores)
    restate_histories(readings_df, new_baselines_df, stores)
    restated_files = stores.metrics.read().inputFiles()
    restate_histories(readings_df, new_baselines_df, stores)
    assert stores.metrics.read().inputFiles() == restated_files
    for name, history in stores.by_name().items():
        assert collect_tuples(history.read()) == collect_tuples(
            expected_stores.by_name()[name].read()
        )
    assert column(restatement_report(*snapshots_before, stores), "alert_change") == [
        "WITHDRAWN",
        "ADDED",
        "KEPT",
    ]


def test_correct_signals_is_idempotent(spark, frame, tmp_path):
    readings = [
        make_reading(1, aqi=10),
        make_reading(2, aqi=20),
        make_reading(3, aqi=90, observed_at=timestamp_at(days=-1)),
    ]
    table = corrections.signal_table(spark, tmp_path)
    corrections.store_signals(
        enrichment.score_readings(prepare_readings(frame(READING_SCHEMA, readings))),
        table,
    )
    changes = collect_tuples(
        corrections.correct_signals(table), "reading_id", "old_average", "new_average"
    )
    assert changes == [(2, None, 40), (3, 40, None)]
    assert column(table.read(), "rolling_aqi_average") == [None, 40, None]
    assert corrections.correct_signals(table).isEmpty()
