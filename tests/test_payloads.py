"""Test the free-form text columns excluded from the SQL parity tests: JSON payloads and insight messages."""

import json
from datetime import datetime

from airshed.functions.json import wire_name
from airshed.queries import alerts, dashboard
from airshed.queries.plain_sql import load_statement
from airshed.schemas import ALERT_RECORD_SCHEMA, ANALYTICS_FIELDS
from tests.support import collect_dicts, run_sql


def test_feed_payloads_deserialize_to_source_records(spark, data_dir):
    sources = {
        "update": ("enrich_readings", ["city", "observed_at", *ANALYTICS_FIELDS]),
        "alert": ("write_alert_history", ALERT_RECORD_SCHEMA),
    }

    def serialize_value(value):
        return (
            value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
            if isinstance(value, datetime)
            else value
        )

    expected = {
        (row["reading_id"], message_type): {
            wire_name(name): serialize_value(row[name]) for name in columns
        }
        for message_type, (statement_name, columns) in sources.items()
        for row in run_sql(load_statement(statement_name), data_dir).to_pylist()
    }
    feed_rows = collect_dicts(alerts.update_feed(spark, data_dir))
    assert {
        (row["reading_id"], row["message_type"]): json.loads(row["payload"])
        for row in feed_rows
    } == expected


def test_wire_name_maps_columns_to_json_fields():
    columns = [
        "open_aq_pm25",
        "aqi_time_change_pct",
        "health_score",
        "source_name",
        "observed_at",
    ]
    assert list(map(wire_name, columns)) == [
        "openAqPm25",
        "aqiTimeChangePct",
        "cityHealthScore",
        "source",
        "timestamp",
    ]


def test_insights_include_change_magnitude_and_direction(spark, data_dir):
    for row in collect_dicts(dashboard.city_insights(spark, data_dir)):
        assert row["insight"].endswith(".")
        if (change_pct := row["change_pct"]) is not None:
            assert f" {abs(change_pct):.1f}%" in row["insight"]
            assert (" worse" in row["insight"]) == (change_pct >= 0)
