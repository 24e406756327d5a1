"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from airshed.jobs.histories import store_metrics
from airshed.operators.histories import history_range
from airshed.queries.catalog import QUERIES
from airshed.queries.plain_sql import load_statement
from airshed.schemas import ENRICHED_SCHEMA
from airshed.sources.stores import Histories
from airshed.streaming.notifications import NotificationStores
from tests.support import assert_matches_sql, timestamp_at


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's plan. AQE is disabled so it cannot re-plan for the small test data."""

    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield explain
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize(
    "name", ["enrich_readings", "alert_decisions", "alert_incidents"]
)
def test_readings_and_history_are_each_shuffled_once(spark, data_dir, plan, name):
    plan_text = plan(QUERIES[name](spark, data_dir))
    assert plan_text.count("Exchange hashpartitioning") == 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_non_broadcast_baseline_join_reuses_slice_partitioning(
    spark, data_dir, plan, slice_at
):
    slice_at(100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        enriched_df = QUERIES["enrich_readings"](spark, data_dir)
        plan_text = plan(enriched_df, "formatted")
        assert_matches_sql(enriched_df, load_statement("enrich_readings"), data_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(
        r"SortMergeJoin.*\nLeft keys \[2\]: \[city_key#\d+, _slice#\d+\]", plan_text
    )
    assert len(re.findall(r"\) Exchange\nInput .*weather_description", plan_text)) == 1


@pytest.mark.parametrize(
    "name", ["enrich_readings", "update_feed", "decode_messages", "flatten_weather"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, plan, name):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(QUERIES[name](spark, data_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_scans_prune_unused_columns(spark, data_dir, plan):
    plan_text = plan(QUERIES["rolling_aqi_signals"](spark, data_dir), "formatted")
    assert "ReadSchema: struct<reading_id:bigint,city:string,aqi:int>" in plan_text


def test_latest_per_city_applies_group_limit_before_shuffle(spark, data_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan(QUERIES["latest_per_city"](spark, data_dir)),
    )


def test_hot_key_is_limited_before_merging_with_stored_series(
    spark, frame, plan, tmp_path, monkeypatch
):
    series = NotificationStores(spark, tmp_path).series
    plans = []
    monkeypatch.setattr(series, "append", lambda rows: plans.append(plan(rows)))
    series.offer(
        frame(
            ENRICHED_SCHEMA, [{"reading_id": n, "city_key": "arden"} for n in range(99)]
        )
    )
    assert (
        re.search(r"WindowGroupLimit .* 50, Partial", plans[0])
        and plans[0].count("Exchange") == 1
    )


def test_comparison_profile_pivot_reuses_request_partitioning(spark, data_dir, plan):
    plan_text = plan(QUERIES["comparison_profile"](spark, data_dir))
    assert (
        plan_text.count("Exchange hashpartitioning(request_id") == 1
        and "Python" not in plan_text
    )


def test_range_query_prunes_date_partitions_and_pushes_down_city_filter(
    spark, frame, plan, tmp_path
):
    stores = Histories(spark, tmp_path)
    store_metrics(
        frame(ENRICHED_SCHEMA, [{"reading_id": 1, "received_at": timestamp_at()}]),
        stores,
    )
    plan_text = plan(
        history_range(stores.metrics.read(), timestamp_at(), "24h", "Arden"),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*record_date#\d+ >= 2025-11-22", plan_text)
    assert re.search(r"PushedFilters: .*EqualTo\(city_key,arden\)", plan_text)


def test_history_range_enriches_only_last_day_of_archive(spark, data_dir, plan):
    plan_text = plan(QUERIES["history_range"](spark, data_dir), "formatted")
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan_text)
    recent_scan, earlier_scan = (scan for scan in scans if "reading_id" in scan[1])
    assert "GreaterThanOrEqual(reading_id," in recent_scan[0]
    assert (
        "LessThan(reading_id," in earlier_scan[0]
        and earlier_scan[1] == "struct<reading_id:bigint,city:string,aqi:int>"
    )


@pytest.mark.parametrize("name", ["update_feed", "newest_records"])
def test_list_queries_enrich_once_and_do_not_shuffle_or_sort_payloads(
    spark, data_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, data_dir), "formatted")
    assert "readings.parquet" not in plan_text and not re.search(
        r"(Exchange|Sort).*\nInput .*payload", plan_text
    )
