"""Test sliced windows, the as-of join and cooldowns against row-by-row Python reference implementations."""

import random
from collections import Counter, defaultdict
from time import perf_counter

import pytest
from pyspark.sql.functions import spark_partition_id

from airshed.operators.alerts import sweep_cooldowns, decide_alerts
from airshed.plans.asof import as_of_join
from airshed.plans.cooldown import apply_cooldowns
from airshed.plans.sequences import (
    RunningAggregate,
    Sequences,
    first_n_per_key,
    skew_join,
    lag_value,
    rolling_aggregate,
)
from tests.support import timestamp_at, collect_tuples

ROW_SCHEMA = {"id": "bigint", "key": "string", "time": "timestamp", "value": "int"}


def generate_skewed_rows(count: int = 400) -> list[tuple]:
    """Generate rows where about half share one hot key and many have a null key.

    Timestamps have frequent ties and sub-millisecond spacing.
    """
    rng = random.Random(3)
    keys = ['it\'s "hot" \\ ${x}'] * 5 + [None] * 2 + ["a", "b", "я"]
    return [
        (
            row_id,
            rng.choice(keys),
            timestamp_at(rng.randint(0, 40) / 4000),
            rng.choice([None, *range(-5, 20)]),
        )
        for row_id in rng.sample(range(-(10**6), 10**6), count)
    ]


@pytest.mark.parametrize(
    ("limit", "keys", "descending"),
    [(1000, ["key"], False), (64, ["key"], False), (8, ["key"], True), (40, [], True)],
)
def test_window_results_are_independent_of_slicing(
    frame, slice_at, limit, keys, descending
):
    slice_at(limit)
    rows = generate_skewed_rows()
    df = frame(ROW_SCHEMA, rows)
    sequences = Sequences.of(df, keys, ["time", "id"])
    assert sequences.is_sliced == (limit < len(rows))
    sequences = sequences.reversed() if descending else sequences

    values_by_key = defaultdict(list)
    expected_lookback = []
    expected_running = []
    for row_id, key, _, value in sorted(
        rows, key=lambda row: (row[2], row[0]), reverse=descending
    ):
        values = values_by_key[key if keys else None]
        earlier_max = max((v for v in values if v is not None), default=None)
        values.append(value)
        window_values = [v for v in values[-7:] if v is not None]
        expected_lookback.append(
            (
                row_id,
                values[-4] if len(values) > 3 else None,
                sum(window_values) if window_values else None,
            )
        )
        expected_running.append((row_id, len(values), earlier_max))

    lookback_df = sequences.look_back(
        df, third=lag_value("value", 3), recent=rolling_aggregate("sum", "value", 7)
    )
    assert collect_tuples(lookback_df, "id", "third", "recent") == sorted(
        expected_lookback
    )
    running_df = sequences.running(
        df,
        place=RunningAggregate("sum", "1"),
        earlier_max=RunningAggregate("max", "value", inclusive=False),
    )
    assert collect_tuples(running_df, "id", "place", "earlier_max") == sorted(
        expected_running
    )


def test_hot_key_is_distributed_across_partitions(spark, slice_at):
    slice_at(2_000)
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 1000) AS key")
    numbered_df = Sequences.of(df, ["key"], ["id"]).number(df, "place")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_tuples(
            numbered_df.withColumn("task", spark_partition_id()).where("key = -1"),
            "place",
            "task",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row_number for row_number, _ in actual] == list(range(1, 20_001))
    assert (
        max(Counter(partition_id for _, partition_id in actual).values())
        < len(actual) / 3
    )


def test_many_small_keys_are_not_sliced(spark, slice_at):
    slice_at(2_000)
    assert not Sequences.of(
        spark.range(60_000).selectExpr("id", "id % 200 AS key"), ["key"], ["id"]
    ).is_sliced


def test_limit_above_pushdown_threshold_uses_slices(spark, slice_at):
    slice_at(500)
    df = spark.range(3_000).selectExpr("id", "0 AS key")
    latest_df = first_n_per_key(df, ["key"], ["id"], 1_500, "place", descending=True)
    assert collect_tuples(latest_df, "place", "id") == [
        (row_number, 3_000 - row_number) for row_number in range(1, 1_501)
    ]


@pytest.mark.parametrize("limit", [1000, 32])
def test_as_of_join_matches_latest_fact_at_or_before_probe_time(frame, slice_at, limit):
    slice_at(limit)
    rows = generate_skewed_rows(300)
    probes, facts = rows[:200], rows[200:]
    joined_df = as_of_join(
        frame(ROW_SCHEMA, probes),
        frame(ROW_SCHEMA, facts),
        ["key"],
        ("time", "id"),
        ("time", "id"),
        "fact",
    )

    def get_latest_fact_id(key, time):
        candidates = [
            (t, fact_id)
            for fact_id, k, t, _ in facts
            if key is not None and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = sorted(
        (probe_id, get_latest_fact_id(key, time)) for probe_id, key, time, _ in probes
    )
    assert collect_tuples(joined_df.selectExpr("id", "fact.id AS fact_id")) == expected


@pytest.mark.parametrize("limit", [1000, 40])
def test_cooldown_matches_row_by_row_reference(frame, slice_at, limit):
    """Cover out-of-order timestamps and a key that repeats one fingerprint for far more rows than the slice limit."""
    slice_at(limit)
    rng = random.Random(4)
    rows = []
    for row_id in range(360):
        key = rng.choice(["stuck", "stuck", "busy", "quiet"])
        state = (
            "same"
            if key == "stuck" and row_id > 20
            else rng.choice(["same"] * 6 + ["other"])
        )
        time = timestamp_at(row_id * 10 + rng.choice([0, 0, 0, -200, 150]))
        rows.append((row_id, key, time, state, key != "stuck" and row_id % 17 == 0))
    df = frame(
        {
            "id": "bigint",
            "key": "string",
            "time": "timestamp",
            "state": "string",
            "urgent": "boolean",
        },
        rows,
    )

    expected, last_emitted = [], {}
    for cooldown in (500, 1200):
        for row_id, key, time, state, urgent in rows:
            last_state, last_time = last_emitted.get((cooldown, key), (None, None))
            if (
                urgent
                or state != last_state
                or (time - last_time).total_seconds() >= cooldown
            ):
                last_emitted[cooldown, key] = state, time
                expected.append((cooldown, row_id))

    sequences = Sequences.of(df, ["key"], ["id"])
    emitted_df = apply_cooldowns(
        df, sequences, [500, 1200], time="time", fingerprint="state", forced="urgent"
    )
    assert collect_tuples(emitted_df, "cooldown_seconds", "id") == expected


def test_alert_cooldown_scales_to_long_runs_of_identical_fingerprints(spark):
    row_count, cooldowns = 200_000, (60, 600, 21_600)
    constant_state_df = spark.range(row_count).selectExpr(
        "id AS reading_id",
        "'arden' AS city_key",
        "timestamp_seconds(50 * id + id * id % 70) AS received_at",
        "250 AS aqi",
        "250 AS previous_aqi",
        "'SEVERE' AS risk_level",
        "false AS anomaly",
        "'STABLE' AS aqi_trend",
        "0D AS aqi_deviation_percent",
    )
    expected_alerts = defaultdict(list)
    last_emitted_at = {}
    for cooldown in cooldowns:
        for row_id in range(row_count):
            if (time := 50 * row_id + row_id * row_id % 70) - last_emitted_at.get(
                cooldown, -cooldown
            ) >= cooldown:
                last_emitted_at[cooldown] = time
                expected_alerts[cooldown].append((row_id,))

    start_time = perf_counter()
    assert (
        collect_tuples(decide_alerts(constant_state_df, keep=()), "reading_id")
        == expected_alerts[600]
    )
    emitted_counts = collect_tuples(
        sweep_cooldowns(constant_state_df, cooldowns),
        "cooldown_seconds",
        "emitted_count",
    )
    assert emitted_counts == [
        (cooldown, len(expected_alerts[cooldown])) for cooldown in cooldowns
    ]
    assert perf_counter() - start_time < 120


def test_skew_join_distributes_hot_key_across_partitions(spark, slice_at):
    slice_at(2_000)
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, 7, id % 1000) AS key")
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for conf_key, value in conf_overrides.items():
        spark.conf.set(conf_key, value)
    try:
        joined_df = skew_join(
            df,
            spark.range(500).selectExpr("id AS key", "-id AS value"),
            ["key"],
            "id",
            "left",
        )
        actual = collect_tuples(
            joined_df.withColumn("task", spark_partition_id()), "key", "value", "task"
        )
    finally:
        for conf_key in conf_overrides:
            spark.conf.unset(conf_key)
    assert len(actual) == 60_000 and all(
        value == (-key if key < 500 else None) for key, value, _ in actual
    )
    assert (
        max(
            Counter(
                partition_id for key, _, partition_id in actual if key == 7
            ).values()
        )
        < 20_000 / 3
    )
