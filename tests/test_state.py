"""Test that stateful streaming matches batch results across micro-batch boundaries and pre-aggregates hot city keys."""

import random
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.operators.alerts import (
    ALERT_INPUT_COLUMNS,
    DECISION_COLUMNS,
    decide_alerts,
)
from airshed.operators.readings import prepare_readings
from airshed.operators.signals import SIGNALS_SCHEMA, with_rolling_signals
from airshed.schemas import ENRICHED_SCHEMA, READING_SCHEMA, select_fields
from airshed.settings import Settings
from airshed.sources.stores import Histories
from airshed.streaming import state
from airshed.streaming.analytics import open_live_signal_table, start_signals
from airshed.streaming.notifications import start_alerts
from tests.support import (
    timestamp_at,
    make_reading,
    collect_tuples,
    generate_messy_readings,
)

COOLDOWN = 3

# Alert state input: (city, risk level, fingerprint, time, is_clean, is_warning).
ALERT_EVENT_STRATEGY = st.tuples(
    st.sampled_from("aab"),
    st.sampled_from([None, "NORMAL", "SEVERE"]),
    st.sampled_from("xxxy"),
    st.integers(0, 12),
    st.sampled_from([False, False, True]),
    st.sampled_from([False, True, True]),
)


def make_alert_batch(first_id: int, events: list[tuple]) -> pa.RecordBatch:
    columns = (
        "city_key",
        "reading_id",
        "risk_level",
        "fingerprint",
        "at",
        "is_urgent",
        "is_clean",
        "is_warning",
    )
    rows = [
        dict(
            zip(
                columns,
                (city, reading_id, risk, fingerprint, time, risk == "SEVERE", *flags),
            )
        )
        for reading_id, (city, risk, fingerprint, time, *flags) in enumerate(
            events, first_id
        )
    ]
    data_types = (
        pa.string(),
        pa.int64(),
        pa.string(),
        pa.string(),
        pa.int64(),
        *[pa.bool_()] * 3,
    )
    return pa.RecordBatch.from_pylist(rows[::-1], pa.schema(zip(columns, data_types)))


def reference_alert_state(events: list[tuple]) -> dict[str, tuple]:
    state_by_city = {}
    for city, risk, fingerprint, time, is_clean, is_warning in events:
        last_risk, *last_alert = state_by_city.get(city, (None, None, 0))
        is_new_alert = fingerprint != last_alert[0] or time - last_alert[1] >= COOLDOWN
        should_alert = is_clean and last_risk == "SEVERE" or is_warning and is_new_alert
        state_by_city[city] = (
            (risk, fingerprint, time) if should_alert else (risk, *last_alert)
        )
    return state_by_city


@given(
    st.lists(
        st.lists(
            st.lists(ALERT_EVENT_STRATEGY, min_size=1, max_size=9),
            min_size=1,
            max_size=3,
        ),
        max_size=3,
    )
)
@settings(max_examples=250, deadline=None, derandomize=True)
def test_alert_state_from_two_steps_per_range_matches_reference(batches):
    state_by_city, seen_events = {}, []
    for ranges in batches:
        steps = []
        for events in ranges:
            steps += state._select_alert_steps(
                iter([make_alert_batch(len(seen_events), events)])
            )
            seen_events += events
        for city, city_pdf in (
            pa.Table.from_batches(steps[::-1]).to_pandas().groupby("city_key")
        ):
            group_state = SimpleNamespace(
                getOption=state_by_city.get(city),
                update=partial(state_by_city.__setitem__, city),
            )
            list(
                state._update_alert_state(
                    (city,), iter([city_pdf]), group_state, COOLDOWN
                )
            )
        assert state_by_city == reference_alert_state(seen_events)


def test_hot_key_range_is_reduced_to_few_rows():
    hot_key_batch = make_alert_batch(
        0, [("a", "SEVERE", "x", n // 1_000, False, True) for n in range(10_000)]
    )
    (steps,) = state._select_alert_steps(iter([hot_key_batch]))
    (last_rows,) = state._take_last_rows_per_city(10, iter([hot_key_batch]))
    assert steps["times"].to_pylist() == [[0], list(range(10))]
    assert last_rows["reading_id"].to_pylist() == list(range(9_990, 10_000))


def test_streaming_signals_match_batch_across_restarts(
    spark, frame, tmp_path, feeder, slice_at
):
    slice_at(64)
    readings = sorted(generate_messy_readings(400), key=lambda row: row["reading_id"])
    config = Settings(window_size=12)
    target = open_live_signal_table(spark, tmp_path / "signals")
    feed = feeder(
        READING_SCHEMA, partial(start_signals, target=target, settings=config)
    )
    for start, end in pairwise([0, 4, 9, 390, 400]):
        feed(readings[start:end])
    expected_df = with_rolling_signals(
        prepare_readings(frame(READING_SCHEMA, readings)), config
    )
    assert collect_tuples(target.read(), *SIGNALS_SCHEMA) == collect_tuples(
        expected_df, *SIGNALS_SCHEMA
    )


def test_streaming_alerts_match_batch_across_restarts(spark, frame, tmp_path, feeder):
    rng = random.Random(5)
    schema = select_fields(ENRICHED_SCHEMA, *ALERT_INPUT_COLUMNS)
    config = Settings(cooldown_seconds=1_500)

    def make_record(reading_id: int) -> dict:
        """Build a random, possibly out-of-order record. One city has a constant fingerprint; the others vary."""
        city = rng.choice(["stuck", "stuck", *"abcdef"])
        aqi, risk = (
            (250, "SEVERE")
            if city == "stuck"
            else rng.choice([(250, "SEVERE")] * 4 + [(None, None), (9, "?")])
        )
        received_at = timestamp_at(minutes=reading_id - rng.choice([0, 0, 40]))
        return {
            **make_reading(
                reading_id, city, aqi, risk_level=risk, received_at=received_at
            ),
            "city_key": city,
        }

    records = [make_record(reading_id) for reading_id in range(600)]
    target = Histories(spark, tmp_path).alerts
    feed = feeder(schema, partial(start_alerts, target=target, settings=config))
    for start, end in pairwise([0, 290, 297, 500, 600]):
        feed(records[start:end])
    assert collect_tuples(target.read(), *DECISION_COLUMNS) == collect_tuples(
        decide_alerts(frame(schema, records), config, keep=())
    )
