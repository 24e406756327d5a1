"""Per-city state carried across micro-batches in Spark's state store.

Both operators add the state at the start of a micro-batch to the stream, as rows with ids at or below `STATE_ROW_ID`
and only for the cities in that batch. The readings themselves bypass the stateful operator. It receives only the few
rows that determine the next state, so a hot city with a third of a batch costs its task little more than any other.
"""

import json
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airshed.functions.scoring import URGENT_LEVELS, is_urgent
from airshed.functions.times import SECOND
from airshed.operators.alerts import FINGERPRINT, IS_CLEAN, IS_WARNING
from airshed.plans.frames import project, union_by_name
from airshed.settings import DEFAULTS, Settings

# Pickle this module by value, so executors need the third-party packages but not airshed itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel id that sorts before every real reading id.
STATE_ROW_ID = f"{-(2**62)}L"
IS_NEW_READING = f"reading_id > {STATE_ROW_ID}"

_WINDOW_STATE_SCHEMA = "aqis array<int>"
_ALERT_STATE_SCHEMA = "risk_level string, fingerprint string, alerted_at bigint"
_ALERT_STEP_SCHEMA = """city_key string, reading_id bigint, fingerprint string, times array<bigint>,
    is_clean boolean, is_warning boolean, is_sure boolean, last_risk string"""


def with_city_windows(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add state rows with each city's previous `window_size` AQI values to a stream of prepared readings."""
    size = settings.window_size
    aqis = readings.select("city_key", "reading_id", "aqi")
    latest_aqis = aqis.mapInArrow(partial(_take_last_rows_per_city, size), aqis.schema)
    windows = _apply_keyed_state(
        latest_aqis,
        lambda key, chunks, state: _update_window_state(key, chunks, state, size),
        _WINDOW_STATE_SCHEMA,
    )
    state_rows = windows.selectExpr(
        "city_key", "posexplode(reverse(aqis)) AS (age, aqi)"
    )
    return union_by_name(
        readings,
        project(state_rows, "city_key", "aqi", reading_id=f"{STATE_ROW_ID} - age"),
    )


def with_alert_state(
    enriched: DataFrame, settings: Settings = DEFAULTS, is_expensive: bool = False
) -> DataFrame:
    """Add a state row with each city's previous `risk_level` to a stream of enriched readings.

    The state row also holds the `fingerprint` and `received_at` of the city's last alert, if any. To compute the next
    state, each batch is range-partitioned by city and id, and each partition is reduced to at most two steps per city.

    Spark samples the range bounds in a separate pass. With `is_expensive`, the stream is shuffled first, so that
    sampling reads the shuffle output instead of recomputing the input.
    """
    cooldown = settings.cooldown_seconds * SECOND
    flagged = project(
        enriched.repartition("reading_id") if is_expensive else enriched,
        "city_key",
        "reading_id",
        "risk_level",
        fingerprint=FINGERPRINT,
        at="unix_micros(received_at)",
        is_urgent=f"{is_urgent('risk_level')} IS TRUE",
        is_clean=IS_CLEAN,
        is_warning=IS_WARNING,
    )
    steps = flagged.repartitionByRange("city_key", "reading_id").mapInArrow(
        _select_alert_steps, _ALERT_STEP_SCHEMA
    )
    # Use one JSON column: Spark converts each column to pandas per city, which costs far more than applying the steps.
    encoded_steps = project(
        steps, "city_key", step="to_json(struct(*), map('ignoreNullFields', 'false'))"
    )
    previous_state = _apply_keyed_state(
        encoded_steps,
        lambda key, chunks, state: _update_alert_state(
            key, map(_decode_steps, chunks), state, cooldown
        ),
        _ALERT_STATE_SCHEMA,
    )
    last_alert = {
        "reading_id": STATE_ROW_ID,
        "received_at": "timestamp_micros(alerted_at)",
    }
    return union_by_name(
        enriched,
        project(previous_state, "city_key", "risk_level", "fingerprint", **last_alert),
    )


def _apply_keyed_state(df: DataFrame, update_fn, state_schema: str) -> DataFrame:
    """Update each city's state with `update_fn` and return the state from before the update. State never times out."""
    grouped = df.groupBy("city_key")
    return grouped.applyInPandasWithState(
        update_fn,
        f"city_key string, {state_schema}",
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _sort_by_city_and_id(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the table sorted by city and id, along with a zero-based city code for each row."""
    table = table.sort_by([("city_key", "ascending"), ("reading_id", "ascending")])
    return table, _dictionary_encode(table["city_key"])


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().dictionary_encode().indices.to_numpy()


def _take_last_rows_per_city(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table, city_codes = _sort_by_city_and_id(pa.table(batch))
        yield from table.filter(
            city_codes != np.append(city_codes, [-1] * size)[size:]
        ).to_batches()


def _update_window_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, size: int
) -> Iterator[pd.DataFrame]:
    (previous_aqis,), latest_readings = state.getOption or ([],), []
    for chunk in chunks:
        latest_readings = sorted(
            [
                *latest_readings,
                *zip(chunk["reading_id"].tolist(), chunk["aqi"].tolist()),
            ]
        )[-size:]
    state.update(([*previous_aqis, *(aqi for _, aqi in latest_readings)][-size:],))
    if previous_aqis:
        yield pd.DataFrame([(*key, previous_aqis)], columns=["city_key", "aqis"])


def _select_alert_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to each city's first reading and the last run of identical alert candidates after it.

    The first reading may be a recovery, depending on what precedes the partition. Among the later candidates, a
    recovery or a fingerprint change always raises an alert (`is_sure`), so earlier candidates can be dropped. Within a
    run, only a timestamp that advances the running maximum can end a cooldown, so only those are kept in `times`.
    """
    if not (batches := list(batches)):
        return
    table, city_codes = _sort_by_city_and_id(pa.Table.from_batches(batches))
    timestamps, is_urgent, is_clean, is_warning = (
        table[name].to_numpy() for name in table.column_names[-4:]
    )
    is_first = np.diff(city_codes, prepend=-1) != 0
    is_recovery = is_clean & np.roll(is_urgent, 1) & ~is_first

    candidates = np.flatnonzero((is_warning | is_recovery) & ~is_first)
    is_same_city = np.diff(city_codes[candidates], prepend=-1) == 0
    must_alert = is_recovery.copy()
    must_alert[candidates] |= is_same_city & (
        np.diff(_dictionary_encode(table["fingerprint"])[candidates], prepend=-1) != 0
    )
    run_starts = np.flatnonzero(must_alert[candidates] | ~is_same_city)
    is_last_run = np.diff(city_codes[candidates[run_starts]], append=-1) != 0
    run_ends = np.append(run_starts, len(candidates))[1:]
    runs = [
        *np.flatnonzero(is_first)[:, None],
        *(
            candidates[start:end]
            for start, end in zip(run_starts[is_last_run], run_ends[is_last_run])
        ),
    ]

    first_indices = np.array([run[0] for run in runs])
    steps = {
        name: table[name].take(first_indices)
        for name in ("city_key", "reading_id", "fingerprint")
    } | {
        "times": [np.unique(np.maximum.accumulate(timestamps[run])) for run in runs],
        "is_clean": (is_clean & is_first)[first_indices],
        "is_warning": is_warning[first_indices],
        "is_sure": must_alert[first_indices],
        "last_risk": table["risk_level"].take(
            np.searchsorted(city_codes, city_codes[first_indices], side="right") - 1
        ),
    }
    yield from pa.table(steps).to_batches()


def _decode_steps(chunk: pd.DataFrame) -> list[list]:
    return [list(json.loads(step).values()) for step in chunk["step"]]


def _update_alert_state(
    key: tuple, chunks: Iterable[ArrayLike], state: GroupState, cooldown: int
) -> Iterator[pd.DataFrame]:
    previous_state = state.getOption
    risk, fingerprint, alerted_at = previous_state or (None, None, 0)
    steps = sorted(
        (step[1:] for chunk in chunks for step in np.asarray(chunk, object)),
        key=lambda step: step[0],
    )
    for (
        _,
        new_fingerprint,
        timestamps,
        is_clean,
        is_warning,
        must_alert,
        last_risk,
    ) in steps:
        timestamps = np.asarray(timestamps)
        must_alert = (
            must_alert
            or is_clean
            and risk in URGENT_LEVELS
            or is_warning
            and new_fingerprint != fingerprint
        )
        if must_alert:
            fingerprint = new_fingerprint
            alerted_at = timestamps[0]
        while (must_alert or is_warning) and alerted_at + cooldown <= timestamps[-1]:
            alerted_at = timestamps[np.searchsorted(timestamps, alerted_at + cooldown)]
        risk = last_risk
    state.update((risk, fingerprint, int(alerted_at)))
    if previous_state:
        yield pd.DataFrame(
            [(*key, *previous_state)],
            None,
            ["city_key", "risk_level", "fingerprint", "alerted_at"],
            object,
        )
