"""Alert rules for enriched readings, and the records, feed messages and incidents derived from the alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions import json
from airshed.functions.scoring import HIGH_RISK_AQI, SEVERE_AQI, is_urgent, risk_level
from airshed.functions.text import lookup, format_template
from airshed.functions.times import seconds_between
from airshed.operators.enrichment import with_record_time
from airshed.operators.readings import build_arrival_order
from airshed.plans.cooldown import apply_cooldowns
from airshed.plans.frames import (
    with_columns,
    with_columns_no_pushdown,
    project,
    union_by_name,
    aggregate_by,
)
from airshed.plans.sequences import RunningAggregate, Sequences, lag_value
from airshed.schemas import ALERT_RECORD_SCHEMA
from airshed.settings import DEFAULTS, Settings
from airshed.sources.messages import enriched_payload

# A recovery is a drop in AQI from an urgent level directly to below this threshold.
RECOVERY_AQI = 120
IS_CLEAN = f"coalesce(aqi, 0) < {RECOVERY_AQI}"

# Rules are evaluated in order; the first match determines the alert type.
ALERT_RULES = {
    "RECOVERY": "recovered",
    "ANOMALY": "anomaly",
    "ESCALATION": f"aqi > {SEVERE_AQI}",
    "UPDATE": f"aqi > {HIGH_RISK_AQI} AND aqi_deviation_percent > 20",
}

# True if a reading matches any rule other than RECOVERY, the only one that needs the previous reading.
IS_WARNING = (
    "("
    + " OR ".join(
        rule for alert_type, rule in ALERT_RULES.items() if alert_type != "RECOVERY"
    )
    + ") IS TRUE"
)

# Deduplication key: alerts with the same fingerprint are considered duplicates.
FINGERPRINT = """concat_ws('|',
    coalesce(risk_level, 'null'),
    string(floor(coalesce(aqi_deviation_percent, 0) + 0.5D)),
    coalesce(aqi_trend, 'null'),
    string(anomaly IS TRUE))"""

# State and message template by alert type. Other types are NEW and use the reading's own message.
ALERT_STATES = {"ESCALATION": "ESCALATED", "RECOVERY": "RESOLVED"}
RECOVERY_MESSAGE = (
    "Recovery: {city} returned to normal conditions (AQI {aqi}, score {score})."
)
ESCALATION_MESSAGE = "Escalation: {message}"
FALLBACK_MESSAGE = "Environmental update for {city}."

DECISION_COLUMNS = (
    "reading_id",
    "city_key",
    "received_at",
    "alert_type",
    "fingerprint",
)

# Reading columns that `build_alert_records` requires in addition to `DECISION_COLUMNS`.
RECORD_INPUT_COLUMNS = (
    "city",
    "observed_at",
    "risk_level",
    "aqi",
    "health_score",
    "primary_driver",
    "alert_message",
)

# All enriched columns that alerting reads.
RULE_INPUT_COLUMNS = (
    "reading_id",
    "city_key",
    "received_at",
    "anomaly",
    "aqi_trend",
    "aqi_deviation_percent",
)
ALERT_INPUT_COLUMNS = (*RULE_INPUT_COLUMNS, *RECORD_INPUT_COLUMNS)

FEED_SCHEMA = {
    "reading_id": "bigint",
    "message_type": "string",
    "city_key": "string",
    "city": "string",
    "sent_at_ms": "bigint",
    "payload": "string",
}


def with_risk_transitions(
    readings: DataFrame, arrival: Sequences | None = None
) -> DataFrame:
    """Add `previous_risk` (NORMAL for a city's first reading) and the `recovered` flag.

    Reuses `previous_aqi` from enrichment when it is present, which avoids a second sort.
    """
    if "previous_aqi" in readings.columns:
        lagged = with_columns(readings, _before=risk_level("previous_aqi"))
    else:
        lagged = (arrival or build_arrival_order(readings)).look_back(
            readings, _before=lag_value("risk_level")
        )
    return with_columns(
        lagged,
        previous_risk="coalesce(_before, 'NORMAL')",
        recovered=f"{IS_CLEAN} AND {is_urgent('_before')} IS TRUE",
    ).drop("_before")


def find_alert_candidates(
    enriched: DataFrame, arrival: Sequences | None = None
) -> DataFrame:
    """Return the readings that match an alert rule, with `alert_type` and `fingerprint`, before suppression."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{alert_type}'"
        for alert_type, condition in ALERT_RULES.items()
    )
    classified = with_columns_no_pushdown(
        with_risk_transitions(enriched, arrival), alert_type=f"CASE {when_clauses} END"
    )
    return with_columns(
        classified.where("alert_type IS NOT NULL"), fingerprint=FINGERPRINT
    )


def suppress_duplicate_alerts(
    candidates: DataFrame, arrival: Sequences, cooldowns: Sequence[int]
) -> DataFrame:
    """Return the candidates emitted under each cooldown, measured in arrival time. Recoveries are never suppressed."""
    return apply_cooldowns(
        candidates,
        arrival,
        cooldowns,
        time="received_at",
        fingerprint="fingerprint",
        forced="alert_type = 'RECOVERY'",
    )


def decide_alerts(
    enriched: DataFrame,
    settings: Settings = DEFAULTS,
    arrival: Sequences | None = None,
    keep: Sequence[str] = RECORD_INPUT_COLUMNS,
) -> DataFrame:
    """Return one row per emitted alert, with `DECISION_COLUMNS` and the reading columns listed in `keep`."""
    arrival = arrival or build_arrival_order(enriched)
    candidates = project(
        find_alert_candidates(enriched, arrival), *DECISION_COLUMNS, *keep
    )
    return project(
        suppress_duplicate_alerts(candidates, arrival, [settings.cooldown_seconds]),
        *DECISION_COLUMNS,
        *keep,
    )


def build_alert_records(decisions: DataFrame) -> DataFrame:
    """Add the alert ID, record time, state and message. The ID derives from the reading, so it is stable across reruns."""
    base_message = f"coalesce(alert_message, {format_template(FALLBACK_MESSAGE)})"
    score = "format_string('%.1f', coalesce(health_score, 0D))"
    return with_columns(
        with_record_time(decisions),
        alert_id="sha2(concat(string(reading_id), '|', city_key), 256)",
        alert_state=lookup("alert_type", ALERT_STATES, default="'NEW'"),
        message=f"""CASE alert_type
            WHEN 'RECOVERY' THEN {format_template(RECOVERY_MESSAGE, aqi="coalesce(aqi, 0)", score=score)}
            WHEN 'ESCALATION' THEN {format_template(ESCALATION_MESSAGE, message=base_message)}
            ELSE {base_message}
        END""",
    )


def build_feed_messages(
    enriched: DataFrame, alerts: DataFrame, arrival: Sequences | None = None
) -> DataFrame:
    """Build the dashboard feed (`FEED_SCHEMA`): one update per enriched reading and one message per alert record.

    If `arrival` is given, also add `city_position`, ordering each alert just before the update for the same reading.
    Payloads are serialised last to keep JSON out of the sort.
    """
    records = union_by_name(
        with_columns(enriched, message_type="'update'"),
        with_columns(alerts, message_type="'alert'"),
    )
    if arrival:
        records = arrival.then_by("message_type").number(records, "city_position")
    payload = f"IF(message_type = 'update', {enriched_payload(enriched)}, {json.to_payload(ALERT_RECORD_SCHEMA)})"
    messages = with_columns(
        records, sent_at_ms="unix_millis(received_at)", payload=payload
    )
    return project(messages, *FEED_SCHEMA, *(["city_position"] if arrival else []))


def alert_incidents(
    decisions: DataFrame, arrival: Sequences | None = None
) -> DataFrame:
    """Group each city's alerts into incidents, each running from the first warning to the next recovery, if any."""
    arrival = arrival or build_arrival_order(decisions)
    alerts = arrival.settled(with_columns(decisions, warns="alert_type != 'RECOVERY'"))
    incidents = aggregate_by(
        arrival.running(
            alerts,
            last_recovery=RunningAggregate(
                "max", "IF(warns, NULL, reading_id)", inclusive=False
            ),
        ),
        ["city_key", "last_recovery"],
        first_reading_id="min(reading_id)",
        opened_at="min_by(received_at, reading_id)",
        resolved_at="max(IF(warns, NULL, received_at))",
        alert_count="count_if(warns)",
        escalation_count="count_if(alert_type = 'ESCALATION')",
        peak_aqi="max(IF(warns, aqi, NULL))",
    )
    return project(
        with_columns(
            incidents.where("alert_count > 0"),
            duration_seconds=seconds_between("opened_at", "resolved_at"),
        ),
        "first_reading_id",
        "city_key",
        "opened_at",
        "resolved_at",
        "duration_seconds",
        "alert_count",
        "escalation_count",
        "peak_aqi",
    )


def sweep_cooldowns(
    enriched: DataFrame,
    cooldowns: Sequence[int] = (60, 300, 600, 3600, 21600),
    arrival: Sequences | None = None,
) -> DataFrame:
    """Count the candidates per city that would be emitted and suppressed under each cooldown (in seconds)."""
    arrival = arrival or build_arrival_order(enriched)
    candidates = arrival.settled(
        project(find_alert_candidates(enriched, arrival), *DECISION_COLUMNS)
    )
    emitted = suppress_duplicate_alerts(candidates, arrival, cooldowns)
    counts = aggregate_by(
        emitted, ["cooldown_seconds", "city_key"], emitted_count="count(*)"
    ).join(
        aggregate_by(candidates, ["city_key"], candidate_count="count(*)"), "city_key"
    )
    return project(
        counts,
        "cooldown_seconds",
        "city_key",
        "candidate_count",
        "emitted_count",
        suppressed_count="candidate_count - emitted_count",
    )
