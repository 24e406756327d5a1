"""Templates and expressions for alert messages and public health recommendations."""

from airshed.functions.numbers import format_decimal
from airshed.functions.scoring import is_urgent
from airshed.functions.text import lookup, format_template

# Template fragments for the alert message.
NORMAL_OPENING = "Conditions normal for {city}. "
BASELINE_CLAUSE = "AQI is {change} baseline"
TREND_CLAUSE = " and {change} recent trend"
ANOMALY_CLAUSE = "; anomaly detected"
CAUSE_SENTENCE = "Primary driver: {primary_driver}."

# Notes on agreement with the secondary source, keyed by validation status.
VALIDATION_NOTES = {
    "MATCH": "OpenAQ confirms strong agreement.",
    "MINOR_DEVIATION": "OpenAQ shows minor deviation from live readings.",
    "MAJOR_DEVIATION": "OpenAQ shows major deviation; confidence reduced.",
}

# Health advice by AQI trend, for urgent, elevated and normal risk.
URGENT_ADVICE = {
    "RISING": (
        "Air quality is dangerously poor and worsening due to {primary_driver}. "
        "Avoid all outdoor activity. Wear N95 mask if you must go out."
    ),
    "FALLING": "Very poor air quality ({primary_driver}) but improving. Stay indoors until AQI drops below 150.",
    "STABLE": "Sustained high pollution ({primary_driver}, AQI {aqi}). Limit outdoor exposure. Keep windows closed.",
}
ELEVATED_ADVICE = {
    "RISING": (
        "Air quality deteriorating ({primary_driver}). "
        "Sensitive groups should head indoors. Others limit outdoor time."
    ),
    "FALLING": "Elevated pollution ({primary_driver}) is improving — conditions should return to normal soon.",
    "STABLE": "Moderately poor air quality ({primary_driver}). Outdoor exercise not recommended for sensitive groups.",
}
NORMAL_ADVICE = {
    "RISING": "Air quality is currently acceptable but trending worse ({primary_driver}). Monitor updates.",
    "FALLING": "Conditions are improving. Good time for outdoor activities.",
    "STABLE": "Air quality is good. Safe for all outdoor activities.",
}


def percent_phrase(
    percent: str, positive_label: str = "above", negative_label: str = "below"
) -> str:
    """Format a signed percentage as a phrase, such as `12.0% above`."""
    magnitude = format_decimal(f"abs({percent})")
    return f"concat({magnitude}, IF({percent} >= 0, '% {positive_label}', '% {negative_label}'))"


def alert_message() -> str:
    """Build a message comparing a reading with its baseline, its recent trend and the secondary source."""
    baseline = format_template(
        BASELINE_CLAUSE, change=percent_phrase("baseline_delta_pct")
    )
    trend = format_template(TREND_CLAUSE, change=percent_phrase("rolling_delta_pct"))
    summary = f"""concat(
        IF(risk_level = 'NORMAL', {format_template(NORMAL_OPENING)}, ''),
        {baseline},
        IF(risk_level != 'NORMAL' AND abs(rolling_delta_pct) > 0.1D, {trend}, ''),
        IF(risk_level != 'NORMAL' AND anomaly, {format_template(ANOMALY_CLAUSE)}, ''),
        '.')"""
    cause = f"IF(primary_driver != 'AQI', {format_template(CAUSE_SENTENCE)}, NULL)"
    return f"concat_ws(' ', {summary}, {cause}, {lookup('validation_status', VALIDATION_NOTES)})"


def recommendation() -> str:
    """Build the health recommendation for a reading's risk level and trend."""
    template = f"""CASE
        WHEN {is_urgent("risk_level")} THEN {lookup("aqi_trend", URGENT_ADVICE)}
        WHEN risk_level = 'ELEVATED' THEN {lookup("aqi_trend", ELEVATED_ADVICE)}
        ELSE {lookup("aqi_trend", NORMAL_ADVICE)}
    END"""
    return f"replace(replace({template}, '{{primary_driver}}', primary_driver), '{{aqi}}', string(aqi))"
