"""Health scores, risk levels and display categories derived from a reading's finite measures."""

from airshed.functions.numbers import finite
from airshed.functions.text import bucketize, literal, is_in

# Health score penalty applied when a measure exceeds each threshold.
PENALTIES = {
    "aqi": {50: 10.0, 100: 20.0, 150: 30.0, 200: 45.0, 300: 60.0},
    "pm25": {35: 10.0, 60: 20.0},
    "temperature": {35: 5.0},
    "humidity": {80: 5.0},
}

# Each stress factor's label, measure column and reference value for normalisation.
STRESS_FACTORS = (
    ("AQI", "aqi", 300),
    ("PM2.5", "pm25", 100),
    ("temperature", "temperature", 50),
    ("humidity", "humidity", 100),
)

# Exclusive lower AQI bound for each risk level.
ELEVATED_AQI = 100
HIGH_RISK_AQI = 150
SEVERE_AQI = 200
RISK_LEVELS = {
    ELEVATED_AQI: "ELEVATED",
    HIGH_RISK_AQI: "HIGH_RISK",
    SEVERE_AQI: "SEVERE",
}
URGENT_LEVELS = ("HIGH_RISK", "SEVERE")

# Map legend categories, keyed by inclusive upper AQI bound.
AQI_CATEGORIES = {
    50: "Good",
    100: "Moderate",
    150: "Unhealthy-S",
    200: "Unhealthy",
    300: "Very Unhealthy",
}

# Health score labels, keyed by inclusive lower bound.
SCORE_BANDS = {
    75: "Excellent conditions",
    50: "Good conditions, keep monitoring",
    25: "Elevated stress, precautions advised",
}


def penalty(measure: str) -> str:
    """Return the health score penalty for a measure, or 0 if the measure is null."""
    return f"coalesce({bucketize(measure, '>', PENALTIES[measure], 0.0)}, 0D)"


def dominant_stress_factor() -> str:
    """Return the label of the stress factor with the highest normalised value. Ties go to the one listed first."""
    ratios = ", ".join(
        f"greatest({measure}, 0) / {reference}"
        for _, measure, reference in STRESS_FACTORS
    )
    labels = ", ".join(literal(label) for label, _, _ in STRESS_FACTORS)
    return f"element_at(array({labels}), int(array_position(array({ratios}), array_max(array({ratios})))))"


def risk_level(aqi: str) -> str:
    return bucketize(aqi, ">", RISK_LEVELS, "NORMAL")


def is_urgent(level: str) -> str:
    return is_in(level, URGENT_LEVELS)


def aqi_category(aqi: str) -> str:
    return bucketize(aqi, "<=", AQI_CATEGORIES, "Hazardous")


def score_band(score: str) -> str:
    return bucketize(
        f"coalesce({finite(score)}, 0)",
        ">=",
        SCORE_BANDS,
        "Critical conditions, avoid exposure",
    )
