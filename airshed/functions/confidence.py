"""Confidence scores for readings, based on plausibility checks and validation against a secondary source."""

from airshed.functions.numbers import finite, round_half_even, round_half_up
from airshed.functions.text import bucketize

# Measures required for a reading to count as complete.
CORE_MEASURES = (
    "aqi",
    "pm25",
    "pm10",
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
)

# Maps each check to its partial score on failure. A check evaluates to null when it does not apply.
PLAUSIBILITY_CHECKS = {
    "aqi BETWEEN 0 AND 500": 0.3,
    f"IF({finite('pm10')} > 0, {finite('pm25')} <= pm10 * 1.1D, NULL)": 0.5,
    f"{finite('temperature')} BETWEEN -40 AND 55": 0.3,
    "humidity BETWEEN 0 AND 100": 0.4,
}

# Validation status by maximum percentage deviation between the sources (inclusive).
AGREEMENT_LEVELS = {15: "MATCH", 40: "MINOR_DEVIATION"}
NOT_VALIDATED = "UNAVAILABLE"


def count_non_null(exprs: list[str] | tuple[str, ...]) -> str:
    """Count the expressions that are not null."""
    return "(" + " + ".join(f"int(({expr}) IS NOT NULL)" for expr in exprs) + ")"


def signal_confidence(fields_present: str, signal_count: str) -> str:
    """Score confidence from 0.45 to 0.85 using the mean of completeness and the applicable plausibility checks."""
    check_scores = " + ".join(
        f"CASE {check} WHEN true THEN 1D WHEN false THEN {failure_score}D ELSE 0D END"
        for check, failure_score in PLAUSIBILITY_CHECKS.items()
    )
    mean = (
        f"({fields_present} / {len(CORE_MEASURES)} + {check_scores}) / {signal_count}"
    )
    return round_half_up(f"0.45D + {mean} * 0.40D", 2)


def source_gap_pct(primary: str, secondary: str) -> str:
    """Return the absolute percentage deviation of `secondary` from `primary`, or null if `primary` is not positive."""
    return f"IF({primary} > 0, abs({primary} - {secondary}) / {primary} * 100, NULL)"


def validation_status(deviation_pct: str) -> str:
    """Classify the agreement between the two sources. A null deviation maps to UNAVAILABLE."""
    return f"coalesce({bucketize(deviation_pct, '<=', AGREEMENT_LEVELS, 'MAJOR_DEVIATION')}, '{NOT_VALIDATED}')"


def agreement_confidence(deviation_pct: str) -> str:
    """Score source agreement from 1 (identical) down to a floor of 0.4. Return null if the deviation is null."""
    confidence = round_half_up(f"greatest(0.4D, 1 - {deviation_pct} / 150)", 2)
    return f"IF({deviation_pct} IS NULL, NULL, {confidence})"


def normalised_confidence(reported: str) -> str:
    """Cap the producer-reported confidence at 1, defaulting to a neutral 0.5 if it is missing or not positive."""
    return f"IF({finite(reported)} > 0, {round_half_even(f'least({reported}, 1D)', 2)}, 0.5D)"
