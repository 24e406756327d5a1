"""Transform raw provider responses into readings validated against a secondary source."""

from pyspark.sql import DataFrame

from airshed.functions import confidence
from airshed.functions.numbers import finite
from airshed.functions.text import live_key
from airshed.functions.times import SECOND, micros_between, utc_date
from airshed.plans.asof import as_of_join
from airshed.plans.frames import with_columns, project, aggregate_by
from airshed.plans.screening import validate_rows
from airshed.schemas import (
    PARTICULATE_FIELDS,
    POSITION_FIELDS,
    READING_SCHEMA,
    WEATHER_FIELDS,
)
from airshed.sources.responses import (
    SECONDARY_NUMERIC_FIELDS,
    parse_pollution,
    parse_secondary,
    parse_weather,
)

# Primary provider name and API version recorded on each reading.
SOURCE_NAME = "openweather"
API_VERSION = "2.5"

SECONDARY_MAX_AGE_SECONDS = 300

# Location join keys: the requested coordinates rounded to two decimals (about 1 km).
_LOCATION_KEYS = {
    f"place_{axis}": f"round({finite(axis)}, 2) + 0D" for axis in POSITION_FIELDS
}


def deduplicate_valid_responses(parsed: DataFrame) -> DataFrame:
    """Filter to usable parsed responses and deduplicate by `poll_id`."""
    return parsed.where("usable").drop("usable").dropDuplicates(["poll_id"])


def flatten_weather(polls: DataFrame) -> DataFrame:
    """Return one flattened row per poll with a usable weather response."""
    return deduplicate_valid_responses(parse_weather(polls))


def flatten_pollution(polls: DataFrame) -> DataFrame:
    """Return one flattened row per poll with a usable pollution response, keeping the requested coordinates."""
    return deduplicate_valid_responses(parse_pollution(polls))


def flatten_secondary(fetches: DataFrame) -> DataFrame:
    """Return one flattened row per secondary source fetch, including unusable responses."""
    return parse_secondary(fetches).dropDuplicates(["fetch_id"])


def attach_secondary(
    polls: DataFrame,
    secondary: DataFrame,
    max_age_seconds: int = SECONDARY_MAX_AGE_SECONDS,
) -> DataFrame:
    """As-of join each poll to the id and values of the latest parsed fetch for its location, unless it is stale.

    An empty fetch takes precedence over an older valid one because it reflects the secondary source's current state.
    """
    matched = as_of_join(
        with_columns(polls, **_LOCATION_KEYS),
        project(
            secondary,
            "fetch_id",
            "fetched_at",
            *SECONDARY_NUMERIC_FIELDS,
            **_LOCATION_KEYS,
        ),
        keys=list(_LOCATION_KEYS),
        probe_order=("fetched_at", "poll_id"),
        fact_order=("fetched_at", "fetch_id"),
        name="newest",
    )
    is_fresh = f"{micros_between('newest.fetched_at', 'fetched_at')} < {max_age_seconds * SECOND}"
    secondary_exprs = {
        name: f"IF({is_fresh}, newest.{name}, NULL)"
        for name in ("fetch_id", *SECONDARY_NUMERIC_FIELDS)
    }
    return project(matched, *polls.columns, **secondary_exprs)


def merge_observations(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Join the flattened feeds on `poll_id`, using the weather provider's coordinates and the poll's city and time."""
    return pollution.drop(*POSITION_FIELDS).join(
        project(weather, "poll_id", *POSITION_FIELDS, *WEATHER_FIELDS), "poll_id"
    )


def with_signal_confidence(observations: DataFrame) -> DataFrame:
    """Add a confidence score based only on each observation's completeness and plausibility."""
    with_counts = with_columns(
        observations,
        fields_present=confidence.count_non_null(confidence.CORE_MEASURES),
        signal_count=f"1 + {confidence.count_non_null(list(confidence.PLAUSIBILITY_CHECKS))}",
    )
    return with_columns(
        with_counts,
        signal_confidence=confidence.signal_confidence(
            "fields_present", "signal_count"
        ),
    )


def with_validation(observations: DataFrame) -> DataFrame:
    """Validate particulates against the secondary source. Without it, confidence falls back to `signal_confidence`."""
    deviations = [
        confidence.source_gap_pct(pollutant, f"open_aq_{pollutant}")
        for pollutant in PARTICULATE_FIELDS
    ]
    deviation_sum = " + ".join(f"coalesce({deviation}, 0D)" for deviation in deviations)
    with_deviation = with_columns(
        with_signal_confidence(observations),
        source_deviation_pct=f"try_divide({deviation_sum}, {confidence.count_non_null(deviations)})",
    )
    return with_columns(
        with_deviation,
        validation_status=confidence.validation_status("source_deviation_pct"),
        data_confidence_score=f"coalesce({confidence.agreement_confidence('source_deviation_pct')}, signal_confidence)",
    )


def build_validated_observations(
    weather: DataFrame, pollution: DataFrame, secondary: DataFrame
) -> DataFrame:
    """Build one validated observation per poll from the three flattened feeds."""
    return with_validation(
        merge_observations(weather, attach_secondary(pollution, secondary))
    )


def to_readings(observations: DataFrame) -> DataFrame:
    """Map validated observations to readings, using the poll id as log offset and fetch time as event and arrival time."""
    readings = with_columns(
        observations,
        reading_id="poll_id",
        received_at="fetched_at",
        observed_at="fetched_at",
        source_name=f"'{SOURCE_NAME}'",
        api_version=f"'{API_VERSION}'",
    )
    return project(readings, *READING_SCHEMA)


def validate_polls(parsed_weather: DataFrame, parsed_pollution: DataFrame) -> DataFrame:
    """Return one row per poll in either parsed feed, with each feed's state and a validation `outcome`."""

    def aggregate_by_poll(parsed: DataFrame, feed: str) -> DataFrame:
        return aggregate_by(
            parsed, ["poll_id"], **{feed: "first(struct(city, fetched_at, usable))"}
        )

    def state_expr(feed: str) -> str:
        return f"CASE WHEN {feed} IS NULL THEN 'MISSING' WHEN {feed}.usable THEN 'OK' ELSE 'UNUSABLE' END"

    polls = project(
        aggregate_by_poll(parsed_weather, "weather").join(
            aggregate_by_poll(parsed_pollution, "pollution"), "poll_id", "full"
        ),
        "poll_id",
        city="coalesce(pollution, weather).city",
        fetched_at="coalesce(pollution, weather).fetched_at",
        weather_state=state_expr("weather"),
        pollution_state=state_expr("pollution"),
    )
    rules = {
        f"{feed.upper()}_{error_state}": f"{feed}_state != '{error_state}'"
        for feed in ("weather", "pollution")
        for error_state in ("MISSING", "UNUSABLE")
    }
    return validate_rows(polls, rules)


def poll_outcomes(validated_polls: DataFrame) -> DataFrame:
    """Count polls by date, city, weather state and pollution state."""
    group_keys = [
        f"{utc_date('fetched_at')} AS poll_date",
        f"coalesce({live_key('city')}, '') AS city_key",
    ]
    return aggregate_by(
        validated_polls,
        [*group_keys, "weather_state", "pollution_state"],
        poll_count="count(*)",
    )
