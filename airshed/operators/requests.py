"""Batch processing of lookup, search and time-range requests."""

from pyspark.sql import DataFrame

from airshed.functions.text import is_blank, live_key, lookup
from airshed.functions.times import EVENT_TIME, HOUR
from airshed.operators.histories import DEFAULT_RANGE_HOURS, RANGE_HOURS
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by
from airshed.plans.sequences import RunningAggregate, Sequences, skew_join
from airshed.plans.substrings import substring_join


def prepare_lookup_requests(requests: DataFrame) -> DataFrame:
    """Select lookup requests and add a case-insensitive `city_key`. Only baseline requests have whitespace trimmed."""
    return with_columns(
        requests.where("endpoint IN ('latest', 'baseline')"),
        city_key=f"IF(endpoint = 'baseline', {live_key('city_text')}, lower(city_text))",
    )


def lookup_cities(
    requests: DataFrame, latest: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return the city's current values for `latest` requests and its averages for `baseline` requests."""
    measures = ("aqi", "pm25", "pm10")
    lookup_table = union_by_name(
        project(
            latest,
            "city_key",
            "city",
            endpoint="'latest'",
            **{m: f"double({m})" for m in measures},
        ),
        project(
            baselines,
            "city_key",
            "city",
            endpoint="'baseline'",
            **{m: f"average_{m}" for m in measures},
        ),
    )
    joined = skew_join(
        prepare_lookup_requests(requests),
        lookup_table,
        ["endpoint", "city_key"],
        "request_id",
        "left",
    )
    return project(
        joined, "request_id", "endpoint", "city IS NOT NULL AS found", "city", *measures
    )


def search_cities(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the substring match count and first match among the distinct city keys for each search request.

    Blank text matches all cities. Search terms are deduplicated, so each is evaluated only once.
    """
    search_term = f"IF({is_blank('city_text')}, '', lower(city_text))"
    searches = project(
        requests.where("endpoint = 'search'"), "request_id", text=search_term
    )
    names = project(cities, name="city_key")
    matches = union_by_name(
        substring_join(searches.select("text").distinct(), names),
        with_columns(names, text="''"),
    )
    match_stats = aggregate_by(
        matches, ["text"], matches="count(*)", first_match="min(name)"
    )
    return searches.join(match_stats, "text", "left").selectExpr(
        "request_id", "coalesce(matches, 0) AS match_count", "first_match"
    )


def summarise_range_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the count, mean AQI and latest id of the prepared readings in each `range` request's city and period.

    To avoid a range join, the start and end of each period are unioned into the city's timeline. Counts and sums
    are then the difference between the running totals at those two boundaries.
    """
    periods = project(
        requests.where("endpoint = 'range'"),
        id="request_id",
        city_key="lower(city_text)",
        range_hours=lookup(
            "lower(time_range)", RANGE_HOURS, default=str(DEFAULT_RANGE_HOURS)
        ),
        until="unix_micros(requested_at)",
    )
    # Timestamp ties sort as start (side -1), reading (0), end (1), which makes both bounds inclusive.
    timeline = union_by_name(
        periods.selectExpr(
            "*",
            f"stack(2, until - range_hours * {HOUR}, -1, until, 1) AS (micros, side)",
        ),
        project(
            readings,
            "city_key",
            "aqi",
            id="reading_id",
            micros=f"unix_micros({EVENT_TIME})",
            side="0",
        ),
    )
    running_totals = Sequences.of(
        timeline, ["city_key"], ["micros", "side", "id"]
    ).running(
        timeline,
        seen=RunningAggregate("sum", "IF(side = 0, 1, 0)"),
        aqi_total=RunningAggregate("sum", "coalesce(aqi, 0)"),
        newest=RunningAggregate("max", "IF(side = 0, struct(micros, id), NULL)"),
    )
    return aggregate_by(
        running_totals.where("side != 0"),
        ["id AS request_id", "range_hours"],
        reading_count="sum(side * seen)",
        avg_aqi="try_divide(sum(side * aqi_total), sum(side * seen))",
        newest_reading_id="IF(sum(side * seen) > 0, max(newest).id, NULL)",
    )
