"""Network-wide snapshot metrics and reports, computed from the latest scored reading per city."""

from pyspark.sql import DataFrame

from airshed.functions import numbers
from airshed.functions.numbers import round_half_even
from airshed.functions.scoring import is_urgent
from airshed.functions.text import format_template
from airshed.plans.frames import with_columns, project, aggregate_by
from airshed.plans.sequences import Sequences, first_n_per_key
from airshed.plans.tiles import tiled_join
from airshed.schemas import (
    ENRICHED_SCHEMA,
    NETWORK_STATS_FIELDS,
    REPORT_SCHEMA,
    REPORT_CITY_SCHEMA,
    REPORT_HEADER_SCHEMA,
    select_fields,
)
from airshed.settings import DEFAULTS, Settings

# Per-city fields required by the network views.
SNAPSHOT_SCHEMA = {
    **select_fields(
        ENRICHED_SCHEMA,
        "city_key",
        "reading_id",
        "received_at",
        "city",
        "aqi",
        "pm25",
        "health_score",
    ),
    **select_fields(
        ENRICHED_SCHEMA, "risk_level", "aqi_trend", "anomaly", "data_confidence_score"
    ),
    "momentum": "bigint",
}

# The city with the lowest health score ranks first.
RANK_ORDER = ("health_score", "city_key")

# A city counts as moving when its absolute momentum exceeds this threshold, in AQI points.
MOVING_THRESHOLD = 10
_MOVEMENT_EXPRS = {
    "direction": "IF(momentum > 0, 'BOTH_RISING', 'BOTH_FALLING')",
    "delta": "momentum",
}

IS_REGIONAL_EVENT = "(anomalous_count >= 2 OR high_risk_count >= 3)"

TREND_CONSENSUS = """CASE
    WHEN rising_count > city_count * 0.6 THEN 'MOSTLY_RISING'
    WHEN falling_count > city_count * 0.6 THEN 'MOSTLY_FALLING'
    ELSE 'MIXED'
END"""

# Templates for the report summary.
EXTREMES_TEMPLATE = (
    "{worst_city} is under the most stress (score {worst_score}), "
    "while {best_city} leads (score {best_score}). Gap: {gap} points."
)
EVENT_TEMPLATE = "Regional pollution event detected across {names}."
PAIR_TEMPLATE = (
    "Pollution in {pair.city1} and {pair.city2} is moving together ({pair.direction})."
)
TREND_TEMPLATE = "Network trend: {trend_consensus}. AQI spread: {spread} (std dev)."


def rank_cities(latest: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add `city_rank` (1 is the lowest health score), breaking ties by key. Pass `row_count` to skip a count."""
    return Sequences.of(latest, [], RANK_ORDER, row_count).number(latest, "city_rank")


def spotlight_cities(latest: DataFrame) -> DataFrame:
    """Select the city with the lowest health score and the falling-AQI city with the lowest signed baseline deviation."""
    city_columns = "city_key, city, aqi, health_score, risk_level, aqi_trend, aqi_deviation_percent"

    def min_city_expr(metric: str, condition: str) -> str:
        return f"min(IF({condition}, struct({metric}, struct({city_columns}) AS city), NULL)).city"

    spotlights = aggregate_by(
        latest,
        top_risk=min_city_expr("health_score", "health_score IS NOT NULL"),
        most_improved=min_city_expr(
            "aqi_deviation_percent",
            "aqi_trend = 'FALLING' AND aqi_deviation_percent IS NOT NULL",
        ),
    )
    unpivoted = spotlights.selectExpr(
        "stack(2, 'TOP_RISK', top_risk, 'MOST_IMPROVED', most_improved) AS (spotlight, chosen)"
    )
    return unpivoted.where("chosen IS NOT NULL").select("spotlight", "chosen.*")


def find_moving_cities(
    latest: DataFrame, threshold: int = MOVING_THRESHOLD
) -> DataFrame:
    """Return the cities whose absolute AQI momentum exceeds `threshold`, with their direction and delta."""
    return project(
        latest.where(f"abs(momentum) > {threshold}"), "city_key", **_MOVEMENT_EXPRS
    )


def find_co_moving_pairs(
    latest: DataFrame, threshold: int = MOVING_THRESHOLD
) -> DataFrame:
    """Return all pairs of cities whose AQI is moving in the same direction.

    The output size is quadratic in the number of moving cities. `find_moving_cities` gives the same information in
    one row per city, and nothing else in the library enumerates the pairs.
    """
    moving_cities = find_moving_cities(latest, threshold)
    join_sides = (
        moving_cities.toDF(f"city{side}", "direction", f"delta{side}")
        for side in (1, 2)
    )
    pairs = tiled_join(*join_sides, ["direction"]).where("city1 < city2")
    return pairs.select("city1", "city2", "direction", "delta1", "delta2")


def compute_network_metrics(latest: DataFrame, /, **extra_aggs: str) -> DataFrame:
    """Return one fixed-size row of network means, AQI spread, counts and status indicators, plus any `extra_aggs`."""
    rank_struct = f"struct({', '.join(RANK_ORDER)}, city)"
    totals = aggregate_by(
        latest,
        city_count="count(*)",
        aqi_total="sum(aqi)",
        aqi_squares=f"sum({numbers.square('aqi')})",
        avg_aqi="avg(aqi)",
        avg_health_score="avg(health_score)",
        avg_pm25=numbers.exact_mean(numbers.exact_sum("pm25")),
        anomalous_count="count_if(anomaly)",
        high_risk_count=f"count_if({is_urgent('risk_level')})",
        rising_count="count_if(aqi_trend = 'RISING')",
        falling_count="count_if(aqi_trend = 'FALLING')",
        up=f"count_if(momentum > {MOVING_THRESHOLD})",
        down=f"count_if(momentum < -{MOVING_THRESHOLD})",
        worst_city=f"min({rank_struct}).city",
        worst_score="int(min(health_score))",
        best_city=f"max({rank_struct}).city",
        best_score="int(max(health_score))",
        **extra_aggs,
    )
    unrounded = with_columns(
        totals,
        aqi_spread=numbers.population_stddev("city_count", "aqi_total", "aqi_squares"),
    )
    return with_columns(
        unrounded,
        **{
            name: f"coalesce({round_half_even(name)}, 0D)"
            for name, dtype in NETWORK_STATS_FIELDS.items()
            if dtype == "double"
        },
        trend_consensus=TREND_CONSENSUS,
        regional_event=IS_REGIONAL_EVENT,
        pair_count="up * (up - 1) DIV 2 + down * (down - 1) DIV 2",
    ).drop("aqi_total", "aqi_squares", "up", "down")


def build_report_header(latest: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the `REPORT_HEADER_SCHEMA` row with the latest reading's id and time, or no row below `min_cities`.

    The `summary` only counts the flagged cities; `build_report_cities` lists them. `latest` is scanned twice.
    """
    metrics = compute_network_metrics(
        latest, reading_id="max(reading_id)", received_at="max(received_at)"
    )
    with_pair = metrics.where(f"city_count >= {settings.min_cities}").withColumn(
        "pair", _get_first_co_moving_pair(latest).scalar()
    )
    count_text = "concat(IF(anomalous_count > 0, anomalous_count, high_risk_count), ' of the cities')"
    return project(
        with_columns(with_pair, summary=_summary_text_expr(count_text)),
        "reading_id",
        "received_at",
        *REPORT_HEADER_SCHEMA,
    )


def build_report_cities(latest: DataFrame, row_count: int | None = None) -> DataFrame:
    """Build one `REPORT_CITY_SCHEMA` row per city with its rank, flags and AQI movement, if any."""
    movement_exprs = {
        name: f"IF(abs(momentum) > {MOVING_THRESHOLD}, {expr}, NULL)"
        for name, expr in _MOVEMENT_EXPRS.items()
    }
    return project(
        with_columns(rank_cities(latest, row_count), **movement_exprs),
        *REPORT_CITY_SCHEMA,
    )


def assemble_report(header: DataFrame, cities: DataFrame) -> DataFrame:
    """Combine a header and its cities into a single `REPORT_SCHEMA` row listing every flagged city.

    The row size grows with the network, so it is only built on demand. No job stores or publishes it.
    """

    def city_names_expr(flag: str) -> str:
        return (
            f"sort_array(collect_list(IF({flag}, struct(city_key, city), NULL))).city"
        )

    names_struct = f"struct({city_names_expr('is_anomalous')} AS anomalous_cities, {city_names_expr('is_high_risk')} AS high_risk_cities)"
    with_names = header.withColumn(
        "names",
        aggregate_by(filter_flagged_cities(cities), names=names_struct).scalar(),
    ).select("*", "names.*")
    names_text = (
        "array_join(IF(anomalous_count > 0, anomalous_cities, high_risk_cities), ', ')"
    )
    return project(
        with_columns(with_names, insight=_summary_text_expr(names_text)), *REPORT_SCHEMA
    )


def cross_city_report(latest: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the full `REPORT_SCHEMA` row, or no row if there are fewer than `min_cities` cities."""
    return assemble_report(build_report_header(latest, settings), latest)


def filter_flagged_cities(latest: DataFrame) -> DataFrame:
    """Return the anomalous or high-risk cities, which count toward a regional event."""
    flags = project(
        latest,
        "city_key",
        "city",
        "aqi",
        is_anomalous="anomaly",
        is_high_risk=is_urgent("risk_level"),
    )
    return flags.where("is_anomalous OR is_high_risk")


def _get_first_co_moving_pair(latest: DataFrame) -> DataFrame:
    """Return the first `find_co_moving_pairs` pair in key order, using only the first two cities per direction."""
    candidates = first_n_per_key(
        find_moving_cities(latest), ["direction"], ["city_key"], 2, "place"
    )
    pairs = aggregate_by(
        candidates, ["direction"], city1="min(city_key)", city2="max(city_key)"
    ).where("city1 < city2")
    return aggregate_by(
        pairs,
        pair=f"CAST(min(struct(city1, city2, direction)) AS {REPORT_HEADER_SCHEMA['pair']})",
    )


def _summary_text_expr(cities_expr: str) -> str:
    return f"""concat_ws(' ',
        {format_template(EXTREMES_TEMPLATE, gap="best_score - worst_score")},
        IF(regional_event, {format_template(EVENT_TEMPLATE, names=cities_expr)}, NULL),
        {format_template(PAIR_TEMPLATE)},
        {format_template(TREND_TEMPLATE, spread=numbers.format_decimal("aqi_spread"))})"""
