"""Metrics, time series and text insights for the dashboard."""

from pyspark.sql import DataFrame

from airshed.functions.confidence import NOT_VALIDATED
from airshed.functions.numbers import exact_sum, exact_mean_half_up
from airshed.functions.scoring import is_urgent
from airshed.functions.text import (
    display_name,
    is_blank,
    literal,
    lookup,
    format_template,
)
from airshed.functions.times import EVENT_TIME, HOUR, period_start
from airshed.functions.wording import percent_phrase
from airshed.operators.histories import NETWORK_ALERT_LIMIT
from airshed.operators.network import RANK_ORDER
from airshed.operators.readings import build_arrival_order, get_latest_n_per_city
from airshed.plans.frames import with_columns, project, aggregate_by
from airshed.plans.sequences import lag_value
from airshed.schemas import ENRICHED_SCHEMA, select_fields

SERIES_LENGTH = 50
INSIGHTS_PER_CITY = 5

# Reading fields shown in the live chart.
SERIES_POINT_SCHEMA = {
    **select_fields(
        ENRICHED_SCHEMA,
        "reading_id",
        "city_key",
        "observed_at",
        "aqi",
        "pm25",
        "pm10",
        "temperature",
        "humidity",
    ),
    **select_fields(ENRICHED_SCHEMA, "health_score", "risk_level"),
}

# Enriched columns that `build_city_insights` reads.
INSIGHT_INPUT_COLUMNS = (
    "city_key",
    "aqi",
    "health_score",
    "baseline_aqi",
    "aqi_deviation_percent",
    "rolling_aqi_average",
    "primary_driver",
    "validation_status",
    "aqi_time_change_pct",
)

# Display name for each stress factor, and insight text for each validation status.
FACTOR_NAMES = {
    "AQI": "overall pollution",
    "PM2.5": "fine dust",
    "temperature": "heat",
    "humidity": "damp air",
}
VALIDATION_INSIGHTS = {
    "MATCH": "A second source measures much the same.",
    "MINOR_DEVIATION": "A second source is somewhat off, so read the figures as approximate.",
    "MAJOR_DEVIATION": "A second source disagrees, so one of the two may be faulty.",
}

# Templates for the remaining insights.
BASELINE_INSIGHT = "The air in {name} is {change} its long-term average."
RECENT_TREND_INSIGHT = "The latest reading is {change} the rolling average."
FACTOR_INSIGHT = "Of all stresses, {factor} weighs most here."
TIME_CHANGE_INSIGHT = "The index stands {change} it did nine readings ago."
WORST_CITY_INSIGHT = "No city in the network scores lower than {name}."


def compute_headline_metrics(latest: DataFrame) -> DataFrame:
    """Aggregate all cities into one row. SEVERE cities count as urgent, but not as `high_risk` or `elevated`."""
    return aggregate_by(
        latest,
        city_count="count(*)",
        average_health_score=f"coalesce({exact_mean_half_up(exact_sum('health_score'))}, 0D)",
        high_risk_count="count_if(risk_level = 'HIGH_RISK')",
        elevated_count="count_if(risk_level = 'ELEVATED')",
        urgent_count=f"count_if({is_urgent('risk_level')})",
        header_aqi="int(round(avg(aqi)))",
        header_score="int(round(avg(health_score)))",
    )


def dashboard_summary(
    latest: DataFrame, alerts: DataFrame, alert_limit: int = NETWORK_ALERT_LIMIT
) -> DataFrame:
    """Return the headline metrics plus the network panel's alert count, capped at `alert_limit`."""
    alert_count = aggregate_by(alerts, held=f"int(least(count(*), {alert_limit}))")
    return compute_headline_metrics(latest).withColumn(
        "alerts_held", alert_count.scalar()
    )


def find_cities(cities: DataFrame, query: str) -> DataFrame:
    """Filter cities by case-insensitive substring match. A blank query matches every row."""
    return cities.where(
        f"{is_blank(literal(query))} OR contains(city_key, lower({literal(query)}))"
    )


def get_recent_series(readings: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Return each city's latest `length` readings by arrival, with `city_position` starting at 1 for the oldest."""
    recent = get_latest_n_per_city(readings, length)
    return with_columns(
        recent, city_position="int(count(*) OVER (PARTITION BY city_key) - recency + 1)"
    ).drop("recency")


def aqi_change_points(readings: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Return the recent series of readings at which a city's AQI changed. Null and zero AQI values are ignored."""
    valid = readings.where("aqi != 0")
    lagged = build_arrival_order(valid).look_back(valid, aqi_before=lag_value("aqi"))
    return get_recent_series(
        lagged.where("aqi IS DISTINCT FROM aqi_before").drop("aqi_before"), length
    )


def trend_chart_points(readings: DataFrame, period_hours: int = 6) -> DataFrame:
    """Downsample each city's AQI series to the first, last, lowest and highest reading of every period."""
    timestamped = with_columns(readings.where("aqi IS NOT NULL"), event_time=EVENT_TIME)
    point_aggs = {
        "first": "min(point)",
        "last": "max(point)",
        "low": "min(struct(aqi, point)).point",
        "high": "min(struct(-bigint(aqi), point)).point",
    }
    periods = aggregate_by(
        with_columns(timestamped, point="struct(event_time, reading_id, aqi)"),
        ["city_key", period_start("event_time", period_hours * HOUR)],
        **{f"{name}_point": aggregate for name, aggregate in point_aggs.items()},
    )
    sampled = with_columns(
        periods,
        point=f"explode(array_distinct(array({', '.join(f'{name}_point' for name in point_aggs)})))",
    )
    flags = {f"is_{name}": f"point = {name}_point" for name in point_aggs}
    return project(
        sampled,
        "point.reading_id",
        "city_key",
        "point.event_time",
        "point.aqi",
        **flags,
    )


def build_city_insights(latest: DataFrame, limit: int = INSIGHTS_PER_CITY) -> DataFrame:
    """Return the first `limit` plain-language insights that apply to each city. `latest` is read twice."""
    worst = aggregate_by(
        latest, city_key=f"min(struct({', '.join(RANK_ORDER)})).city_key"
    )
    divisor = "IF(rolling_aqi_average = 0, 1, rolling_aqi_average)"
    cities = with_columns(
        latest.withColumn("worst_key", worst.scalar()),
        recent_change=f"(aqi - rolling_aqi_average) / {divisor} * 100",
        agreement="IF(validation_status IN ('MATCH', 'MINOR_DEVIATION'), validation_status, 'MAJOR_DEVIATION')",
    )
    insights = (
        f"slice(array_compact(array({', '.join(_build_insight_exprs())})), 1, {limit})"
    )
    exploded = cities.selectExpr(
        "city_key", f"posexplode({insights}) AS (place, finding)"
    )
    return exploded.selectExpr("city_key", "place + 1 AS list_position", "finding.*")


def _insight_expr(
    kind: str, condition: str, insight: str, change: str = "NULL", subject: str = "NULL"
) -> str:
    fields = f"'{kind}' AS kind, double({change}) AS change_pct, string({subject}) AS subject, {insight} AS insight"
    return f"IF({condition}, struct({fields}), NULL)"


def _build_insight_exprs() -> list[str]:
    def format_change(percent: str) -> str:
        return percent_phrase(percent, "worse than", "better than")

    return [
        _insight_expr(
            "BASELINE",
            "baseline_aqi IS NOT NULL",
            format_template(
                BASELINE_INSIGHT,
                name=display_name("city_key"),
                change=format_change("aqi_deviation_percent"),
            ),
            change="aqi_deviation_percent",
        ),
        _insight_expr(
            "RECENT_TREND",
            "abs(recent_change) > 2",
            format_template(
                RECENT_TREND_INSIGHT, change=format_change("recent_change")
            ),
            change="recent_change",
        ),
        _insight_expr(
            "DRIVER",
            "primary_driver IS NOT NULL",
            format_template(
                FACTOR_INSIGHT,
                factor=lookup("primary_driver", FACTOR_NAMES, default="primary_driver"),
            ),
            subject="primary_driver",
        ),
        _insight_expr(
            "VALIDATION",
            f"validation_status != '{NOT_VALIDATED}'",
            lookup("agreement", VALIDATION_INSIGHTS),
            subject="agreement",
        ),
        _insight_expr(
            "TIME_CHANGE",
            "abs(aqi_time_change_pct) > 10",
            format_template(
                TIME_CHANGE_INSIGHT, change=format_change("aqi_time_change_pct")
            ),
            change="aqi_time_change_pct",
        ),
        _insight_expr(
            "WORST_CITY",
            "worst_key != city_key",
            format_template(WORST_CITY_INSIGHT, name=display_name("worst_key")),
            subject="worst_key",
        ),
    ]
