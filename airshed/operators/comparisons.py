"""Side-by-side city comparisons. A request has at most six cities, so per-request window partitions are small."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, struct

from airshed.functions.numbers import finite
from airshed.functions.text import literal, live_key, lookup, is_in
from airshed.plans.frames import (
    with_columns,
    with_columns_no_pushdown,
    project,
    aggregate_by,
)
from airshed.plans.screening import filter_accepted, validate_rows
from airshed.plans.sequences import skew_join

MIN_CITIES = 2
MAX_LISTED_CITIES = 5
MAX_MATRIX_CITIES = 6

COMPARED_COLUMNS = (
    "city",
    "aqi",
    "pm25",
    "pm10",
    "temperature",
    "humidity",
    "wind_speed",
    "health_score",
    "risk_level",
    "aqi_trend",
    "aqi_deviation_percent",
    "data_confidence_score",
    "validation_status",
    "recommendation",
    "primary_driver",
    "baseline_aqi",
    "latitude",
    "longitude",
)

# Comparison matrix metrics, grouped by ranking direction.
LOWER_IS_BETTER = ("aqi", "pm25", "pm10")
HIGHER_IS_BETTER = ("health_score", "data_confidence_score")
NEUTRAL_METRICS = ("temperature", "humidity", "wind_speed")

# Maximum value of each radar chart axis.
RADAR_CAPS = {
    "aqi": 500,
    "health_score": 100,
    "pm25": 300,
    "humidity": 100,
    "wind_speed": 20,
}
RADAR_LABELS = {
    "aqi": "AQI",
    "health_score": "Health",
    "pm25": "PM2.5",
    "humidity": "Humidity",
    "wind_speed": "Wind",
}


def validate_comparison_requests(requests: DataFrame) -> DataFrame:
    """Parse `compare` requests into `names` and add a validation `outcome`. Trailing commas are ignored."""
    parsed = with_columns(
        requests.where("endpoint = 'compare'"),
        names="split(trim(TRAILING ',' FROM city_text), ',')",
    )
    city_count = "array_size(names)"
    rules = {
        "TOO_FEW_CITIES": f"{city_count} >= {MIN_CITIES}",
        "TOO_MANY_CITIES": f"{city_count} <= {MAX_LISTED_CITIES}",
    }
    return validate_rows(parsed, rules)


def compare_cities(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Return each request's known cities in request order, including duplicates. Best/worst ties go to the first listed."""
    names = filter_accepted(validate_comparison_requests(requests)).selectExpr(
        "request_id", "posexplode(names) AS (place, name)"
    )
    requested = project(
        names, "request_id", list_position="place + 1", city_key=live_key("name")
    )

    def is_top_ranked(direction: str) -> str:
        return f"row_number() OVER (PARTITION BY request_id ORDER BY health_score {direction}, list_position) = 1"

    return project(
        skew_join(requested, latest, ["city_key"], "request_id", "inner"),
        "request_id",
        "list_position",
        *COMPARED_COLUMNS,
        is_best=is_top_ranked("DESC"),
        is_worst=is_top_ranked("ASC"),
    )


def summarise_comparisons(comparisons: DataFrame) -> DataFrame:
    """Aggregate `compare_cities` output to one row per request, with the city count and the best and worst cities."""
    return aggregate_by(
        comparisons,
        ["request_id"],
        city_count="count(*)",
        best_city="max(IF(is_best, city, NULL))",
        worst_city="max(IF(is_worst, city, NULL))",
    )


def build_comparison_matrix(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Return one row per request, distinct city and metric, with best/worst flags and the scaled radar chart value.

    Flags require at least two non-null values. Ties go to the first listed city for a minimum, the last for a maximum.
    """
    cities = _get_selected_cities(requests, latest)
    metrics = ", ".join(
        f"'{metric}', double({metric})"
        for metric in (*LOWER_IS_BETTER, *HIGHER_IS_BETTER, *NEUTRAL_METRICS)
    )
    unpivoted = cities.selectExpr(
        "request_id",
        "place",
        "city_key",
        f"explode(map({metrics})) AS (metric, metric_value)",
    )

    def is_extreme(agg_func: str) -> str:
        window = "OVER (PARTITION BY request_id, metric)"
        extreme_position = f"({agg_func}(IF(metric_value IS NULL, NULL, struct(metric_value, place))) {window}).place"
        return f"count(metric_value) {window} >= 2 AND place = {extreme_position}"

    lower_is_better = is_in("metric", LOWER_IS_BETTER)
    higher_is_better = is_in("metric", HIGHER_IS_BETTER)
    return project(
        with_columns(
            unpivoted,
            is_min=is_extreme("min"),
            is_max=is_extreme("max"),
            cap=lookup("metric", RADAR_CAPS),
        ),
        "request_id",
        "city_key",
        "metric",
        "metric_value",
        is_best=f"{lower_is_better} AND is_min OR {higher_is_better} AND is_max",
        is_worst=f"{lower_is_better} AND is_max OR {higher_is_better} AND is_min",
        scaled_value=f"IF(cap IS NULL, NULL, {_scale_to_percent('metric_value', 'cap')})",
    )


def comparison_profile(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Build the wide radar chart table: one row per request and axis, with `city_<n>` and `scaled_<n>` column pairs.

    Missing values and unknown cities scale to 0; positions after a request's last city are null. Pivot values are
    explicit so Spark need not scan for them, and the pivot runs before the axes are exploded into rows.
    """
    axes = ", ".join(
        _scale_to_percent(f"double({metric})", cap)
        for metric, cap in RADAR_CAPS.items()
    )
    positions = range(1, MAX_MATRIX_CITIES + 1)
    cities = project(
        _get_selected_cities(requests, latest),
        "request_id",
        "city_key",
        n="place + 1",
        axes=f"array({axes})",
    )
    pivoted = (
        cities.groupBy("request_id")
        .pivot("n", list(positions))
        .agg(first(struct("city_key", "axes")))
    )
    labels = ", ".join(literal(RADAR_LABELS[metric]) for metric in RADAR_CAPS)
    city_columns = (
        f"`{n}`.{field}_{n}"
        for n in positions
        for field in ("city_key AS city", "axes[axis] AS scaled")
    )
    return pivoted.selectExpr(
        "*", f"posexplode(array({labels})) AS (axis, metric)"
    ).selectExpr("request_id", "metric", "axis + 1 AS metric_position", *city_columns)


def _get_selected_cities(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the distinct cities, known or not, of each request that selects two to six, with a zero-based `place`."""
    keys = f"array_except(transform(split(city_text, ','), name -> {live_key('name')}), array(''))"
    selections = with_columns_no_pushdown(
        requests.where("endpoint = 'compare'"), city_keys=keys
    )
    requested = selections.where(
        f"array_size(city_keys) BETWEEN {MIN_CITIES} AND {MAX_MATRIX_CITIES}"
    ).selectExpr("request_id", "posexplode(city_keys) AS (place, city_key)")
    # Repartition before exploding the metrics; later per-request operations then need no further shuffle.
    return skew_join(requested, latest, ["city_key"], "request_id", "left").repartition(
        "request_id"
    )


def _scale_to_percent(value: str, cap: str | int) -> str:
    return f"least(100D, coalesce({finite(value)}, 0) / {cap} * 100)"
