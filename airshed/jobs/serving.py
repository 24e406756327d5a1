"""Dashboard views built solely from the notification job's stores.

No view reads either history table, so retention does not affect the results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from airshed.operators import comparisons, dashboard, histories, network
from airshed.plans.checkpoints import checkpoint
from airshed.plans.frames import project, aggregate_by
from airshed.streaming.notifications import NotificationStores

_SUMMARY_COLUMNS = (
    "city_count",
    "average_health_score",
    "high_risk_count",
    "elevated_count",
)

# Views that depend only on the stores.
VIEWS: dict[str, Callable[[NotificationStores], DataFrame]] = {
    "summary": lambda stores: dashboard.dashboard_summary(
        stores.latest.read(), stores.recent_alerts.read()
    ),
    "series": lambda stores: dashboard.get_recent_series(stores.series.read()),
    "alerts": lambda stores: histories.recent_alerts(stores.recent_alerts.read()),
    "spotlights": lambda stores: network.spotlight_cities(stores.latest.read()),
    "insights": lambda stores: dashboard.build_city_insights(stores.latest.read()),
}


def city_overview(stores: NotificationStores, requests: DataFrame) -> DataFrame:
    """Return one row per city with its state, series, latest alerts, spotlights, comparisons and the network summary."""
    latest = checkpoint(stores.latest.read())
    series = aggregate_by(
        stores.series.read(),
        ["city_key"],
        series="sort_array(collect_list(struct(reading_id, aqi)))",
    )
    latest_alerts = histories.get_latest_city_alerts(stores.recent_alerts.read())
    alerts = aggregate_by(
        latest_alerts,
        ["city_key"],
        alerts="sort_array(collect_list(reading_id), false)",
    )
    comparison_exprs = {
        "times_compared": "count(*)",
        "times_best": "count_if(is_best)",
        "times_worst": "count_if(is_worst)",
    }
    comparison_counts = aggregate_by(
        comparisons.compare_cities(requests, latest), ["city"], **comparison_exprs
    )
    spotlights_expr = "map_from_entries(collect_list(struct(spotlight, city_key)))"
    scalar_subqueries = {
        "spotlights": network.spotlight_cities(latest)
        .selectExpr(spotlights_expr)
        .scalar(),
        "summary": dashboard.compute_headline_metrics(latest)
        .selectExpr(f"struct({', '.join(_SUMMARY_COLUMNS)})")
        .scalar(),
    }
    cities = (
        latest.join(series, "city_key")
        .join(alerts, "city_key", "left")
        .join(comparison_counts, "city", "left")
    )
    return project(
        cities.withColumns(scalar_subqueries),
        "city_key",
        "city",
        "aqi",
        "health_score",
        "risk_level",
        "aqi_trend",
        series_aqi="series.aqi",
        alert_reading_ids="coalesce(alerts, CAST(array() AS array<bigint>))",
        is_top_risk="city_key <=> spotlights['TOP_RISK']",
        is_most_improved="city_key <=> spotlights['MOST_IMPROVED']",
        **{name: f"coalesce({name}, 0)" for name in comparison_exprs},
        **{name: f"summary.{name}" for name in _SUMMARY_COLUMNS},
    )


# Views that also take a DataFrame of requests.
REQUEST_VIEWS: dict[str, Callable[[NotificationStores, DataFrame], DataFrame]] = {
    "comparisons": lambda stores, requests: comparisons.compare_cities(
        requests, stores.latest.read()
    ),
    "matrix": lambda stores, requests: comparisons.build_comparison_matrix(
        requests, stores.latest.read()
    ),
    "overview": city_overview,
}
