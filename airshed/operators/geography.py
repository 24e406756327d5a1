"""The city registry and geospatial operators."""

from pyspark.sql import DataFrame

from airshed.functions import geo, scoring
from airshed.functions.scoring import HIGH_RISK_AQI
from airshed.functions.text import is_blank, live_key, trim_whitespace
from airshed.functions.times import EVENT_TIME, epoch_hour, utc_date
from airshed.plans.asof import as_of_join
from airshed.plans.checkpoints import checkpoint, written
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by
from airshed.plans.screening import filter_accepted, validate_rows
from airshed.plans.sequences import Sequences
from airshed.plans.spatial import (
    compute_tree_depth,
    nearest_join,
    radius_join,
    sum_within_radius,
    with_clusters,
    prefilter_by_radius,
)

NEIGHBOUR_KM = 50
REGIONAL_EVENT_CITIES = 3

# Hourly values are packed into arrays of this length, so neighbours are joined once per block instead of per hour.
_HOURS_PER_BLOCK = 168

# The built-in `corr` raises an error in ANSI mode when either input is constant.
_PEARSON = "try_divide(covar_pop(aqi1, aqi2), stddev_pop(aqi1) * stddev_pop(aqi2))"


def validate_registry(cities: DataFrame) -> DataFrame:
    """Add a validation `outcome` to each registry entry. A name and valid coordinates are required."""
    return validate_rows(
        cities,
        {"NO_NAME": f"NOT {is_blank('city')}", "BAD_COORDINATES": geo.HAS_POSITION},
    )


def city_registry(cities: DataFrame) -> DataFrame:
    """Deduplicate valid entries to one row per city, taking the name and coordinates from the first entry."""
    entries = aggregate_by(
        filter_accepted(validate_registry(cities)),
        [f"{live_key('city')} AS city_key"],
        first_entry=f"min(struct(city_id, {trim_whitespace('city')} AS city, latitude, longitude))",
        entry_count="count(*)",
    )
    return entries.select("city_key", "first_entry.*", "entry_count")


def _get_city_points(registry: DataFrame) -> DataFrame:
    return project(registry, "city_key", point=geo.POINT)


def city_coverage(
    registry: DataFrame, baselines: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return per-source coverage metrics for every city found in any source, numbered in key order."""
    combined = union_by_name(
        project(registry, "city_key", registered="true"),
        project(baselines, "city_key", "record_count"),
        project(readings, "city_key", "received_at"),
    )
    aggs = {
        "is_registered": "count(registered) > 0",
        "history_count": "coalesce(sum(record_count), 0)",
        "reading_count": "count(received_at)",
        "last_received_at": "max(received_at)",
    }
    cities = checkpoint(aggregate_by(combined, ["city_key"], **aggs))
    numbered = Sequences.of(cities, [], ["city_key"]).number(cities, "list_position")
    return project(numbered, "city_key", "list_position", *aggs)


def list_cities(cities: DataFrame) -> DataFrame:
    """List city names in case-insensitive order. Expects one row per city, as in baselines or latest readings."""
    names = checkpoint(cities.select("city_key", "city"))
    return Sequences.of(names, [], ["city_key"]).number(names, "list_position")


def build_map_snapshot(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each registered city's latest reading with its registry coordinates, AQI category and score band."""
    return project(
        latest.drop("latitude", "longitude").join(
            registry.select("city_key", "latitude", "longitude"), "city_key"
        ),
        "city_key",
        "latitude",
        "longitude",
        "aqi",
        "health_score",
        "risk_level",
        "aqi_trend",
        aqi_category=scoring.aqi_category("aqi"),
        score_band=scoring.score_band("health_score"),
    )


def with_nearest_city(
    positions: DataFrame, registry: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add the nearest city's `city_key`, `extra_columns` and `distance_km` (in whole km) to each valid position."""
    query_points = with_columns(
        positions.where(geo.HAS_POSITION), point=geo.POINT
    ).drop("latitude", "longitude")
    cities = project(registry, "city_id", "city_key", *extra_columns, point=geo.POINT)
    return with_columns(
        nearest_join(query_points, cities, "position_id", "city_id"),
        distance_km="int(floor(distance_km + 0.5D))",
    )


def nearest_city(
    positions: DataFrame, registry: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return each position's nearest city with its current AQI and risk level, both null if it has no readings."""
    current = registry.join(
        latest.select("city_key", "aqi", "risk_level"), "city_key", "left"
    )
    nearest = with_nearest_city(positions, current, "aqi", "risk_level")
    return nearest.select("position_id", "city_key", "distance_km", "aqi", "risk_level")


def viewer_exposure(
    positions: DataFrame, registry: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count viewers by date, city and risk level, using the latest prepared reading as of each visit."""
    visits = as_of_join(
        checkpoint(
            with_nearest_city(positions, registry).select(
                "position_id", "located_at", "city_key"
            )
        ),
        readings.select("city_key", "received_at", "reading_id", "aqi"),
        keys=["city_key"],
        probe_order=("located_at", "position_id"),
        fact_order=("received_at", "reading_id"),
        name="air",
    )
    level = f"coalesce({scoring.risk_level('air.aqi')}, 'UNKNOWN')"
    return aggregate_by(
        visits,
        [
            f"{utc_date('located_at')} AS view_date",
            "city_key",
            f"{level} AS risk_level",
        ],
        position_count="count(*)",
        avg_aqi="avg(air.aqi)",
    )


def neighbour_correlation(
    registry: DataFrame,
    readings: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    min_hours: int = 12,
) -> DataFrame:
    """Compute the Pearson correlation of hourly mean AQI between neighbouring cities, over hours where both have data."""
    hourly = aggregate_by(
        readings.where("aqi >= 0"),
        ["city_key", f"{epoch_hour(EVENT_TIME)} AS hour"],
        aqi="avg(aqi)",
    )
    block = f"hour - pmod(hour, {_HOURS_PER_BLOCK}) AS block"
    hourly_maps = aggregate_by(
        hourly,
        ["city_key", block],
        known="map_from_entries(collect_list(struct(hour, aqi)))",
    )
    series = f"transform(sequence(block, block + {_HOURS_PER_BLOCK - 1}), hour -> known[hour])"
    blocks = checkpoint(project(hourly_maps, "city_key", "block", series=series))

    coverage = aggregate_by(
        blocks, ["city_key"], hours="sum(size(array_compact(series)))"
    )
    cities = checkpoint(
        _get_city_points(registry).join(
            coverage.where(f"hours >= {min_hours}"), "city_key", "semi"
        )
    )
    pairs = radius_join(
        cities.toDF("city1", "point"), cities.toDF("city2", "point"), radius_km
    ).where("city1 < city2")
    paired_blocks = pairs.join(blocks.toDF("city1", "block", "aqi1"), "city1").join(
        blocks.toDF("city2", "block", "aqi2"), ["city2", "block"]
    )
    paired_hours = paired_blocks.selectExpr(
        "city1", "city2", "inline(arrays_zip(aqi1, aqi2))"
    ).dropna()
    both_vary = "min(aqi1) < max(aqi1) AND min(aqi2) < max(aqi2)"
    correlations = aggregate_by(
        paired_hours,
        ["city1", "city2"],
        shared_hours="count(*)",
        correlation=f"IF({both_vary}, {_PEARSON}, NULL)",
    )
    return correlations.where(f"shared_hours >= {min_hours}")


def find_regional_hotspots(
    registry: DataFrame, latest: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Cluster the cities currently at high risk into hotspots, the connected components of their neighbour graph."""
    high_risk = (
        latest.where(f"aqi > {HIGH_RISK_AQI}")
        .select("city_key", "aqi")
        .join(_get_city_points(registry), "city_key")
    )
    members = checkpoint(with_clusters(high_risk, radius_km))
    aggs = {
        "hotspot_key": "min(city_key)",
        "hotspot_size": "count(*)",
        "peak_aqi": "max(aqi)",
        "regional_event": f"count(*) >= {REGIONAL_EVENT_CITIES}",
    }
    return project(
        members.join(aggregate_by(members, ["component"], **aggs), "component"),
        "city_key",
        "aqi",
        *aggs,
    )


def detect_smog_events(
    registry: DataFrame, readings: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Cluster high-risk city-days into events connected across neighbouring cities and consecutive days."""
    daily = aggregate_by(
        readings.where("aqi >= 0"),
        ["city_key", f"{utc_date(EVENT_TIME)} AS record_date"],
        aqi="avg(aqi)",
    )
    smog_days = daily.where(f"aqi > {HIGH_RISK_AQI}").join(
        _get_city_points(registry), "city_key"
    )
    members = checkpoint(
        with_clusters(smog_days, radius_km, step="unix_date(record_date)")
    )
    aggs = {
        "origin_date": "min(record_date)",
        "origin_city": "min(struct(record_date, city_key)).city_key",
        "end_date": "max(record_date)",
        "event_cities": "count(DISTINCT city_key)",
        "event_size": "count(*)",
    }
    events = aggregate_by(members, ["component"], **aggs)
    return project(members.join(events, "component"), "city_key", "record_date", *aggs)


def impute_baselines_from_neighbours(
    registry: DataFrame, baselines: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Impute missing baselines breadth-first, using the mean of the neighbours that already have one.

    `fill_round` is the number of hops from an observed baseline. Only the previous layer can reach new cities,
    so each round searches only around that layer and writes only the cities it imputes.
    """
    observed = project(baselines, "city_key", baseline_aqi="average_aqi")
    cities = written(_get_city_points(registry).join(observed, "city_key", "left"))
    depth = compute_tree_depth(cities)
    missing = cities.where("baseline_aqi IS NULL").drop("baseline_aqi")
    layers = [cities.where("baseline_aqi IS NOT NULL")]
    while not layers[-1].isEmpty():
        # Any already filled neighbour of the last layer is in one of the last two layers, so anti-join only those.
        candidates = prefilter_by_radius(missing, layers[-1], radius_km).join(
            union_by_name(*layers[-2:]), "city_key", "anti"
        )
        frontier = project(layers[-1], "point", total="baseline_aqi", lenders="1")
        means = project(
            sum_within_radius(candidates, frontier, radius_km, depth),
            "point",
            baseline_aqi="total / lenders",
        )
        layers.append(written(missing.join(means, "point")))
    filled = union_by_name(
        *(
            with_columns(layer.drop("point"), fill_round=str(hops))
            for hops, layer in enumerate(layers)
        )
    )
    return cities.select("city_key").join(filled, "city_key", "left")
