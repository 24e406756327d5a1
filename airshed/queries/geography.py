"""Queries for the city registry, the map and spatial analysis of neighbouring cities."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import geography
from airshed.plans.screening import filter_rejected, log_outcomes
from airshed.queries.archive import Archive
from airshed.sources.inputs import read_input


def city_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitored cities with one location each, and log rejection counts by reason."""
    cities_df = read_input(spark, data_dir, "cities")
    log_outcomes(geography.validate_registry(cities_df), "Registry entries")
    return geography.city_registry(cities_df)


def rejected_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry entries that lack a name or valid coordinates, with the rejection reason."""
    validated_df = geography.validate_registry(read_input(spark, data_dir, "cities"))
    return filter_rejected(validated_df).select("city_id", "city", "reason")


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each known city is registered, has a baseline and has readings."""
    archive = Archive(spark, data_dir)
    return geography.city_coverage(archive.registry, archive.baselines, archive.keyed)


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reporting cities by the name on their latest reading, sorted case-insensitively."""
    return geography.list_cities(Archive(spark, data_dir).conditions)


def list_baseline_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of cities with a baseline, sorted case-insensitively."""
    return geography.list_cities(Archive(spark, data_dir).baselines)


def city_map_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting city's map location, AQI category and score band."""
    archive = Archive(spark, data_dir)
    return geography.build_map_snapshot(archive.latest_scored, archive.registry)


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the nearest monitored city and its current air quality for each viewer position."""
    archive = Archive(spark, data_dir)
    return geography.nearest_city(
        archive.table("viewer_positions"), archive.registry, archive.conditions
    )


def viewer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewers' pollution exposure at the time they opened the dashboard by day, city and risk level."""
    archive = Archive(spark, data_dir)
    return geography.viewer_exposure(
        archive.table("viewer_positions"), archive.registry, archive.prepared
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly AQI correlation between cities within 50 km of each other."""
    archive = Archive(spark, data_dir)
    return geography.neighbour_correlation(archive.registry, archive.keyed)


def regional_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities currently at high risk into geographically connected hotspots."""
    archive = Archive(spark, data_dir)
    return geography.find_regional_hotspots(archive.registry, archive.conditions)


def smog_event_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's smog days with the origin and start date of the associated event."""
    archive = Archive(spark, data_dir)
    return geography.detect_smog_events(archive.registry, archive.keyed)


def borrow_neighbour_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a baseline AQI for each registered city, imputed from its neighbours if it has no history."""
    archive = Archive(spark, data_dir)
    return geography.impute_baselines_from_neighbours(
        archive.registry, archive.baselines
    )
