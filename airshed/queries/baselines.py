"""Queries for daily history, baselines and baseline comparisons."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.baselines import (
    DailyHistory,
    IncrementalBaselines,
    baseline_changes,
    build_baselines,
)
from airshed.operators import baselines
from airshed.plans.checkpoints import new_scratch_path, written
from airshed.plans.screening import count_outcomes, filter_rejected, log_outcomes
from airshed.queries.archive import Archive
from airshed.sources.exports import parse_exports
from airshed.sources.inputs import read_input
from airshed.sources.stores import BaselineTable


def load_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed rows, allowing headers to vary by file. Invalid values become null."""
    return parse_exports(read_input(spark, data_dir, "history_files"))


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid daily history rows keyed by city, and log the valid and skipped row counts."""
    history_df = read_input(spark, data_dir, "city_days")
    log_outcomes(baselines.validate_history(history_df), "History rows")
    return baselines.clean_history(history_df).select(
        "city_key", *history_df.drop("city").columns
    )


def history_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and skipped daily history rows, broken down by skip reason."""
    return count_outcomes(
        baselines.validate_history(read_input(spark, data_dir, "city_days"))
    )


def city_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's historical averages and AQI range."""
    return Archive(spark, data_dir).baselines


def build_baselines_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline job on the CSV exports and return the baseline table."""
    target = BaselineTable(spark, new_scratch_path(spark, "baselines"))
    build_baselines(load_history_csv(spark, data_dir), target)
    return target.read().drop("version")


def upsert_history_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV exports into the daily history and return the updated table."""
    history = DailyHistory(spark, new_scratch_path(spark, "daily-history"))
    history.load(read_input(spark, data_dir, "city_days"))
    history.merge_exports(read_input(spark, data_dir, "history_files"))
    return history.read()


def refresh_baselines_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored baselines from the CSV exports and return them with their changes."""
    store = IncrementalBaselines(spark, new_scratch_path(spark, "baselines"))
    store.load(read_input(spark, data_dir, "city_days"))
    previous_df = written(store.table.read())
    store.add_exports(read_input(spark, data_dir, "history_files"))
    return baseline_changes(previous_df, store.table.read())


def compare_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare submitted observations with their city's baseline, and log rejection counts by reason."""
    archive = Archive(spark, data_dir)
    observations_df = archive.table("observations")
    log_outcomes(baselines.validate_observations(observations_df), "Observations")
    return baselines.compare_with_baseline(observations_df, archive.baselines)


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted observations that fail validation, with the rejection reason."""
    validated_df = baselines.validate_observations(
        read_input(spark, data_dir, "observations")
    )
    return filter_rejected(validated_df).select("observation_id", "city", "reason")


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live reading's deviation from its city's historical mean AQI."""
    archive = Archive(spark, data_dir)
    deviations_df = baselines.with_baseline(
        archive.prepared, archive.baselines, archive.arrival
    )
    return deviations_df.select(
        "reading_id", "city_key", "aqi", "baseline_aqi", "aqi_deviation_percent"
    )


def seasonal_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day of a city's live readings with its history for the same calendar month."""
    archive = Archive(spark, data_dir)
    return baselines.compute_seasonal_deviation(archive.keyed, archive.history)
