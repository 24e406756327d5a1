"""Test models on held-out data and approximate aggregates against exact results."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from airshed.models import forecast, imputation, onset, peers
from airshed.operators.readings import key_by_city
from airshed.queries import network
from airshed.queries.plain_sql import prepend_view_ctes
from airshed.schemas import BASELINE_SCHEMA, DAILY_MEASURE_FIELDS, READING_SCHEMA
from tests.support import timestamp_at, column, make_reading, run_sql, collect_tuples


@pytest.fixture(scope="module")
def keyed(data_dir) -> pd.DataFrame:
    return run_sql(prepend_view_ctes("FROM keyed_readings"), data_dir).to_pandas()


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_imputation_backs_off_for_unseen_sources_and_ignores_labels_after_cutoff(frame):
    examples = [(40, 10), (200, 99)] * 2
    training_rows = [
        make_reading(n, aqi=aqi, pm25=pm25, source_name="s")
        for n, (aqi, pm25) in enumerate(examples)
    ]
    holdout_rows = [
        make_reading(10, aqi=499, pm25=10, source_name="s"),
        make_reading(11, aqi=None, pm25=99),
        make_reading(12, aqi=None, pm25=1e9),
    ]
    imputed_df = imputation.impute_missing_aqi(
        key_by_city(frame(READING_SCHEMA, training_rows + holdout_rows)),
        timestamp_at(minutes=10),
    )
    assert column(imputed_df, "estimated_aqi") == [40, 200, 120]


def test_imputation_learns_from_single_example_context(frame):
    examples = [(40, 10), (40, 10), (200, 99)]
    training_rows = [
        make_reading(n, aqi=aqi, pm25=pm25, source_name="s")
        for n, (aqi, pm25) in enumerate(examples)
    ]
    holdout_rows = [
        make_reading(10, aqi=None, pm25=99, source_name="s"),
        make_reading(11, aqi=None, pm25=99, source_name="t"),
    ]
    imputed_df = imputation.impute_missing_aqi(
        key_by_city(frame(READING_SCHEMA, training_rows + holdout_rows)),
        timestamp_at(minutes=10),
    )
    # Starting from 40, each context containing the single example moves the estimate halfway to 200.
    # Three contexts match for the same source, and one for any other source.
    assert column(imputed_df, "estimated_aqi") == [180, 120]


def test_forecast_has_no_target_leakage(frame):
    rng = random.Random(13)
    daily_rows = [
        ("a", date(2025, 1, 1) + timedelta(n), rng.uniform(0, 200)) for n in range(200)
    ]

    def run_forecast(last_aqi: float) -> list[float]:
        schema = {"city_key": "string", "obs_date": "date", "aqi": "double"}
        history_df = frame(schema, [*daily_rows[:-1], (*daily_rows[-1][:2], last_aqi)])
        return column(
            forecast.forecast_daily_aqi(history_df, daily_rows[190][1]),
            "forecast_aqi",
            by="obs_date",
        )

    assert run_forecast(0) == pytest.approx(run_forecast(500))


@pytest.mark.parametrize("training_days", [2, 30])
def test_forecast_fits_small_training_sets(frame, training_days):
    daily_rows = [
        ("a", date(2025, 1, 1) + timedelta(n), 100 * 1.05**n)
        for n in range(training_days + 1)
    ]
    history_df = frame(
        {"city_key": "string", "obs_date": "date", "aqi": "double"}, daily_rows
    )
    ((*_, actual, _, predicted),) = collect_tuples(
        forecast.forecast_daily_aqi(history_df, daily_rows[-1][1])
    )
    assert predicted == pytest.approx(actual, rel=0.01)


def test_onset_prediction_handles_single_class_training_data(frame):
    non_severe_df = key_by_city(
        frame(READING_SCHEMA, [make_reading(n) for n in range(14)])
    )
    assert collect_tuples(
        onset.predict_severe_onset(non_severe_df, timestamp_at(minutes=8))
    ) == [(8, "arden", False, 0.2)]


def test_peer_groups_with_fewer_profiles_than_clusters(frame):
    levels = {"a": 1, "b": 1, "c": 9}
    rows = [
        {"city_key": key, **{f"average_{m}": level for m in DAILY_MEASURE_FIELDS}}
        for key, level in levels.items()
    ]
    (_, group_a, distance), (_, group_b, _), (_, group_c, _) = collect_tuples(
        peers.assign_peer_groups(frame(BASELINE_SCHEMA, rows))
    )
    assert group_a == group_b != group_c and distance == 0


def test_approx_busiest_cities_match_exact_counts(spark, data_dir, keyed):
    counts = keyed.city_key.value_counts()
    expected = sorted(
        (city, count, len(keyed))
        for city, count in counts.items()
        if count * 100 >= len(keyed)
    )
    assert collect_tuples(network.approx_busiest_cities(spark, data_dir)) == expected


def test_approx_percentiles_are_within_rank_error(spark, data_dir, keyed):
    melted_pdf = pd.concat([keyed, keyed.assign(city_key="")]).melt(
        "city_key", ["aqi", "pm25", "pm10"]
    )
    groups = dict(
        iter(
            melted_pdf[np.isfinite(melted_pdf.value) & (melted_pdf.value >= 0)]
            .groupby(["city_key", "variable"])
            .value
        )
    )
    actual = collect_tuples(network.approx_pollutant_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for city, pollutant, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.98), estimates):
            values = groups[city, pollutant]
            assert (values < estimate).mean() <= quantile + 0.005 and (
                values <= estimate
            ).mean() >= quantile - 0.005


def test_approx_affected_city_counts_are_within_tolerance(spark, data_dir, keyed):
    risk_labels = ["NORMAL", "ELEVATED", "HIGH_RISK", "SEVERE"]
    risk_levels = pd.cut(
        keyed.aqi.fillna(0), [-np.inf, 100, 150, 200, np.inf], labels=risk_labels
    )
    actual = collect_tuples(network.approx_affected_cities(spark, data_dir))
    assert sum(row[2] for row in actual) == len(keyed)
    for day, level, _, *estimates in actual:
        for lookback_days, estimate in zip((0, 6), estimates):
            window_pdf = keyed[
                (risk_levels == level)
                & keyed.record_date.between(day - timedelta(lookback_days), day)
            ]
            assert estimate == pytest.approx(
                window_pdf.city_key.nunique(), rel=0.03, abs=1
            )
