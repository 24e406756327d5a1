"""Calibration of the secondary source against the primary source."""

from pyspark.sql import DataFrame

from airshed.plans.frames import with_columns, project, aggregate_by


def calibrate_secondary(readings: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a per-city least-squares regression of primary PM2.5 on secondary PM2.5. Expects prepared readings."""
    moments = aggregate_by(
        readings.where("pm25 > 0 AND open_aq_pm25 > 0"),
        ["city_key"],
        pair_count="count(*)",
        varies="min(open_aq_pm25) < max(open_aq_pm25)",
        mean_x="avg(open_aq_pm25)",
        mean_y="avg(pm25)",
        variance_x="var_pop(open_aq_pm25)",
        variance_y="var_pop(pm25)",
        covariance="covar_pop(open_aq_pm25, pm25)",
        rmse_before="sqrt(avg(pow(pm25 - open_aq_pm25, 2)))",
    )
    return project(
        with_columns(
            moments.where(f"varies AND pair_count >= {min_pairs}"),
            slope="try_divide(covariance, variance_x)",
        ),
        "city_key",
        "pair_count",
        "slope",
        intercept="mean_y - slope * mean_x",
        rmse_before="rmse_before",
        # The bounds hold in exact arithmetic; they only remove floating-point noise from a perfect fit.
        rmse_after="least(rmse_before, sqrt(greatest(variance_y - slope * covariance, 0)))",
    )
