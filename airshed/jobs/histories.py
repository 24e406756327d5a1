"""Load the metrics and alert history tables and apply their retention policy."""

from collections.abc import Collection
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from airshed.functions.times import timestamp_literal, utc_date
from airshed.jobs.ingestion import Responses, ingest
from airshed.operators.alerts import build_alert_records, decide_alerts
from airshed.operators.enrichment import enrich_readings, with_record_time
from airshed.operators.histories import build_retention_report
from airshed.operators.readings import build_arrival_order, prepare_readings
from airshed.plans.actions import run_concurrently
from airshed.plans.checkpoints import checkpoint
from airshed.plans.frames import union_by_name, aggregate_by
from airshed.settings import DEFAULTS, Settings
from airshed.sources.stores import Histories
from airshed.sources.tables import Table, is_bulk_write

RETENTION_DAYS = 7


def store_metrics(
    enriched: DataFrame, histories: Histories, bulk: bool = False
) -> None:
    """Append enriched readings to the metrics history, skipping those already stored."""
    histories.metrics.append_new(with_record_time(enriched), bulk)


def store_alerts(decisions: DataFrame, histories: Histories) -> None:
    """Build alert records from the decisions and append those not already in the alert history."""
    histories.alerts.append_new(checkpoint(build_alert_records(decisions)))


def analyse_archive(
    readings: DataFrame,
    baselines: DataFrame,
    histories: Histories,
    settings: Settings = DEFAULTS,
) -> None:
    """Enrich raw readings, evaluate alerts, and store the resulting metrics and alerts.

    Alerting needs only a few columns, so recomputing them is cheaper than persisting the full enriched rows.
    """
    prepared = prepare_readings(readings)
    row_count, day_count = (
        with_record_time(prepared)
        .selectExpr("count(*)", "count(DISTINCT record_date)")
        .first()
    )
    arrival_order = build_arrival_order(prepared, row_count)
    enriched = enrich_readings(prepared, baselines, settings, arrival_order)
    run_concurrently(
        readings.sparkSession,
        lambda: store_metrics(
            enriched,
            histories,
            is_bulk_write(readings.sparkSession, row_count, day_count),
        ),
        lambda: store_alerts(
            decide_alerts(enriched, settings, arrival_order), histories
        ),
    )


def replay_polls(
    responses: Responses,
    baselines: DataFrame,
    histories: Histories,
    settings: Settings = DEFAULTS,
) -> None:
    """Run the full pipeline, from landed provider responses to stored metrics and alerts."""
    analyse_archive(ingest(responses), baselines, histories, settings)


def retention_cutoff(now: datetime, retention_days: int) -> datetime:
    if retention_days < 1:
        raise ValueError("days must be positive")
    return now - timedelta(days=retention_days)


def delete_expired_rows(
    history: Table, cutoff: datetime, also: Collection[str] = ()
) -> None:
    """Delete rows recorded strictly before the cutoff by rewriting their date partitions, plus any listed in `also`."""
    cutoff_sql = timestamp_literal(cutoff)
    expired_rows = history.read(
        where=f"record_date <= {utc_date(cutoff_sql)} AND recorded_at < {cutoff_sql}"
    )
    is_retained = (
        f"record_date >= {utc_date(cutoff_sql)} AND recorded_at >= {cutoff_sql}"
    )
    history.rewrite(
        {*history.partitions_of(expired_rows), *also},
        lambda df: df.where(is_retained),
        in_ranges=True,
    )


def apply_retention(
    histories: Histories, now: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete expired rows from both history tables and return deleted and retained row counts per store and day."""
    cutoff = retention_cutoff(now, retention_days)

    def apply_table_retention(name: str, history: Table) -> DataFrame:
        history.restore()
        counts_before = checkpoint(
            aggregate_by(history.read(), ["record_date"], rows_before="count(*)")
        )
        delete_expired_rows(history, cutoff)
        return build_retention_report(counts_before, history.read()).selectExpr(
            f"'{name}' AS store_name", "*"
        )

    return union_by_name(
        *run_concurrently(
            histories.spark,
            *(
                partial(apply_table_retention, *item)
                for item in histories.by_name().items()
            ),
        )
    )
