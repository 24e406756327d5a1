"""Jobs that backfill stored rolling signals to account for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.enrichment import with_record_time
from airshed.operators.signals import (
    CORRECTED_SIGNALS,
    apply_corrections,
    compute_event_time_corrections,
)
from airshed.plans.checkpoints import checkpoint
from airshed.schemas import ENRICHED_SCHEMA, select_fields
from airshed.settings import DEFAULTS, Settings
from airshed.sources.stores import RECORD_DATE_PARTITIONING
from airshed.sources.tables import Table

SIGNAL_SCHEMA = {
    **select_fields(
        ENRICHED_SCHEMA,
        "reading_id",
        "city_key",
        "received_at",
        "observed_at",
        "aqi",
        *CORRECTED_SIGNALS.values(),
    ),
    "record_date": "date",
}


def signal_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores each reading's rolling signals and the inputs needed to recompute them."""
    return Table(spark, path, SIGNAL_SCHEMA, ["reading_id"], RECORD_DATE_PARTITIONING)


def store_signals(signals: DataFrame, table: Table) -> None:
    """Append signals computed in arrival order, skipping readings that are already in the table."""
    table.append_new(with_record_time(signals))


def correct_signals(table: Table, settings: Settings = DEFAULTS) -> DataFrame:
    """Recompute signals in event-time order, rewrite only the affected date partitions and return the corrections."""
    table.restore()
    stored = table.read()
    corrections = checkpoint(compute_event_time_corrections(stored, settings))
    if partitions := table.partitions_of(
        stored.join(corrections, "reading_id", "semi")
    ):
        table.rewrite(partitions, lambda df: apply_corrections(df, corrections))
    return corrections
