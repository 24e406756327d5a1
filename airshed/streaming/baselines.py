"""Compare streaming readings with static baselines, or with a baseline table that is rebuilt while the stream runs."""

import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.operators.baselines import with_baseline
from airshed.operators.readings import (
    UNSLICED_ARRIVAL_ORDER,
    build_arrival_order,
    prepare_readings,
)
from airshed.plans.checkpoints import checkpoint_with_count
from airshed.plans.frames import with_columns, project
from airshed.schemas import ENRICHED_SCHEMA, select_fields
from airshed.sources.stores import BaselineTable
from airshed.sources.tables import Table
from airshed.streaming.batches import (
    DEFAULT_TRIGGER,
    MicroBatch,
    Trigger,
    start_batches,
)

REFRESH_SECONDS = 3600

DEVIATION_SCHEMA = select_fields(
    ENRICHED_SCHEMA,
    "reading_id",
    "city_key",
    "aqi",
    "baseline_aqi",
    "aqi_deviation_percent",
)


class RefreshingBaselines:
    """A cached snapshot of a baseline table, reloaded once the refresh interval has elapsed."""

    def __init__(
        self,
        table: BaselineTable,
        refresh_seconds: float = REFRESH_SECONDS,
        clock: Callable[[], float] = time.monotonic,
    ):
        self._table = table
        self._refresh_seconds = refresh_seconds
        self._clock = clock
        self._copy = None
        self._due_at = float("-inf")
        self.version = 0

    def current(self) -> DataFrame:
        """Return the current baselines. A due refresh is retried on every call while the table is empty or being rebuilt."""
        now = self._clock()
        if now >= self._due_at and self._refresh():
            self._due_at = now + self._refresh_seconds
        return self._copy

    def _refresh(self) -> bool:
        """Snapshot the table and return whether the snapshot is consistent and non-empty.

        An inconsistent snapshot never replaces a previously cached version.
        """
        baselines = self._table.read()

        def is_unchanged() -> bool:
            return not self._table.is_being_written and {*baselines.inputFiles()} == {
                *self._table.read().inputFiles()
            }

        try:
            snapshot, row_count, (version,) = checkpoint_with_count(
                baselines, "coalesce(max(version), 0)"
            )
        except (Py4JJavaError, PySparkException):
            if self._copy is None or is_unchanged():
                raise
            return False
        if (is_consistent := is_unchanged()) or not self.version:
            self._copy, self.version = snapshot, version
        return is_consistent and row_count > 0


def compute_live_deviations(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each raw reading's baseline deviation (`DEVIATION_SCHEMA`) with a stateless stream-static join.

    Spark plans each batch from the size of the baselines: it broadcasts a small table, and otherwise splits the
    partitions skewed by a hot city.
    """
    return project(
        with_baseline(prepare_readings(readings), baselines, UNSLICED_ARRIVAL_ORDER),
        *DEVIATION_SCHEMA,
    )


def start_fixed_deviations(
    readings: DataFrame,
    baselines: DataFrame,
    target: str,
    folder: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Write the output of `compute_live_deviations` to a file sink. The baselines must not change while the query runs."""
    writer = compute_live_deviations(readings, baselines).writeStream.trigger(**trigger)
    return writer.start(target, "parquet", checkpointLocation=f"{folder}/checkpoint")


def open_deviation_table(spark: SparkSession, path: str) -> Table:
    """Open the table of per-reading deviations (`DEVIATION_SCHEMA`), partitioned by the `baseline_version` used."""
    schema = {
        **select_fields(DEVIATION_SCHEMA, "reading_id", "city_key"),
        "baseline_version": "int",
        **DEVIATION_SCHEMA,
    }
    return Table(
        spark, path, schema, ["reading_id"], {"baseline_version": "baseline_version"}
    )


def start_deviations(
    readings: DataFrame,
    baselines: RefreshingBaselines,
    target: Table,
    folder: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append each raw reading's deviation to `target`, using the baselines that were current when it arrived.

    See `open_deviation_table` for the target table.
    """

    def process_batch(batch: MicroBatch) -> None:
        new_readings, (min_id, max_id) = batch.rows, batch.figures
        if batch.may_be_retry:
            # An earlier attempt may have used different baselines, so its rows can be in any version's partition.
            new_readings = new_readings.join(
                target.read(where=f"reading_id BETWEEN {min_id} AND {max_id}"),
                "reading_id",
                "anti",
            )
        deviations = with_baseline(
            new_readings,
            baselines.current(),
            build_arrival_order(batch.rows, batch.count),
        )
        target.append(with_columns(deviations, baseline_version=str(baselines.version)))

    aqi_readings = prepare_readings(readings).select("reading_id", "city_key", "aqi")
    return start_batches(
        aqi_readings,
        process_batch,
        folder,
        trigger,
        figures=["min(reading_id)", "max(reading_id)"],
    )
