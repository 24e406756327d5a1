"""Streaming tables built from the raw feed: current conditions, hourly metrics, deduplicated readings and outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.scoring import HIGH_RISK_AQI
from airshed.functions.text import live_key
from airshed.functions.times import (
    EVENT_TIME,
    HOUR,
    epoch_hour,
    micros_between,
    period_start,
    seconds_between,
    utc_date,
)
from airshed.operators.enrichment import with_health, with_record_time
from airshed.operators.readings import key_by_city, prepare_readings
from airshed.plans.checkpoints import checkpoint
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by
from airshed.plans.sequences import first_row_per_key
from airshed.schemas import ENRICHED_SCHEMA, READING_SCHEMA, select_fields
from airshed.sources.stores import RECORD_DATE_PARTITIONING, CityTable
from airshed.sources.tables import Table
from airshed.streaming.batches import (
    DEFAULT_TRIGGER,
    MicroBatch,
    Trigger,
    start_batches,
)

_CONDITIONS_SCHEMA = {
    **select_fields(
        ENRICHED_SCHEMA,
        "reading_id",
        "city",
        "received_at",
        "observed_at",
        "aqi",
        "pm25",
        "pm10",
    ),
    **select_fields(ENRICHED_SCHEMA, "health_score", "risk_level", "primary_driver"),
}

HOURLY_METRICS_SCHEMA = {
    "city_key": "string",
    "hour_start": "timestamp",
    "reading_count": "bigint",
    "avg_aqi": "double",
    "max_aqi": "int",
    "high_risk_count": "bigint",
}

_HOUR_KEYS = ["city_key", "hour_start", "record_date"]

OUTAGE_SCHEMA = {
    "city_key": "string",
    "last_seen_at": "timestamp",
    "resumed_at": "timestamp",
    "silent_seconds": "double",
}


def open_conditions_table(spark: SparkSession, path: str) -> CityTable:
    """Open the table with one row per city, holding its latest reading and its reading count."""
    return CityTable(
        spark,
        path,
        {"city_key": "string", **_CONDITIONS_SCHEMA, "reading_count": "bigint"},
    )


def open_hourly_table(spark: SparkSession, path: str) -> Table:
    """Open the `HOURLY_METRICS_SCHEMA` table. Each row also stores the average's sum and count, and its `last_batch`."""
    internal_fields = {
        "aqi_total": "bigint",
        "aqi_count": "bigint",
        "last_batch": "string",
        "record_date": "date",
    }
    return Table(
        spark,
        path,
        {**HOURLY_METRICS_SCHEMA, **internal_fields},
        _HOUR_KEYS,
        RECORD_DATE_PARTITIONING,
        ["city_key"],
    )


def open_reading_table(spark: SparkSession, path: str) -> Table:
    """Open a table of full raw readings, partitioned by observation date and sorted by `hour` for data skipping."""
    schema = {
        **READING_SCHEMA,
        "city_key": "string",
        "hour": "bigint",
        "record_date": "date",
    }
    return Table(
        spark, path, schema, ["reading_id"], RECORD_DATE_PARTITIONING, ["hour"]
    )


def _with_hour(readings: DataFrame) -> DataFrame:
    return with_columns(
        with_record_time(key_by_city(readings)), hour=epoch_hour(EVENT_TIME)
    )


class OutageTracker:
    """Tracks gaps longer than `max_gap_hours` in each city's arrivals.

    Closed outages are stored. Open ones are derived from each city's last arrival, so an inactive city needs no writes.
    The latest arrival across the whole feed serves as the current time, so a replay finds the same outages as the
    live run.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_hours: int = 3):
        self._limit = max_gap_hours * HOUR
        keys = ("city_key", "last_seen_at")
        self._closed = Table(
            spark,
            f"{folder}/closed",
            OUTAGE_SCHEMA,
            keys,
            {"day": utc_date("resumed_at")},
        )
        self._last_seen = CityTable(
            spark, f"{folder}/last_seen", select_fields(OUTAGE_SCHEMA, *keys)
        )

    def read(self) -> DataFrame:
        """Return all outages (`OUTAGE_SCHEMA`) with a `status` of open or closed."""
        last_seen = self._last_seen.read()
        open_outages = self._long(
            last_seen.withColumn(
                "present", last_seen.selectExpr("max(last_seen_at)").scalar()
            ),
            "present",
        )
        outages = union_by_name(
            with_columns(self._closed.read(), status="'closed'"),
            with_columns(open_outages, status="'open'"),
        )
        return project(outages, *OUTAGE_SCHEMA, "status")

    def record(self, batch: MicroBatch) -> None:
        """Store the outages closed by a batch of arrivals, then update each city's last-seen time.

        This order makes retries safe: if a city's last-seen time has advanced, its outages are already stored.
        """
        # An outage cannot fit inside a period as long as the gap threshold, so only its first and last arrivals matter.
        period_bounds = {"resumed_at": "min(received_at)", "until": "max(received_at)"}
        periods = aggregate_by(
            batch.rows,
            ["city_key", period_start("received_at", self._limit)],
            **period_bounds,
        )
        periods = checkpoint(periods.select("city_key", *period_bounds))
        previous_state = self._last_seen.of_cities(periods)
        activity = union_by_name(
            periods, project(previous_state, "city_key", until="last_seen_at")
        )
        # Rows from the previous state have a null `resumed_at`, so they sort first.
        preceding_window = "PARTITION BY city_key ORDER BY resumed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        gaps = with_columns(
            activity, last_seen_at=f"max(until) OVER ({preceding_window})"
        )
        batch.append(self._closed, self._long(gaps, "resumed_at"))
        self._last_seen.upsert(
            aggregate_by(activity, ["city_key"], last_seen_at="max(until)")
        )

    def _long(self, gaps: DataFrame, end_column: str) -> DataFrame:
        outages = gaps.where(
            f"city_key != '' AND {micros_between('last_seen_at', end_column)} > {self._limit}"
        )
        return with_columns(
            outages, silent_seconds=seconds_between("last_seen_at", end_column)
        )


def start_conditions(
    readings: DataFrame,
    target: CityTable,
    folder: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert each city's highest-id reading into `target` (see `open_conditions_table`), regardless of batch order."""
    conditions = aggregate_by(
        with_health(prepare_readings(readings)),
        ["city_key"],
        newest=f"max_by(struct({', '.join(_CONDITIONS_SCHEMA)}), reading_id)",
        reading_count="count(*)",
    ).select("city_key", "newest.*", "reading_count")
    return start_batches(
        conditions,
        lambda batch: target.upsert(batch.rows),
        folder,
        trigger,
        mode="update",
    )


def start_hourly_figures(
    readings: DataFrame,
    target: Table,
    too_late: Table,
    folder: str,
    max_delay_hours: int = 2,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain hourly metrics by observation time in `target`, and route late readings to `too_late`.

    Lateness is measured from each reading's own event and arrival times. A watermark would depend on other readings,
    so one sender with a fast clock would cause everyone else's readings to be dropped.

    See `open_hourly_table` for `target` and `open_reading_table` for `too_late`.
    """

    additive_metrics = {
        "reading_count": "count(*)",
        "aqi_total": "sum(aqi)",
        "aqi_count": "count(aqi)",
        "high_risk_count": f"count_if(aqi > {HIGH_RISK_AQI})",
    }

    def process_batch(batch: MicroBatch) -> None:
        on_time_readings = batch.rows.where("NOT is_late")
        batch_literal = f"'{batch.name}'"
        increments = with_columns(
            aggregate_by(
                on_time_readings, _HOUR_KEYS, **additive_metrics, max_aqi="max(aqi)"
            ),
            last_batch=batch_literal,
        )

        def merge_increments(existing: DataFrame) -> DataFrame:
            merged = aggregate_by(
                union_by_name(
                    existing,
                    increments.join(
                        existing.where(f"last_batch = {batch_literal}"),
                        _HOUR_KEYS,
                        "anti",
                    ),
                ),
                _HOUR_KEYS,
                **{metric: f"sum({metric})" for metric in additive_metrics},
                max_aqi="max(max_aqi)",
                last_batch=f"max_by(last_batch, last_batch = {batch_literal})",
            )
            return with_columns(merged, avg_aqi="try_divide(aqi_total, aqi_count)")

        target.rewrite(target.partitions_of(on_time_readings), merge_increments)
        batch.append(too_late, batch.rows.where("is_late"))

    flagged_readings = with_columns(
        _with_hour(readings),
        hour_start=period_start(EVENT_TIME, HOUR),
        is_late=f"{micros_between(EVENT_TIME, 'received_at')} > {max_delay_hours * HOUR}",
    )
    return start_batches(flagged_readings, process_batch, folder, trigger)


def start_first_copies(
    readings: DataFrame, target: Table, folder: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Deduplicate readings by city and observation time, and append the first of each to `target`.

    Duplicates can arrive arbitrarily late, so the target table (see `open_reading_table`) serves as the deduplication
    state. Each batch scans only the hours in which its readings were observed.
    """
    dedup_keys = ["city_key", "observed_at"]

    def process_batch(batch: MicroBatch) -> None:
        days, hours = batch.figures
        deduplicated = first_row_per_key(
            batch.rows,
            [*dedup_keys, "IF(observed_at IS NULL, reading_id, 0)"],
            ["reading_id"],
        )
        existing = target.read(days)
        batch.append(
            target,
            checkpoint(
                deduplicated.join(
                    existing.where(existing["hour"].isin(hours)), dedup_keys, "anti"
                )
            ),
        )

    period_aggregates = ("collect_set(string(record_date))", "collect_set(hour)")
    return start_batches(
        _with_hour(readings), process_batch, folder, trigger, figures=period_aggregates
    )


def start_outages(
    readings: DataFrame,
    target: OutageTracker,
    folder: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep an `OutageTracker` up to date. An outage stays open until its city reports again."""
    # Readings without a city still advance the current time; they are tracked under the empty key.
    arrivals = project(
        readings, "received_at", city_key=f"coalesce({live_key('city')}, '')"
    )
    return start_batches(arrivals, target.record, folder, trigger)


def start_monitoring(
    readings: DataFrame, stores: str, folder: str, trigger: Trigger = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Start all four monitoring jobs on one stream of raw readings, with their tables under `stores`."""
    spark = readings.sparkSession
    hourly_table = open_hourly_table(spark, f"{stores}/hourly")
    late_reading_table = open_reading_table(spark, f"{stores}/too_late")
    return [
        start_conditions(
            readings,
            open_conditions_table(spark, f"{stores}/conditions"),
            f"{folder}/conditions",
            trigger,
        ),
        start_hourly_figures(
            readings,
            hourly_table,
            late_reading_table,
            f"{folder}/hourly",
            trigger=trigger,
        ),
        start_first_copies(
            readings,
            open_reading_table(spark, f"{stores}/first_copies"),
            f"{folder}/first_copies",
            trigger,
        ),
        start_outages(
            readings,
            OutageTracker(spark, f"{stores}/outages"),
            f"{folder}/outages",
            trigger=trigger,
        ),
    ]
