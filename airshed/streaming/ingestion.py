"""Streaming ingestion that joins responses from three feeds as they land.

A stream-stream join matches each poll's weather and pollution responses. A reading is published only once and must
reference its matching secondary-source fetch. The feeds do not indicate whether such a fetch is still in flight, so
the producer signals completeness with progress markers instead of the job relying on a timeout.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.times import DAY, SECOND, timestamp_literal, utc_date
from airshed.jobs.ingestion import Responses
from airshed.operators import ingestion
from airshed.plans.actions import run_concurrently
from airshed.plans.checkpoints import checkpoint_with_count
from airshed.plans.frames import with_columns, project, union_by_name
from airshed.schemas import (
    GAS_FIELDS,
    PARTICULATE_FIELDS,
    POSITION_FIELDS,
    VALIDATION_FIELDS,
    WEATHER_FIELDS,
    Schema,
    select_fields,
)
from airshed.sources.messages import route_readings
from airshed.sources.responses import (
    SECONDARY_NUMERIC_FIELDS,
    parse_pollution,
    parse_secondary,
    parse_weather,
)
from airshed.sources.tables import Table
from airshed.sources.topics import Topics
from airshed.streaming.batches import (
    DEFAULT_TRIGGER,
    MicroBatch,
    Trigger,
    start_batches,
)

log = logging.getLogger(__name__)

# A progress marker is the producer's guarantee that all responses fetched up to this time have landed.
PROGRESS_MARKER_SCHEMA = {"fetched_at": "timestamp"}

_RESPONSE_POSITION_COLUMNS = {f"answered_{axis}": axis for axis in POSITION_FIELDS}

# Each table also has a `micros` column: the time that a progress marker must reach to cover the row.
_PARSED_FETCH_SCHEMA = {
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    **POSITION_FIELDS,
    **select_fields(VALIDATION_FIELDS, *SECONDARY_NUMERIC_FIELDS),
}
_JOINED_POLL_SCHEMA = {
    "poll_id": "bigint",
    "city": "string",
    "fetched_at": "timestamp",
    "aqi": "int",
    **POSITION_FIELDS,
    **dict.fromkeys(_RESPONSE_POSITION_COLUMNS, "double"),
    **WEATHER_FIELDS,
    **PARTICULATE_FIELDS,
    **GAS_FIELDS,
}

# Sentinel used until the first progress marker arrives; earlier than any response.
_NO_PROGRESS_MARKER = -(2**62)


def build_progress_marker(spark: SparkSession, complete_until: datetime) -> DataFrame:
    return spark.sql(f"SELECT {timestamp_literal(complete_until)} AS fetched_at")


def open_late_fetch_table(spark: SparkSession, folder: str) -> Table:
    """Open the table of late fetches, which landed after a progress marker that covers them."""
    return _open_day_partitioned_table(
        spark, f"{folder}/late_fetches", _PARSED_FETCH_SCHEMA
    )


def join_poll_streams(
    responses: Responses, progress: DataFrame, max_delay_seconds: int | None = None
) -> DataFrame:
    """Emit one row per poll as soon as both streams have a usable response; `micros` is the later fetch time.

    By default each side waits indefinitely for the other, and duplicates are dropped however late they land. The cost
    is that Spark's state store retains every poll's parsed values. With `max_delay_seconds`, responses match only if
    they were fetched at most that far apart, and each is evicted from state once the progress markers have passed it
    by twice that interval.

    The position columns hold the requested coordinates, which are used to match the secondary source. The weather
    provider's own coordinates are in `answered_latitude` and `answered_longitude`.
    """
    weather, pollution = (
        _deduplicate_responses(
            parsed.where("usable"), "poll_id", progress, max_delay_seconds
        )
        for parsed in (
            parse_weather(responses.weather_polls),
            parse_pollution(responses.pollution_polls),
        )
    )
    weather = project(
        weather,
        "poll_id AS other_id",
        *WEATHER_FIELDS,
        other_at="fetched_at",
        **_RESPONSE_POSITION_COLUMNS,
    )
    join_condition = "poll_id = other_id"
    if max_delay_seconds is not None:
        # Spark uses this time range to determine how long to retain state for each side.
        max_delay = f"INTERVAL {max_delay_seconds} SECONDS"
        join_condition += f" AND other_at >= fetched_at - {max_delay} AND other_at <= fetched_at + {max_delay}"
    joined = pollution.join(weather, expr(join_condition))
    return project(
        joined,
        *_JOINED_POLL_SCHEMA,
        micros="unix_micros(greatest(fetched_at, other_at))",
    )


def start_ingestion(
    responses: Responses,
    progress: DataFrame,
    topics: Topics,
    folder: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    max_delay_seconds: int | None = None,
) -> StreamingQuery:
    """Publish each poll's reading once, even if its responses are duplicated or land out of order.

    A poll is published as soon as the latest marker (`PROGRESS_MARKER_SCHEMA`) in the `progress` stream covers both of
    its responses. Each marker therefore releases the joined polls since the previous marker, so no per-poll status is
    needed. A fetch that lands after a marker covering it is logged and stored (see `open_late_fetch_table`), and can
    still match unpublished polls. A marker must never be read before the responses it covers, so the streams must
    either come from a single `LandingZone` or have no batch limit.

    State grows with every poll unless `max_delay_seconds` is set. Setting it requires a second guarantee from the
    producer: a poll's two responses are fetched at most that far apart, and no response lags a marker by that much.
    Responses outside this bound may be dropped, and only a batch run recovers them. The value must be chosen before
    the job first starts in a given `folder`.
    """
    if max_delay_seconds is not None and max_delay_seconds < 1:
        raise ValueError("The patience must be at least a second")
    spark = progress.sparkSession
    poll_table, fetch_table = _open_day_partitioned_table(
        spark, f"{folder}/pairs", _JOINED_POLL_SCHEMA
    ), _open_day_partitioned_table(spark, f"{folder}/fetches", _PARSED_FETCH_SCHEMA)
    marker_table, late_fetch_table = _open_day_partitioned_table(
        spark, f"{folder}/marks", {"batch": "string"}
    ), open_late_fetch_table(spark, folder)
    committed_marker = None

    def process_batch(batch: MicroBatch) -> None:
        nonlocal committed_marker
        if committed_marker is None:
            previous_markers = marker_table.read(where=f"batch != '{batch.name}'")
            (committed_marker,) = previous_markers.selectExpr(
                f"coalesce(max(micros), {_NO_PROGRESS_MARKER})"
            ).first()
        latest_marker = max(committed_marker, *batch.figures)
        new_polls, new_fetches = (
            batch.rows.where(f"{key} IS NOT NULL") for key in ("poll_id", "fetch_id")
        )
        late_fetches = new_fetches.where(f"micros <= {committed_marker}")
        late_count, *_ = run_concurrently(
            spark,
            late_fetches.count,
            lambda: batch.append(poll_table, new_polls),
            lambda: batch.append(fetch_table, new_fetches),
        )
        if late_count:
            log.warning(
                "%d second-source fetches landed after a progress mark that covers them",
                late_count,
            )
            batch.append(late_fetch_table, late_fetches)

        late_polls = project(
            new_polls.where(f"micros <= {committed_marker}"), *_JOINED_POLL_SCHEMA
        )
        _publish_readings(
            union_by_name(
                late_polls,
                _read_time_range(poll_table, committed_marker + 1, latest_marker),
            ),
            fetch_table,
            topics,
            batch.name,
        )
        if latest_marker > committed_marker:
            batch.append(
                marker_table,
                spark.sql(
                    f"SELECT '{batch.name}' AS batch, {latest_marker}L AS micros"
                ),
            )
            committed_marker = latest_marker

    fetches = _deduplicate_responses(
        parse_secondary(responses.secondary_fetches),
        "fetch_id",
        progress,
        max_delay_seconds,
    )
    # Markers come first in the union so that Spark discovers them before it lists the responses they cover.
    events = union_by_name(
        project(progress, mark="unix_micros(fetched_at)"),
        join_poll_streams(responses, progress, max_delay_seconds),
        with_columns(fetches, micros="unix_micros(fetched_at)"),
    )
    return start_batches(
        events,
        process_batch,
        folder,
        trigger,
        figures=[f"coalesce(max(mark), {_NO_PROGRESS_MARKER})"],
    )


def _deduplicate_responses(
    parsed: DataFrame, key: str, progress: DataFrame, max_delay_seconds: int | None
) -> DataFrame:
    """Deduplicate responses. With `max_delay_seconds`, add progress markers as null-`key` rows that carry the watermark.

    Only markers advance the watermark, so a response with a far-future timestamp cannot evict others from state.
    """
    if max_delay_seconds is None:
        return parsed.dropDuplicates([key])
    markers = progress.withWatermark("fetched_at", f"{max_delay_seconds} seconds")
    return union_by_name(markers, parsed).dropDuplicates([key, "fetched_at"])


def _publish_readings(
    ready_polls: DataFrame, fetch_table: Table, topics: Topics, delivery_id: str
) -> None:
    ready_polls, poll_count, (min_micros, max_micros) = checkpoint_with_count(
        ready_polls, "unix_micros(min(fetched_at))", "unix_micros(max(fetched_at))"
    )
    if poll_count:
        candidate_fetches = _read_time_range(
            fetch_table,
            min_micros - ingestion.SECONDARY_MAX_AGE_SECONDS * SECOND,
            max_micros,
        )
        joined = (
            ingestion.attach_secondary(ready_polls, candidate_fetches)
            .drop(*POSITION_FIELDS)
            .withColumnsRenamed(_RESPONSE_POSITION_COLUMNS)
        )
        topics.publish_routed(
            ingestion.to_readings(ingestion.with_validation(joined)),
            route_readings,
            delivery_id,
            poll_count,
        )


def _open_day_partitioned_table(
    spark: SparkSession, path: str, schema: Schema
) -> Table:
    """Open a table keyed by its first column and partitioned by the epoch day of `micros`."""
    partitioning = {"day": f"unix_date({utc_date('timestamp_micros(micros)')})"}
    return Table(
        spark,
        path,
        {**schema, "micros": "bigint"},
        list(schema)[:1],
        partitioning,
        ["micros"],
    )


def _read_time_range(table: Table, start_micros: int, end_micros: int) -> DataFrame:
    days = [
        day
        for day in table.partitions()
        if start_micros <= end_micros
        and start_micros // DAY <= int(day) <= end_micros // DAY
    ]
    return table.read(days, f"micros BETWEEN {start_micros} AND {end_micros}")
