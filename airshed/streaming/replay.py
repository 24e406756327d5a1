"""Replay archived data through a streaming job to backfill its tables or to test it."""

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from airshed.functions.times import timestamp_literal
from airshed.jobs.ingestion import Responses
from airshed.plans.actions import run_concurrently
from airshed.plans.frames import project, union_by_name, aggregate_by
from airshed.schemas import Schema
from airshed.sources.files import COMPRESSION, StorageFolder
from airshed.sources.inputs import DEFAULT_BATCH_LIMIT, BatchLimit, read_parquet_stream
from airshed.sources.topics import Topics
from airshed.streaming.batches import AVAILABLE_NOW_TRIGGER, StreamingJob, await_all
from airshed.streaming.ingestion import build_progress_marker, start_ingestion
from airshed.streaming.landing import PROGRESS_FEED, LandingZone

REPLAY_STAGES = 2

# A row-wise transformation from records to a job's input format.
Encoder = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StreamInputFolder:
    """An input folder for a file stream. Each delivery becomes visible atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._spark = spark
        self._schema = schema
        self._folder = StorageFolder(spark, path)
        self._folder.make("landed")

    def deliver(
        self, rows: DataFrame, order_by: str | None = None, encode: Encoder = _identity
    ) -> None:
        """Write rows to the folder. With `order_by`, batches follow that order wherever a batch limit splits the rows."""
        if order_by:
            rows = rows.repartitionByRange(expr(order_by))
        delivery_id = uuid.uuid4().hex
        writer = project(encode(rows), *self._schema).write.options(
            maxRecordsPerFile=0, compression=COMPRESSION
        )
        writer.parquet(self._folder / f"held/{delivery_id}")
        self._folder.release_in_order(f"held/{delivery_id}", f"landed/{delivery_id}")

    def follow(self, limit: BatchLimit | None = DEFAULT_BATCH_LIMIT) -> DataFrame:
        return read_parquet_stream(
            self._spark, self._folder / "landed", self._schema, limit
        )


def build_stage_predicates(
    rows: DataFrame, order_by: str, stages: int = REPLAY_STAGES
) -> list[str]:
    """Build predicates that split rows into consecutive, similarly sized stages by a non-null integer expression."""
    quantiles = ", ".join(str(stage / stages) for stage in range(1, stages + 1))
    upper_bounds = (
        rows.selectExpr(
            f"percentile_approx({order_by}, array({quantiles}), 100)"
        ).first()[0]
        or []
    )
    cumulative_predicates = [
        "false",
        *(f"{order_by} <= {bound}" for bound in upper_bounds[:-1]),
        "true",
    ]
    return [
        f"NOT ({previous}) AND {current}"
        for previous, current in pairwise(cumulative_predicates)
    ]


def replay(
    rows: DataFrame,
    order_by: str,
    folder: str,
    job: StreamingJob,
    stages: int = REPLAY_STAGES,
    limit: BatchLimit = DEFAULT_BATCH_LIMIT,
    encode: Encoder = _identity,
) -> None:
    """Deliver rows in stages by `order_by`, running the job from its checkpoint after each until it has caught up.

    `encode` is applied after range partitioning, so large messages are built once and never shuffled.
    """
    input_folder = StreamInputFolder(
        rows.sparkSession, f"{folder}/inbox", dict(encode(rows).dtypes)
    )
    for predicate in build_stage_predicates(rows, order_by, stages):
        input_folder.deliver(rows.where(predicate), order_by, encode)
        await_all(
            job(
                input_folder.follow(limit), folder=folder, trigger=AVAILABLE_NOW_TRIGGER
            )
        )


def replay_responses(
    responses: Responses,
    topics: Topics,
    folder: str,
    marker_times: Sequence[datetime] = (),
) -> None:
    """Replay responses through streaming ingestion, with a stage for each of the ascending `marker_times` and one for the rest.

    The original landing times are not recorded, so they are simulated: half of the responses land just before the
    progress marker that covers them, and the others one stage earlier.
    """
    spark = responses.weather_polls.sparkSession
    landing_zone = LandingZone(spark, f"{folder}/landing")
    feeds = responses._asdict()
    final_marker = aggregate_by(
        union_by_name(*(feed.select("fetched_at") for feed in responses)),
        fetched_at="max(fetched_at)",
    )
    due_stage_expr = " + ".join(
        [
            "0",
            *(
                f"int(fetched_at > {timestamp_literal(marker_time)})"
                for marker_time in marker_times
            ),
        ]
    )
    for stage, marker in enumerate(
        [
            *(
                build_progress_marker(spark, marker_time)
                for marker_time in marker_times
            ),
            final_marker,
        ]
    ):
        stage_predicate = (
            f"greatest({due_stage_expr} - pmod(xxhash64(fetched_at), 2), 0) = {stage}"
        )
        run_concurrently(
            spark,
            *(
                partial(landing_zone.land, name, feed.where(stage_predicate))
                for name, feed in feeds.items()
            ),
        )
        landing_zone.land(PROGRESS_FEED, marker)
        await_all(
            start_ingestion(
                *landing_zone.follow(), topics, folder, AVAILABLE_NOW_TRIGGER
            )
        )
