"""Helpers for processing a stream's micro-batches with `foreachBatch`."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from airshed.plans.checkpoints import SINGLE_TASK_MAX_ROWS, scratch_scope
from airshed.sources.files import StorageFolder
from airshed.sources.tables import Table

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, str | bool]

DEFAULT_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# A streaming job's start function with all arguments bound except the input stream, `folder` and `trigger`.
StreamingJob = Callable[..., StreamingQuery | list[StreamingQuery]]

# Spark local property holding the running query's id, which is stable for the lifetime of its checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class MicroBatch(NamedTuple):
    """A materialized micro-batch: its `rows`, their `count`, the requested aggregates (`figures`) and its `name`.

    The name is stable across retries. Spark logs a batch's offsets before running it, and a failure terminates the
    query, so `may_be_retry` is true only if the batch was in the offset log at startup or is the first of a new
    checkpoint.
    """

    rows: DataFrame
    count: int
    figures: list
    name: str
    may_be_retry: bool

    def append(self, table: Table, df: DataFrame, bulk: bool = False) -> None:
        """Append rows to a table idempotently, skipping any written by an earlier attempt at this batch."""
        if self.may_be_retry:
            table.append_new(df, bulk)
        else:
            table.append(df, bulk)


def start_batches(
    stream: DataFrame,
    handle: Callable[[MicroBatch], None],
    folder: str,
    trigger: Trigger,
    mode: str = "append",
    figures: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that resumes from its checkpoint in `folder` and calls `handle` on each non-empty micro-batch.

    Each batch is materialized first so that its stateful operators run only once. It is read back in the caller's
    session because Spark disables adaptive query execution in a stateful query's session.
    """
    spark = stream.sparkSession
    checkpoint = StorageFolder(spark, f"{folder}/checkpoint")
    last_started_batch_id = max(
        (int(name) for name in checkpoint.names("offsets") if name.isdigit()), default=0
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = (
            f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id:010d}"
        )
        observation = Observation()
        with scratch_scope(spark) as scratch_dir:
            batch_df.observe(
                observation, *map(expr, ("count(*)", *figures))
            ).write.parquet(f"{scratch_dir}/batch")
            row_count, *metrics = observation.get.values()
            if row_count:
                materialized = spark.read.schema(batch_df.schema).parquet(
                    f"{scratch_dir}/batch"
                )
                materialized = (
                    materialized.coalesce(1)
                    if row_count <= SINGLE_TASK_MAX_ROWS
                    else materialized
                )
                handle(
                    MicroBatch(
                        materialized,
                        row_count,
                        metrics,
                        batch_name,
                        batch_id <= last_started_batch_id,
                    )
                )

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint.path)


def await_all(query_or_queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. On the first failure, stop the others and raise the error."""
    queries = (
        query_or_queries if isinstance(query_or_queries, list) else [query_or_queries]
    )
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
