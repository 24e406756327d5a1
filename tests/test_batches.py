"""Test the micro-batch metadata that a streaming job gets without rescanning the batch."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from airshed.sources.stores import CityTable
from airshed.streaming.batches import start_batches

ROW_SCHEMA = {"city_key": "string", "aqi": "int"}


def test_only_uncommitted_batch_is_flagged_as_retry_after_restart(feeder):
    calls = []

    def handle_batch(batch):
        calls.append((batch.rows.first().aqi, batch.may_be_retry))
        if len(calls) == 3:
            raise OSError("storage went away")

    feed = feeder(ROW_SCHEMA, partial(start_batches, handle=handle_batch))
    feed([("arden", 1)])
    feed([("arden", 2)])
    with pytest.raises(StreamingQueryException):
        feed([("arden", 3)])
    feed([("arden", 4)])
    assert calls == [(1, True), (2, False), (3, False), (3, True), (4, False)]


def test_batch_metrics_report_affected_partitions(spark, frame, tmp_path, feeder):
    table = CityTable(spark, tmp_path / "table", ROW_SCHEMA)
    partitions = []
    rows = [(f"city {number}", number) for number in range(40)]
    metrics = [table.partition_set("aqi < 2")]
    feeder(
        ROW_SCHEMA,
        partial(
            start_batches,
            handle=lambda batch: partitions.extend(*batch.figures),
            figures=metrics,
        ),
    )(rows)

    assert sorted(partitions) == sorted(
        table.partitions_of(frame(ROW_SCHEMA, rows[:2]))
    )
    table.append(frame(ROW_SCHEMA, rows))
    assert sorted(
        table.belonging_in(partitions, frame(ROW_SCHEMA, rows)).collect()
    ) == sorted(table.read(partitions).collect())
    assert table.belonging_in([], frame(ROW_SCHEMA, rows)).isEmpty()
