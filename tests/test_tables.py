"""Test that tables remain readable as plain Parquet across writes and write failures."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from airshed.jobs import lookups
from airshed.jobs.maintenance import compact_stores
from airshed.plans.frames import empty_dataframe, union_by_name
from airshed.schemas import BASELINE_SCHEMA, ENRICHED_SCHEMA, METRICS_RECORD_SCHEMA
from airshed.sources.stores import (
    CITY_BUCKETS_KEY,
    STORED_ALERT_SCHEMA,
    BaselineTable,
    CityTable,
    Histories,
)
from airshed.sources.tables import Table
from airshed.streaming.notifications import NotificationStores
from tests.support import (
    make_arrow_table,
    timestamp_at,
    read_parquet_rows,
    get_scan_metric,
    collect_tuples,
)

ROW_SCHEMA = {"id": "bigint", "part": "string"}
STATE_SCHEMA = {"city_key": "string", "aqi": "int"}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path, ROW_SCHEMA, ["id"], {"part": "part"})


def test_rewrite_replaces_only_selected_partitions(frame, table, tmp_path):
    (tmp_path / "_notes.txt").write_text("not part of the table")
    table.append(frame(ROW_SCHEMA, [(1, "a"), (2, "b"), (3, "c"), (4, None)]))
    untouched_files = table.read(["c"]).inputFiles()
    table.rewrite(
        ["a", "b"],
        lambda df: df.where("part = 'a'").selectExpr("id + 10 AS id", "part"),
    )
    assert read_parquet_rows(tmp_path, *ROW_SCHEMA) == [(3, "c"), (4, None), (11, "a")]
    assert table.read(["c"]).inputFiles() == untouched_files
    table.replace(frame(ROW_SCHEMA, []))
    assert (
        read_parquet_rows(tmp_path, "id") == [] and (tmp_path / "_notes.txt").exists()
    )


def test_failed_write_leaves_table_unchanged(spark, frame, table):
    table.append(frame(ROW_SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            spark.range(4).selectExpr(
                "id", "IF(id = 3, raise_error('executor lost'), 'a') AS part"
            )
        )
    table.restore()
    assert collect_tuples(table.read()) == [(1, "a")]


def test_recovers_partition_lost_during_overwrite(
    frame, table, tmp_path, tmp_path_factory, fail_once
):
    table.append(frame(ROW_SCHEMA, [(1, "a"), (2, "a"), (3, "b")]))
    fail_once(tmp_path.name)
    with pytest.raises(OSError, match="storage went away"):
        table.rewrite(None, lambda df: df.where("id > 1"))
    # Simulate a crash after Spark deletes a partition but before it moves the replacement into place.
    (tmp_path / "part=a").rename(tmp_path_factory.mktemp("lost") / "part=a")
    table.append(frame(ROW_SCHEMA, [(4, "a")]))
    table.rewrite(None, lambda df: df.where("id > 1"))
    assert (
        read_parquet_rows(tmp_path, "id") == [(2,), (3,), (4,)]
        and not table.is_being_written
    )


def test_orphaned_task_output_is_not_committed_by_next_write(frame, table, tmp_path):
    orphaned_task_dir = tmp_path / "_temporary/0/task_1_0001_m_000000/part=a"
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table({"id": "bigint"}, [(1,)]),
        orphaned_task_dir / "part-00000.parquet",
    )
    table.append_new(frame(ROW_SCHEMA, [(1, "a")]))
    assert read_parquet_rows(tmp_path, *ROW_SCHEMA) == [(1, "a")]


def test_append_new_reads_only_target_partition_and_writes_one_file(
    spark, frame, table
):
    table.append(frame(ROW_SCHEMA, [(1, "a"), (2, "b")]))
    (other_partition_file,) = table.read(["a"]).inputFiles()
    # Corrupt the other partition so that any attempt to read it fails.
    Path(urlparse(other_partition_file).path).write_text("unreadable")
    table.append_new(
        spark.range(2, 90, numPartitions=8).selectExpr("id", "'b' AS part")
    )
    assert table.read(["b"]).count() == 88 and len(table.read(["b"]).inputFiles()) == 2


def test_upsert_rewrites_one_bucket_using_original_bucket_count(spark, frame, tmp_path):
    spark.conf.set(CITY_BUCKETS_KEY, "5")
    CityTable(spark, tmp_path, STATE_SCHEMA).upsert(
        frame(STATE_SCHEMA, [(f"c{n}", 1) for n in range(100)])
    )
    spark.conf.unset(CITY_BUCKETS_KEY)
    table = CityTable(spark, tmp_path, STATE_SCHEMA)
    files_before = set(table.read().inputFiles())
    table.upsert(frame(STATE_SCHEMA, [("c7", 2)]))
    assert (
        len(files_before) == 5
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert Counter(read_parquet_rows(tmp_path, "aqi")) == {(1,): 99, (2,): 1}


def test_city_lookup_scans_one_file(spark, frame, tmp_path):
    cities = [{"city_key": f"ç{n}", "city": f"Ç{n}"} for n in range(200)]
    stores = NotificationStores(spark, tmp_path)
    baselines = BaselineTable(spark, tmp_path / "baselines")
    stores.latest.replace(frame(ENRICHED_SCHEMA, cities))
    baselines.replace(frame(BASELINE_SCHEMA, cities))
    for result_df in (
        lookups.get_city_records(stores, "latest", "Ç7"),
        lookups.get_city_baseline(baselines, " Ç7\t"),
    ):
        assert [row.city for row in result_df.collect()] == ["Ç7"] and get_scan_metric(
            result_df, "numFiles"
        ) == 1
    assert (
        len(baselines.read().inputFiles()) == 8
        and lookups.get_city_records(stores, "latest", " ç7").isEmpty()
    )


def test_alert_lookup_prunes_partitions_by_risk_level(spark, frame, tmp_path):
    levels = ["NORMAL", "ELEVATED", "HIGH_RISK", "SEVERE", "", "a/b", None]
    stores = Histories(spark, tmp_path)
    rows = [
        {"reading_id": n, "risk_level": level, "record_date": timestamp_at().date()}
        for n, level in enumerate(levels)
    ]
    stores.alerts.append(frame(STORED_ALERT_SCHEMA, rows))
    # Corrupt two risk level partitions so that any attempt to read them fails.
    for file in [
        *tmp_path.rglob("risk=NORMAL/*.parquet"),
        *tmp_path.rglob("risk=ELEVATED/*.parquet"),
    ]:
        file.write_text("unreadable")
    assert collect_tuples(
        lookups.get_alerts_by_risk_level(stores), "reading_id", "list_position"
    ) == [(2, 2), (3, 1)]
    assert collect_tuples(
        lookups.get_alerts_by_risk_level(stores, ["", "SEVERE"]), "risk_level"
    ) == [("",), ("SEVERE",)]


def test_compaction_merges_files_and_city_lookup_skips_most_rows(spark, tmp_path):
    stores = NotificationStores(spark, tmp_path)
    num_batches = 4
    batch_size = 50_000
    for batch_index in range(num_batches):
        batch_df = spark.range(
            batch_index, num_batches * batch_size, num_batches
        ).selectExpr(
            "id AS reading_id",
            "'c' || id % 4000 AS city_key",
            f"TIMESTAMP '{timestamp_at()}' AS recorded_at",
            f"DATE '{timestamp_at().date()}' AS record_date",
        )
        stores.metrics.append(
            union_by_name(batch_df, empty_dataframe(spark, METRICS_RECORD_SCHEMA))
        )

    def get_scanned_fraction() -> float:
        result_df = lookups.get_city_records(stores, "metrics", "C2000")
        assert len(result_df.collect()) == 50
        return get_scan_metric(result_df, "numOutputRows") / (num_batches * batch_size)

    assert get_scanned_fraction() <= 1 / num_batches
    compact_stores(stores, timestamp_at())
    (compacted_file,) = stores.metrics.read().inputFiles()
    assert (
        get_scanned_fraction() <= 0.2
        and stores.metrics.read().count() == num_batches * batch_size
    )
    compact_stores(stores, timestamp_at())
    assert stores.metrics.read().inputFiles() == [compacted_file]
