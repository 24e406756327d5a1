"""Queries that replay an archive through each streaming job, restarting it mid-replay, and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.times import EVENT_TIME
from airshed.jobs import maintenance
from airshed.jobs.serving import city_overview
from airshed.operators import alerts, ingestion, network
from airshed.plans.checkpoints import checkpoint, new_scratch_path, written
from airshed.plans.frames import project, union_by_name
from airshed.queries.archive import Archive
from airshed.queries.ingestion import merge_observations, read_topic_messages
from airshed.schemas import (
    ANALYTICS_FIELDS,
    ENRICHED_SCHEMA,
    MESSAGE_SCHEMA,
    POLL_SCHEMA,
    to_ddl,
)
from airshed.sources import messages
from airshed.sources.inputs import read_input
from airshed.sources.reports import (
    decode_report_cities,
    decode_reports,
    get_latest_report,
)
from airshed.sources.stores import BaselineTable, Histories
from airshed.sources.topics import ENRICHED_TOPIC, REPORT_TOPIC, FolderTopics
from airshed.streaming import analytics, monitoring, notifications, routing
from airshed.streaming.baselines import (
    DEVIATION_SCHEMA,
    RefreshingBaselines,
    start_fixed_deviations,
)
from airshed.streaming.batches import AVAILABLE_NOW_TRIGGER, await_all
from airshed.streaming.replay import REPLAY_STAGES, StreamInputFolder, replay


def stream_merge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each poll's weather and pollution data with a stream-stream join, regardless of arrival order."""
    base_path = new_scratch_path(spark, "observations")
    sources = {
        feed: StreamInputFolder(spark, f"{base_path}/{feed}", POLL_SCHEMA)
        for feed in ("weather_polls", "pollution_polls")
    }
    weather_df, pollution_df = (source.follow() for source in sources.values())
    merged_df = ingestion.merge_observations(
        ingestion.flatten_weather(weather_df), ingestion.flatten_pollution(pollution_df)
    )
    writer = merged_df.writeStream.trigger(**AVAILABLE_NOW_TRIGGER).option(
        "checkpointLocation", f"{base_path}/checkpoint"
    )
    for stage in range(REPLAY_STAGES):
        for feed, source in sources.items():
            stage_filter = (
                f"pmod(xxhash64(poll_id, '{feed}'), {REPLAY_STAGES}) = {stage}"
            )
            source.deliver(read_input(spark, data_dir, feed).where(stage_filter))
        await_all(writer.start(f"{base_path}/merged", "parquet"))
    return spark.read.schema(merge_observations(spark, data_dir).schema).parquet(
        f"{base_path}/merged"
    )


def stream_route_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings to the raw topics via Spark's file sink and return the messages."""
    base_path = new_scratch_path(spark, "raw-routes")
    topics = FolderTopics(spark, f"{base_path}/topics")
    start_job = partial(routing.start_reading_routes, topics=topics)
    replay(read_input(spark, data_dir, "readings"), "reading_id", base_path, start_job)
    return read_topic_messages(topics, messages.READING_ROUTES)


def stream_route_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream enriched records to the enriched and alert-event topics via Spark's file sink and return the messages."""
    base_path = new_scratch_path(spark, "enriched-routes")
    topics = FolderTopics(spark, f"{base_path}/topics")
    enriched_df = written(project(Archive(spark, data_dir).enriched, *ENRICHED_SCHEMA))
    replay(
        enriched_df,
        "reading_id",
        base_path,
        partial(routing.start_enriched_routes, topics=topics),
    )
    return read_topic_messages(topics, messages.ENRICHED_ROUTES)


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's deviation from its city's historical mean AQI using a stream-static join."""
    archive = Archive(spark, data_dir)
    base_path = new_scratch_path(spark, "deviations")
    start_job = partial(
        start_fixed_deviations,
        baselines=written(archive.baselines),
        target=f"{base_path}/deviations",
    )
    replay(archive.table("readings"), "reading_id", base_path, start_job)
    return spark.read.schema(to_ddl(DEVIATION_SCHEMA)).parquet(
        f"{base_path}/deviations"
    )


def stream_rolling_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling signals per reading, keeping each city's window in Spark's keyed state across micro-batches."""
    base_path = new_scratch_path(spark, "signals")
    target = analytics.open_live_signal_table(spark, f"{base_path}/signals")
    start_job = partial(analytics.start_signals, target=target)
    replay(read_input(spark, data_dir, "readings"), "reading_id", base_path, start_job)
    return target.read().drop("record_date")


def stream_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming analytics job on all raw messages and return the decoded enriched topic."""
    archive = Archive(spark, data_dir)
    base_path = new_scratch_path(spark, "analytics")
    topics = FolderTopics(spark, f"{base_path}/topics")
    baselines = BaselineTable(spark, f"{base_path}/baselines")
    baselines.replace(archive.baselines)
    start_job = partial(
        analytics.start_analytics,
        baselines=RefreshingBaselines(baselines),
        topics=topics,
    )
    replay(archive.table("reading_messages"), "message_id", base_path, start_job)
    enriched_df = messages.decode_enriched(topics.read(ENRICHED_TOPIC))
    return project(
        enriched_df,
        "reading_id AS message_id",
        "city_key",
        "city",
        "reported_time",
        *ANALYTICS_FIELDS,
    )


def _run_stream_and_get_latest_report(archive: Archive) -> DataFrame:
    readings_df = archive.table("readings")
    base_path = new_scratch_path(readings_df.sparkSession, "reports")
    topics = FolderTopics(readings_df.sparkSession, f"{base_path}/topics")
    replay(
        readings_df,
        "reading_id",
        base_path,
        partial(analytics.start_reports, topics=topics),
    )
    return get_latest_report(topics.read(REPORT_TOPIC))


def stream_cross_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the latest cross-city report from the messages published by the streaming job."""
    report_df = _run_stream_and_get_latest_report(Archive(spark, data_dir))
    return network.assemble_report(
        decode_reports(report_df), decode_report_cities(report_df)
    )


def stream_report_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rank, flags and trend from the latest streaming report."""
    return decode_report_cities(
        _run_stream_and_get_latest_report(Archive(spark, data_dir))
    ).drop("message_id")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job on the enriched readings and return the raised alerts."""
    base_path = new_scratch_path(spark, "alerts")
    target = Histories(spark, base_path).alerts
    enriched_df = checkpoint(
        project(Archive(spark, data_dir).enriched, *alerts.ALERT_INPUT_COLUMNS)
    )
    replay(
        enriched_df,
        "reading_id",
        base_path,
        partial(notifications.start_alerts, target=target),
    )
    return project(target.read(), *alerts.DECISION_COLUMNS, "alert_state", "message")


def _build_enriched_messages(enriched: DataFrame) -> DataFrame:
    return project(
        messages.route_enriched(enriched).where(f"topic = '{ENRICHED_TOPIC}'"),
        *MESSAGE_SCHEMA,
    )


def _run_notification_job(archive: Archive) -> notifications.NotificationStores:
    enriched_df = written(project(archive.enriched, *ENRICHED_SCHEMA))
    base_path = new_scratch_path(enriched_df.sparkSession, "notifications")
    stores = notifications.NotificationStores(enriched_df.sparkSession, base_path)
    start_job = partial(notifications.start_notifications, stores=stores)
    replay(
        enriched_df, "reading_id", base_path, start_job, encode=_build_enriched_messages
    )
    return stores


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notification job on the enriched topic and summarise its stores per city."""
    return _run_notification_job(Archive(spark, data_dir)).summary()


def dashboard_from_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-city dashboard overview using only the notification stores and API requests."""
    archive = Archive(spark, data_dir)
    return city_overview(_run_notification_job(archive), archive.table("api_requests"))


def compact_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run compaction, then read both history tables and the latest-state table as plain Parquet."""
    archive = Archive(spark, data_dir)
    base_path = new_scratch_path(spark, "maintenance")
    stores = notifications.NotificationStores(spark, base_path)
    start_job = partial(notifications.start_storing, stores=stores)
    replay(
        written(project(archive.enriched, *ENRICHED_SCHEMA)),
        "reading_id",
        base_path,
        start_job,
        stages=3,
    )
    maintenance.compact_stores(stores, archive.now)

    def read_parquet(
        store_name: str,
        recorded_at: str = "recorded_at",
        message: str = "alert_message",
    ) -> DataFrame:
        # Fall back to the store's reader if there are no files; it provides the schema even for an empty table.
        store_df = getattr(stores, store_name).read()
        df = (
            spark.read.parquet(f"{base_path}/{store_name}")
            if store_df.inputFiles()
            else store_df
        )
        columns = (f"{recorded_at} AS recorded_at", "aqi", "health_score", "risk_level")
        return project(
            df,
            f"'{store_name}' AS store_name",
            "reading_id",
            "city_key",
            *columns,
            message=message,
        )

    return union_by_name(
        read_parquet("metrics"),
        read_parquet("alerts", message="message"),
        read_parquet("latest", recorded_at=EVENT_TIME),
    )


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming readings into the current-conditions table and return it."""
    base_path = new_scratch_path(spark, "conditions")
    target = monitoring.open_conditions_table(spark, f"{base_path}/conditions")
    start_job = partial(monitoring.start_conditions, target=target)
    replay(read_input(spark, data_dir, "readings"), "reading_id", base_path, start_job)
    return target.read()


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into hourly event-time windows per city, accepting readings up to two hours late."""
    base_path = new_scratch_path(spark, "hourly")
    target = monitoring.open_hourly_table(spark, f"{base_path}/hourly")
    late_readings_table = monitoring.open_reading_table(spark, f"{base_path}/too_late")
    start_job = partial(
        monitoring.start_hourly_figures, target=target, too_late=late_readings_table
    )
    replay(read_input(spark, data_dir, "readings"), "reading_id", base_path, start_job)
    return project(target.read(), *monitoring.HOURLY_METRICS_SCHEMA)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first occurrence of each resent reading."""
    base_path = new_scratch_path(spark, "first-copies")
    target = monitoring.open_reading_table(spark, f"{base_path}/readings")
    start_job = partial(monitoring.start_first_copies, target=target)
    replay(read_input(spark, data_dir, "readings"), "reading_id", base_path, start_job)
    return target.read().select(
        "reading_id", "city_key", "observed_at", "received_at", "aqi"
    )


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reporting gaps longer than three hours per city, including ongoing outages."""
    base_path = new_scratch_path(spark, "outages")
    target = monitoring.OutageTracker(spark, f"{base_path}/outages")
    arrivals_df = read_input(spark, data_dir, "readings").select("city", "received_at")
    replay(
        arrivals_df,
        "unix_micros(received_at)",
        base_path,
        partial(monitoring.start_outages, target=target),
    )
    return project(target.read(), *monitoring.OUTAGE_SCHEMA)
