"""Run batch jobs, streaming jobs and queries for an air-quality network."""

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.scoring import URGENT_LEVELS
from airshed.jobs import (
    baselines,
    exports,
    histories,
    ingestion,
    lookups,
    maintenance,
    reports,
    restatements,
    serving,
)
from airshed.operators import histories as listings
from airshed.operators.dashboard import find_cities
from airshed.operators.network import rank_cities
from airshed.plans.checkpoints import written
from airshed.queries.archive import Archive
from airshed.queries.catalog import QUERIES
from airshed.schemas import READING_SCHEMA
from airshed.session import build_session
from airshed.settings import Settings
from airshed.sources.files import StorageFolder
from airshed.sources.inputs import (
    DEFAULT_BATCH_LIMIT,
    BatchLimit,
    read_parquet_stream,
    read_input,
)
from airshed.sources.messages import decode_readings
from airshed.sources.stores import BaselineTable, Histories
from airshed.sources.topics import (
    ENRICHED_TOPIC,
    RAW_TOPIC,
    FolderTopics,
    KafkaTopics,
    Topics,
)
from airshed.streaming import monitoring
from airshed.streaming.analytics import start_analytics
from airshed.streaming.baselines import (
    REFRESH_SECONDS,
    RefreshingBaselines,
    start_fixed_deviations,
)
from airshed.streaming.batches import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    StreamingJob,
    await_all,
)
from airshed.streaming.ingestion import build_progress_marker, start_ingestion
from airshed.streaming.landing import PROGRESS_FEED, LandingZone
from airshed.streaming.notifications import NotificationStores, start_notifications
from airshed.streaming.routing import start_reading_routes
from airshed.streaming.subscriptions import EARLIEST, START_POSITIONS, subscribe

Options = argparse.Namespace


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of: " + ", ".join(QUERIES),
    },
    "view": {"choices": serving.VIEWS, "help": "the part of the dashboard"},
    "answer": {"choices": serving.REQUEST_VIEWS, "help": "the form of the answers"},
    "store": {"choices": lookups.CITY_STORES, "help": "the table to look in"},
    "--target": {
        "required": True,
        "help": "the folder that the job writes its files to",
    },
    "--csv": {"required": True, "help": "a CSV file, or a folder or glob of them"},
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--landing": {
        "required": True,
        "help": "the folder with a subfolder per provider feed, and one of progress marks",
    },
    "--readings": {
        "required": True,
        "help": "the folder in which Parquet files of raw readings land",
    },
    "--baselines": {"required": True, "help": "the baseline table"},
    "--table": {"required": True, "help": "a stored table"},
    "--stores": {"required": True, "help": "the folder of the stored tables"},
    "--state": {
        "required": True,
        "help": "the folder of this job's checkpoint and memory",
    },
    "--topics": {
        "required": True,
        "help": "a folder, or kafka://HOST:PORT[,HOST:PORT]",
    },
    "--output": {
        "help": "a new Parquet folder for the result; without it, the first rows are shown"
    },
    "--run-id": {"help": "a name for this run, under which it publishes only once"},
    "--city": {"help": "one city's name, instead of all cities"},
    "--named": {"required": True, "help": "the city's name, in any case"},
    "--levels": {
        "nargs": "+",
        "default": URGENT_LEVELS,
        "help": "risk levels; default: %(default)s",
    },
    "--start": {
        "choices": START_POSITIONS,
        "default": EARLIEST,
        "help": "where the first run joins the topic",
    },
    "--batch-bytes": {
        "type": int,
        "default": DEFAULT_BATCH_LIMIT.bytes,
        "help": "how much of a folder a batch takes",
    },
    "--batch-files": {"type": int, "help": "the same as a number of files"},
    "--batch-messages": {
        "type": int,
        "default": DEFAULT_BATCH_LIMIT.messages,
        "help": "how much of Kafka a batch takes",
    },
    "--search": {"default": "", "help": "a part of the city's name"},
    "--range": {
        "default": "6h",
        "help": "how far to look back: " + ", ".join(listings.RANGE_HOURS),
    },
    "--limit": {
        "type": int,
        "default": listings.CITY_ALERT_LIMIT,
        "help": "how many alerts to list",
    },
    "--days": {
        "type": int,
        "default": histories.RETENTION_DAYS,
        "help": "how many days to keep",
    },
    "--now": {
        "type": _instant,
        "help": "the current time in ISO-8601, if not the clock's",
    },
    "--refresh-seconds": {
        "type": float,
        "default": REFRESH_SECONDS,
        "help": "how often to look for new baselines",
    },
    "--patience-seconds": {
        "type": int,
        "help": "the most time between a poll's two responses; bounds the state",
    },
    "--until": {"type": _instant, "required": True, "help": "a time in ISO-8601"},
    "--once": {
        "dest": "trigger",
        "action": "store_const",
        "const": AVAILABLE_NOW_TRIGGER,
        "default": DEFAULT_TRIGGER,
        "help": "stop when the input so far is done",
    },
}
_SETTINGS_OPTIONS = {
    f"--{field.name.replace('_', '-')}": {
        "type": field.type,
        "default": field.default,
        "help": "default: %(default)s",
    }
    for field in fields(Settings)
}


def _settings(options: Options) -> Settings:
    return Settings(
        **{
            field.name: getattr(options, field.name, field.default)
            for field in fields(Settings)
        }
    )


def _create_topics(spark: SparkSession, options: Options) -> Topics:
    servers = options.topics.removeprefix("kafka://")
    return (
        FolderTopics(spark, options.topics)
        if servers == options.topics
        else KafkaTopics(spark, servers)
    )


def _limit(options: Options) -> BatchLimit:
    return BatchLimit(options.batch_bytes, options.batch_files, options.batch_messages)


def _run_streaming_job(
    job: StreamingJob, topics: Topics, topic: str, options: Options
) -> None:
    await_all(
        subscribe(
            job,
            topics,
            topic,
            options.state,
            options.start,
            _limit(options),
            options.trigger,
        )
    )


def _with_decoded_readings(job: StreamingJob) -> StreamingJob:
    return lambda messages, **kwargs: job(decode_readings(messages), **kwargs)


def _require_baselines(spark: SparkSession, options: Options) -> BaselineTable:
    table = BaselineTable(spark, options.baselines)
    if not table.version:
        raise SystemExit(
            f"There is no baseline table at {options.baselines}; run build-baselines first"
        )
    return table


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def build_baselines(spark: SparkSession, options: Options) -> None:
    """Build the baseline table from CSV exports, replacing the previous one."""
    baselines.build_baselines_from_csv(spark, options.csv, options.baselines)


def add_exports(spark: SparkSession, options: Options) -> None:
    """Add new exports to the baselines in the stores folder, initialising them from daily history on the first run."""
    store = baselines.IncrementalBaselines(spark, options.stores)
    if not store.table.version:
        store.load(read_input(spark, options.data, "city_days"))
    store.add_exports(read_input(spark, options.data, "history_files"))


def merge_exports(spark: SparkSession, options: Options) -> None:
    """Upsert exports into the daily history table, running the initial load if it is empty."""
    history = baselines.DailyHistory(spark, options.table)
    history.table.restore()
    if history.read().isEmpty():
        history.load(read_input(spark, options.data, "city_days"))
    history.merge_exports(read_input(spark, options.data, "history_files"))


def ingest(spark: SparkSession, options: Options) -> None:
    """Merge and validate landed provider responses, and publish the readings."""
    ingestion.ingest_and_publish(
        ingestion.Responses.read(spark, options.data),
        _create_topics(spark, options),
        options.run_id,
    )


def analyse(spark: SparkSession, options: Options) -> None:
    """Enrich archived readings, generate alerts, and store both."""
    readings = read_input(spark, options.data, "readings")
    stores = Histories(spark, options.stores)
    histories.analyse_archive(
        readings, _require_baselines(spark, options).read(), stores, _settings(options)
    )


def replay_polls(spark: SparkSession, options: Options) -> None:
    """Run the full pipeline from landed provider responses to stored metrics and alerts."""
    responses = ingestion.Responses.read(spark, options.data)
    stores = Histories(spark, options.stores)
    histories.replay_polls(
        responses, _require_baselines(spark, options).read(), stores, _settings(options)
    )


def report(spark: SparkSession, options: Options) -> None:
    """Publish the cross-city report and rankings from archived readings."""
    settings = _settings(options)
    snapshot = Archive(spark, options.data, settings).snapshot
    reports.publish_report(
        snapshot,
        _create_topics(spark, options),
        options.run_id or str(uuid.uuid4()),
        settings,
    )


def retention(spark: SparkSession, options: Options) -> None:
    """Delete expired rows from the metrics and alert history tables, and report the counts per day."""
    now = options.now or datetime.now(UTC)
    _write_or_show(
        histories.apply_retention(Histories(spark, options.stores), now, options.days),
        options,
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Delete expired rows from both history tables, and compact the small files written by streaming jobs."""
    stores = NotificationStores(spark, options.stores)
    maintenance.compact_stores(stores, options.now or datetime.now(UTC), options.days)


def export_history(spark: SparkSession, options: Options) -> None:
    """Export completed days of the metrics history as CSV files for the baseline job."""
    exports.export_daily_history(
        Histories(spark, options.stores),
        options.target,
        options.now or datetime.now(UTC),
    )


def restate(spark: SparkSession, options: Options) -> None:
    """Recompute stored metrics and alerts for cities whose baseline has changed."""
    readings = read_input(spark, options.data, "readings")
    stores = Histories(spark, options.stores)
    restatements.restate_histories(
        readings, _require_baselines(spark, options).read(), stores, _settings(options)
    )


def dashboard(spark: SparkSession, options: Options) -> None:
    """Show a dashboard view from the streaming jobs' tables."""
    _write_or_show(
        serving.VIEWS[options.view](NotificationStores(spark, options.stores)), options
    )


def answer_requests(spark: SparkSession, options: Options) -> None:
    """Serve comparison requests from the streaming jobs' tables."""
    requests = read_input(spark, options.data, "api_requests")
    _write_or_show(
        serving.REQUEST_VIEWS[options.answer](
            NotificationStores(spark, options.stores), requests
        ),
        options,
    )


def list_latest(spark: SparkSession, options: Options) -> None:
    """List the latest stored record for each city, ranked from most to least stressed."""
    ranked = rank_cities(NotificationStores(spark, options.stores).latest.read())
    _write_or_show(find_cities(ranked, options.search), options)


def list_metrics(spark: SparkSession, options: Options) -> None:
    """List stored metrics for a lookback window ending now."""
    metrics = Histories(spark, options.stores).metrics.read()
    _write_or_show(
        listings.history_range(
            metrics, options.now or datetime.now(UTC), options.range, options.city
        ),
        options,
    )


def list_alerts(spark: SparkSession, options: Options) -> None:
    """List the latest stored alerts for the network or a single city."""
    alerts = listings.of_city(
        Histories(spark, options.stores).alerts.read(), options.city
    )
    _write_or_show(
        listings.get_latest_network_alerts(alerts, options.limit).drop(
            "network_position"
        ),
        options,
    )


def list_urgent(spark: SparkSession, options: Options) -> None:
    """List all stored alerts with the given risk levels, newest first."""
    _write_or_show(
        lookups.get_alerts_by_risk_level(
            Histories(spark, options.stores), options.levels
        ),
        options,
    )


def look_up(spark: SparkSession, options: Options) -> None:
    """Show one city's records from the selected table."""
    _write_or_show(
        lookups.get_city_records(
            NotificationStores(spark, options.stores), options.store, options.named
        ),
        options,
    )


def look_up_baseline(spark: SparkSession, options: Options) -> None:
    """Show one city's baseline."""
    _write_or_show(
        lookups.get_city_baseline(
            BaselineTable(spark, options.baselines), options.named
        ),
        options,
    )


def live_ingestion(spark: SparkSession, options: Options) -> None:
    """Join provider responses as they land, and publish each reading once a progress marker covers it."""
    responses, progress = LandingZone(spark, options.landing).follow(_limit(options))
    topics = _create_topics(spark, options)
    await_all(
        start_ingestion(
            responses,
            progress,
            topics,
            options.state,
            options.trigger,
            options.patience_seconds,
        )
    )


def mark_progress(spark: SparkSession, options: Options) -> None:
    """Signal to streaming ingestion that all responses fetched up to the given time have landed."""
    LandingZone(spark, options.landing).land(
        PROGRESS_FEED, build_progress_marker(spark, options.until)
    )


def live_routing(spark: SparkSession, options: Options) -> None:
    """Publish raw readings to folder topics as their files land."""
    if not isinstance(topics := _create_topics(spark, options), FolderTopics):
        raise SystemExit("live-routing writes to folder topics only")
    readings = read_parquet_stream(
        spark, options.readings, READING_SCHEMA, _limit(options)
    )
    await_all(start_reading_routes(readings, topics, options.state, options.trigger))


def live_analytics(spark: SparkSession, options: Options) -> None:
    """Enrich the raw topic, and publish enriched records, alert events and cross-city reports."""
    topics = _create_topics(spark, options)
    baseline_cache = RefreshingBaselines(
        BaselineTable(spark, options.baselines), options.refresh_seconds
    )
    job = partial(
        start_analytics,
        baselines=baseline_cache,
        topics=topics,
        settings=_settings(options),
    )
    _run_streaming_job(job, topics, RAW_TOPIC, options)


def live_deviations(spark: SparkSession, options: Options) -> None:
    """Consume the raw topic and write each reading's deviation from a baseline snapshot taken at startup."""
    baseline_snapshot = written(_require_baselines(spark, options).read())
    job = partial(
        start_fixed_deviations, baselines=baseline_snapshot, target=options.target
    )
    _run_streaming_job(
        _with_decoded_readings(job), _create_topics(spark, options), RAW_TOPIC, options
    )


def live_notifications(spark: SparkSession, options: Options) -> None:
    """Consume the enriched topic to maintain history and latest state, raise alerts, and feed the dashboard."""
    job = partial(
        start_notifications,
        stores=NotificationStores(spark, options.stores),
        settings=_settings(options),
    )
    _run_streaming_job(job, _create_topics(spark, options), ENRICHED_TOPIC, options)


def live_monitoring(spark: SparkSession, options: Options) -> None:
    """Maintain tables of current conditions, hourly aggregates, deduplicated readings and outages from the raw topic."""
    job = partial(monitoring.start_monitoring, stores=options.stores)
    _run_streaming_job(
        _with_decoded_readings(job), _create_topics(spark, options), RAW_TOPIC, options
    )


def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


_BATCH_OPTIONS = ("--batch-bytes", "--batch-files", "--batch-messages", "--once")
_SUBSCRIPTION_OPTIONS = ("--topics", "--state", "--start", *_BATCH_OPTIONS)

_COMMANDS: dict[Callable[[SparkSession, Options], None], tuple[str, ...]] = {
    build_baselines: ("--csv", "--baselines"),
    add_exports: ("--data", "--stores"),
    merge_exports: ("--data", "--table"),
    ingest: ("--data", "--topics", "--run-id"),
    analyse: (
        "--data",
        "--baselines",
        "--stores",
        "--window-size",
        "--anomaly-multiplier",
        "--cooldown-seconds",
    ),
    replay_polls: (
        "--data",
        "--baselines",
        "--stores",
        "--window-size",
        "--anomaly-multiplier",
        "--cooldown-seconds",
    ),
    report: (
        "--data",
        "--topics",
        "--run-id",
        "--window-size",
        "--anomaly-multiplier",
        "--min-cities",
    ),
    retention: ("--stores", "--days", "--now", "--output"),
    compact: ("--stores", "--days", "--now"),
    export_history: ("--stores", "--target", "--now"),
    restate: (
        "--data",
        "--baselines",
        "--stores",
        "--window-size",
        "--anomaly-multiplier",
        "--cooldown-seconds",
    ),
    dashboard: ("view", "--stores", "--output"),
    answer_requests: ("answer", "--stores", "--data", "--output"),
    list_latest: ("--stores", "--search", "--output"),
    list_metrics: ("--stores", "--city", "--range", "--now", "--output"),
    list_alerts: ("--stores", "--city", "--limit", "--output"),
    list_urgent: ("--stores", "--levels", "--output"),
    look_up: ("store", "--stores", "--named", "--output"),
    look_up_baseline: ("--baselines", "--named", "--output"),
    live_ingestion: (
        "--landing",
        "--topics",
        "--state",
        *_BATCH_OPTIONS,
        "--patience-seconds",
    ),
    mark_progress: ("--landing", "--until"),
    live_routing: ("--readings", "--topics", "--state", *_BATCH_OPTIONS),
    live_analytics: (
        *_SUBSCRIPTION_OPTIONS,
        "--baselines",
        "--refresh-seconds",
        "--window-size",
        "--anomaly-multiplier",
        "--min-cities",
    ),
    live_deviations: (*_SUBSCRIPTION_OPTIONS, "--baselines", "--target"),
    live_notifications: (*_SUBSCRIPTION_OPTIONS, "--stores", "--cooldown-seconds"),
    live_monitoring: (*_SUBSCRIPTION_OPTIONS, "--stores"),
    query: ("name", "--data", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option in options:
            subparser.add_argument(option, **(_OPTIONS | _SETTINGS_OPTIONS)[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession()
        or build_session(f"airshed {options.run.__name__}"),
        options,
    )
