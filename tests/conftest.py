import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from airshed.plans.checkpoints import CHECKPOINT_SETTING
from airshed.plans.sequences import SLICE_ROWS_SETTING
from airshed.schemas import Schema
from airshed.session import build_session
from airshed.streaming.batches import AVAILABLE_NOW_TRIGGER, await_all
from airshed.streaming.replay import StreamInputFolder
from tests.support import make_dataframe


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that queries are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests are dominated by query planning, so the JVM's slow optimising JIT compiler does not pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("airshed-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--data-set", default="sf0.01")
    )


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[Schema, list], DataFrame]:
    """Return a factory that builds a DataFrame from dicts or tuples."""
    return lambda schema, rows: make_dataframe(spark, schema, rows)


@pytest.fixture
def slice_at(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Yield a function that sets the hot-key row threshold for one test."""
    yield lambda max_rows: spark.conf.set(SLICE_ROWS_SETTING, str(max_rows))
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def feeder(spark, frame, tmp_path):
    """Return a factory for functions that write input rows, restart a job and return its query once caught up."""

    def make_feeder(schema, job):
        input_folder = StreamInputFolder(spark, tmp_path / "inbox", schema)

        def feed(rows=None):
            if rows is not None:
                input_folder.deliver(frame(schema, rows))
            query = job(
                input_folder.follow(),
                folder=str(tmp_path),
                trigger=AVAILABLE_NOW_TRIGGER,
            )
            await_all(query)
            return query

        return feed

    return make_feeder


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that simulates a crash by failing the next Parquet write to a path with a given suffix."""
    original_write = DataFrameWriter.parquet
    pending_suffixes = []

    def flaky_write(writer, path, *args, **kwargs):
        if pending_suffixes and path.endswith(pending_suffixes[0]):
            pending_suffixes.clear()
            raise OSError("storage went away")
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", flaky_write)
    return pending_suffixes.append
