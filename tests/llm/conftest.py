from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airshed.llm.joins import BROADCAST_THRESHOLD_KEY


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins for one test."""
    config_keys = (BROADCAST_THRESHOLD_KEY, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)
