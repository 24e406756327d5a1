"""Registry of all query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.queries import (
    alerts,
    analytics,
    baselines,
    dashboard,
    geography,
    ingestion,
    live,
    models,
    network,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        baselines,
        ingestion,
        analytics,
        network,
        alerts,
        dashboard,
        geography,
        models,
        live,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
