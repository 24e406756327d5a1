"""Query the stores by city or risk level without a full table scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.scoring import URGENT_LEVELS
from airshed.functions.text import literal, live_key
from airshed.operators.histories import filter_alerts_by_risk, of_city
from airshed.operators.requests import lookup_cities, prepare_lookup_requests
from airshed.sources.stores import (
    BaselineTable,
    CityTable,
    Histories,
    get_risk_partition,
)
from airshed.streaming.notifications import NotificationStores

CITY_STORES = ("latest", "series", "recent_alerts", "metrics", "alerts")


def get_city_records(
    stores: NotificationStores, store_name: str, city_name: str
) -> DataFrame:
    """Return a city's records from one of the `CITY_STORES`, matching the name case-insensitively.

    History tables skip the row groups and pages of other cities. The other tables also prune to a single partition.
    """
    table = getattr(stores, store_name)
    return (
        table.of_city(f"lower({literal(city_name)})")
        if isinstance(table, CityTable)
        else of_city(table.read(), city_name)
    )


def get_city_baseline(baselines: BaselineTable, city_name: str) -> DataFrame:
    """Return a city's baseline, if any, ignoring case and surrounding whitespace in the name."""
    return baselines.of_city(live_key(literal(city_name)))


def resolve_lookups(
    requests: DataFrame, latest: CityTable, baselines: BaselineTable
) -> DataFrame:
    """Resolve lookup requests by city name, reading only the partitions of the requested cities."""
    prepared_requests = prepare_lookup_requests(requests)
    tables = {"latest": latest, "baseline": baselines}
    pruned_tables = (
        table.read(
            table.partitions_of(prepared_requests.where(f"endpoint = '{endpoint}'"))
        )
        for endpoint, table in tables.items()
    )
    return lookup_cities(requests, *pruned_tables)


def get_alerts_by_risk_level(
    histories: Histories, levels: Sequence[str] = URGENT_LEVELS
) -> DataFrame:
    """Return all stored alerts at the given risk levels, ranked newest first. Only matching partitions are read."""
    partition_values = ", ".join(get_risk_partition(literal(level)) for level in levels)
    return filter_alerts_by_risk(
        histories.alerts.read(where=f"risk IN ({partition_values})"), levels
    )
