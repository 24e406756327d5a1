"""Tables shared by multiple jobs, partitioned and sorted for their access patterns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.scoring import RISK_LEVELS
from airshed.functions.text import is_in
from airshed.plans.frames import with_columns
from airshed.schemas import (
    ALERT_RECORD_SCHEMA,
    BASELINE_SCHEMA,
    METRICS_RECORD_SCHEMA,
    Schema,
)
from airshed.sources.files import StorageFolder
from airshed.sources.tables import Table

CITY_BUCKETS_KEY = "spark.airshed.cityBuckets"
DEFAULT_CITY_BUCKETS = 8

RECORD_DATE_PARTITIONING = {"record_date": "record_date"}

STORED_ALERT_SCHEMA = {
    **ALERT_RECORD_SCHEMA,
    "received_at": "timestamp",
    "fingerprint": "string",
    "record_date": "date",
}


class CityTable(Table):
    """A table with a few rows per city, hash-partitioned by city so lookups and upserts touch only matching buckets.

    `CITY_BUCKETS_KEY` sets the bucket count for a new table. The count is stored in the directory names and then fixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = ("city_key",),
    ):
        existing_counts = [
            name.rpartition("-of-")[2]
            for name in StorageFolder(spark, path).partitions("city_bucket")
        ]
        self._buckets = int(
            existing_counts[0]
            if existing_counts
            else spark.conf.get(CITY_BUCKETS_KEY, str(DEFAULT_CITY_BUCKETS))
        )
        super().__init__(
            spark,
            path,
            schema,
            keys,
            {"city_bucket": self._bucket("city_key")},
            ["city_key"],
        )

    def of_city(self, key_expr: str) -> DataFrame:
        """Read the rows for one city, given its key as a constant SQL expression."""
        return self.read(
            where=f"city_bucket = {self._bucket(key_expr)} AND city_key = {key_expr}"
        )

    def of_cities(self, cities: DataFrame) -> DataFrame:
        """Read the rows whose `city_key` appears in `cities`."""
        return self.read(self.partitions_of(cities)).join(
            cities.select("city_key").distinct(), "city_key", "semi"
        )

    def _bucket(self, key_expr: str) -> str:
        return f"concat(pmod(xxhash64({key_expr}), {self._buckets}), '-of-{self._buckets}')"


class BaselineTable(CityTable):
    """Per-city baselines. `version` is the table version in which a row was last written, starting at 1."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, {**BASELINE_SCHEMA, "version": "int"})

    @property
    def version(self) -> int:
        """The latest version, or 0 if the table is empty."""
        return self.read().selectExpr("max(version)").first()[0] or 0

    def replace(self, df: DataFrame) -> None:
        super().replace(with_columns(df, version=str(self.version + 1)))

    def upsert(self, df: DataFrame) -> None:
        super().upsert(with_columns(df, version=str(self.version + 1)))


class Histories:
    """The metrics and alert history tables under one directory.

    Date partitioning lets range queries and retention prune whole days. Alerts are also partitioned by risk level.
    Within a day, sorting by city lets Parquet's statistics and Bloom filters skip other cities.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        keys = ["reading_id"]
        sort_by = ("city_key", "recorded_at", "reading_id")
        alert_partitioning = {
            **RECORD_DATE_PARTITIONING,
            "risk": get_risk_partition("risk_level"),
        }
        self.metrics = Table(
            spark,
            f"{folder}/metrics",
            METRICS_RECORD_SCHEMA,
            keys,
            RECORD_DATE_PARTITIONING,
            sort_by,
        )
        self.alerts = Table(
            spark,
            f"{folder}/alerts",
            STORED_ALERT_SCHEMA,
            keys,
            alert_partitioning,
            sort_by,
        )

    def by_name(self) -> dict[str, Table]:
        return {"metrics": self.metrics, "alerts": self.alerts}


def get_risk_partition(level: str) -> str:
    """Build SQL for a risk level's partition value. Messages can contain any level, so unknown ones map to `OTHER`."""
    return f"IF({is_in(level, ('NORMAL', *RISK_LEVELS.values()))}, {level}, 'OTHER')"
