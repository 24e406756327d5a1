"""Jobs that build and maintain daily history and baselines."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import baselines
from airshed.plans.checkpoints import checkpoint
from airshed.plans.frames import with_columns, project
from airshed.plans.screening import filter_accepted, log_outcomes
from airshed.schemas import BASELINE_SCHEMA, DAILY_MEASURE_FIELDS
from airshed.sources.exports import parse_exports, read_exports
from airshed.sources.stores import BaselineTable, CityTable
from airshed.sources.tables import Table

HISTORY_SCHEMA = {
    "city_key": "string",
    "obs_date": "date",
    **DAILY_MEASURE_FIELDS,
    "change_type": "string",
    "file_id": "bigint",
}


def build_baselines(records: DataFrame, target: BaselineTable) -> dict[str, int]:
    """Rebuild the baseline table from daily records and return the counts of loaded and skipped records."""
    validated = checkpoint(
        baselines.validate_history(records).select(
            "city_key", *DAILY_MEASURE_FIELDS, "outcome"
        )
    )
    target.replace(baselines.compute_city_baselines(filter_accepted(validated)))
    return log_outcomes(validated, "History records")


def build_baselines_from_csv(
    spark: SparkSession, csv_path: str, target_path: str
) -> dict[str, int]:
    """Run `build_baselines` on CSV files. A missing path is an error, as empty baselines would hide every deviation."""
    return build_baselines(
        read_exports(spark, csv_path), BaselineTable(spark, target_path)
    )


class DailyHistory:
    """Daily history table that supports upserts of restated days. A merge rewrites only the affected year partitions."""

    def __init__(self, spark: SparkSession, path: str):
        keys = baselines.HISTORY_KEYS
        self.table = Table(
            spark, path, HISTORY_SCHEMA, keys, {"year": "year(obs_date)"}, sort_by=keys
        )

    def load(self, records: DataFrame) -> None:
        """Overwrite the table with a full load of daily records."""
        self.table.replace(
            with_columns(
                baselines.clean_history(records), change_type="'KEPT'", file_id="NULL"
            )
        )

    def merge_exports(self, files: DataFrame) -> None:
        updates = checkpoint(baselines.deduplicate_export_records(parse_exports(files)))
        self.table.rewrite(
            self.table.partitions_of(updates),
            lambda df: baselines.upsert_daily_history(df, updates),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class IncrementalBaselines:
    """Baselines updated incrementally from new exports, without rescanning existing history.

    The baseline table is derived from exact totals per city: one row for the initial load and one for each export.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BaselineTable(spark, f"{folder}/baselines")
        schema = {**baselines.BASELINE_TOTALS_SCHEMA, "file_id": "bigint"}
        self._totals = CityTable(
            spark, f"{folder}/baseline_totals", schema, ["file_id", "city_key"]
        )

    def load(self, records: DataFrame) -> None:
        """Rebuild the totals and baselines from a full load of daily records."""
        self._totals.replace(
            with_columns(
                baselines.compute_baseline_totals(baselines.clean_history(records)),
                file_id="NULL",
            )
        )
        self.table.replace(baselines.baselines_from_totals(self._totals.read()))

    def add_exports(self, files: DataFrame) -> None:
        """Append totals once per `file_id`, and upsert the baselines of the affected cities."""
        new_totals = checkpoint(
            baselines.compute_baseline_totals(
                baselines.clean_history(parse_exports(files)), "file_id"
            )
        )
        self._totals.append_new(new_totals)
        merged_totals = baselines.merge_totals(self._totals.of_cities(new_totals))
        self.table.upsert(checkpoint(baselines.baselines_from_totals(merged_totals)))


def baseline_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the refreshed baselines with each city's added record count and previous average AQI."""
    previous = project(
        before, "city_key", earlier_count="record_count", earlier_aqi="average_aqi"
    )
    return project(
        after.join(previous, "city_key", "left"),
        *BASELINE_SCHEMA,
        added_count="record_count - coalesce(earlier_count, 0)",
        previous_average_aqi="earlier_aqi",
    )
