"""Helpers for building small test inputs and comparing results."""

import math
import random
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import INPUT_TABLE_SCHEMAS, Schema

START_TIME = datetime(2025, 11, 23, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds, **offset)


def make_arrow_table(schema: Schema, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession, schema: Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_reading(
    reading_id: int, city: str | None = "Arden", aqi: int | None = 80, **overrides
) -> dict:
    """Build a raw reading. By default, readings arrive one minute apart in ID order."""
    return {
        "reading_id": reading_id,
        "received_at": timestamp_at(minutes=reading_id),
        "city": city,
        "aqi": aqi,
        **overrides,
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point noise cannot reorder rows."""
    exact = [value for value in row if not isinstance(value, float)]
    return repr(exact), [
        round(value, 6)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def column(df: DataFrame, name: str, by: str = "reading_id") -> list:
    """Collect the values of column `name`, ordered by column `by`."""
    return [
        value for _, value in collect_tuples(df.selectExpr(f"{by} AS position", name))
    ]


def read_parquet_rows(folder: Path, *columns: str) -> list[tuple]:
    """Return sorted rows of `columns` from all Parquet files under `folder`, read independently of Spark via DuckDB."""
    with duckdb.connect() as connection:
        source = f"read_parquet('{folder}/**/*.parquet', hive_partitioning = true)"
        return connection.sql(
            f"SELECT {', '.join(columns)} FROM {source} ORDER BY ALL"
        ).fetchall()


def get_shuffled_columns(execution) -> list[set[str]]:
    """Return the input column names of each shuffle in a query execution."""
    plan = SparkSession.active()._jvm.PythonSQLUtils.explainString(
        execution, "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def get_scan_metric(df: DataFrame, name: str) -> int:
    """Return a metric from the DataFrame's single file scan. The DataFrame must already have been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(name)
        .value()
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert left.type == right.type, left.name
    left, right = (
        sorted((tuple(row.values()) for row in t.to_pylist()), key=_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        cells = zip(actual.column_names, actual_row, expected_row)
        differences = {name: (a, b) for name, a, b in cells if not _values_match(a, b)}
        assert not differences, actual_row[:3]
    assert len(left) == len(right)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a result matches the reference SQL, which may omit only the separately tested free-text columns."""
    expected = run_sql(sql, data_dir)
    ignored_columns = {"payload", "insight"} - set(expected.column_names)
    assert_same_rows(result_df.drop(*ignored_columns).toArrow(), expected)


def write_archive(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_messy_readings(count: int) -> list[dict]:
    """Generate a skewed feed in which one city sends half of all readings and has a long run of constant AQI.

    Includes out-of-order arrivals, clock skew in both directions, duplicate readings and missing values.
    """
    rng = random.Random(11)
    cities = [
        "Arden",
        " arden",
        "ARDEN\t",
        "Arden",
        "Arden",
        "Brill",
        "Çorum",
        "Dunmore",
        "Dunmore",
        None,
    ]
    rows = []
    for index in range(count):
        city = rng.choice(cities)
        is_stuck = (
            city and "arden" in city.lower() and count // 4 < index < 3 * count // 4
        )
        received_at = timestamp_at(
            index * 45 + rng.choice([0, 0, 0, 0, -700]), hours=5 * (index // 150) + 21
        )
        rows.append(
            make_reading(
                7 * index - 100,
                city,
                (
                    250
                    if is_stuck
                    else rng.choice(
                        [None, -1, 0, 60, 119, 120, 160, 160, 201, 250, 999]
                    )
                ),
                received_at=received_at,
                observed_at=rng.choice(
                    [
                        None,
                        timestamp_at(hours=22),
                        *(received_at + timedelta(hours=h) for h in (0, 0, 0, -3, 6)),
                    ]
                ),
                pm25=rng.choice([None, math.nan, -999.0, 35.0, 61.25]),
                humidity=rng.choice([None, 50, 120]),
                validation_status=rng.choice([None, "", "MATCH", "odd"]),
            )
        )
    return rng.sample(rows, count)
