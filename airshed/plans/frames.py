"""Helpers for applying SQL expressions to DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from airshed.schemas import Schema

# This many ids or city keys use a few tens of megabytes of executor memory.
MAX_BROADCAST_KEYS = 500_000


def _alias_exprs(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select `columns`, followed by the named expressions."""
    return rows.selectExpr(*columns, *_alias_exprs(expressions))


def aggregate_by(
    rows: DataFrame, by: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by the `by` expressions and aggregate. If `by` is empty, return a single row of global aggregates."""
    return rows.groupBy(*map(expr, by)).agg(*map(expr, _alias_exprs(aggregates)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns while blocking pushdown of downstream filters on them.

    Catalyst pushes a filter through a projection by inlining the projected expression once per reference.
    It does not push these filters through a generator, so each expression is evaluated once per row.
    """
    return rows.selectExpr(
        "*", f"inline(array(struct({', '.join(_alias_exprs(expressions))})))"
    )


def split_codegen_stage(rows: DataFrame) -> DataFrame:
    """Make whole-stage codegen compile downstream operators into a separate method, leaving the data unchanged.

    Spark fuses consecutive projections into one Java method, and the JVM does not JIT-compile methods larger than
    8,000 bytes. A generator starts a new method without blocking column pruning or filter pushdown.
    """
    return rows.selectExpr("*", "explode(array(0)) AS _split").drop("_split")


def broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Broadcast `keys` if `key_count` is small enough, to avoid shuffling the wide rows they filter in a join."""
    return broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before any AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimiser can eliminate from joins and unions."""
    columns = _alias_exprs(
        {name: f"CAST(NULL AS {data_type})" for name, data_type in schema.items()}
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")
