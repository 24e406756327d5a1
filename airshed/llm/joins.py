"""Skew-safe joins and aggregations for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from airshed.llm.bloom import filter_probable_matches
from airshed.plans.checkpoints import CheckpointFn
from airshed.plans.frames import with_columns, aggregate_by

BROADCAST_THRESHOLD_KEY = "spark.airshed.llm.broadcastValues"
DEFAULT_BROADCAST_THRESHOLD = 200_000

# One salt per bit of a bigint mask. Adaptive query execution splits any salted partition that is still too large.
NUM_SALTS = 64


def pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns into a single `row` struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"))


def document_key(prefix: str = "") -> str:
    """Return SQL for a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return (
        f"named_struct('doc_id', {prefix}doc_id, 'text_hash', xxhash64({prefix}text))"
    )


def broadcast_if_small(table: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if `n_values`, the table's count of small values, is within the configured threshold."""
    threshold = int(
        table.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_THRESHOLD)
        )
    )
    return broadcast(table) if n_values <= threshold else table


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    values_per_row: int = 1,
) -> DataFrame:
    """Join possibly skewed `rows` to a checkpointed `table`: a broadcast join if it is small, else a salted join."""
    hinted = broadcast_if_small(table, table.count() * values_per_row)
    if hinted is not table:
        return rows.join(hinted, key, how)
    salted = _add_salt(rows, salt_by)
    return _join_salted(
        salted, _aggregate_with_salt_mask(salted, [key]).join(table, key), [key], how
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: str = "true",
    /,
    **aggregates: str,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, keeping only groups that satisfy `having`."""
    salted = _add_salt(rows, salt_by)
    return _join_salted(
        salted,
        _aggregate_with_salt_mask(salted, keys, **aggregates).where(having),
        keys,
        "inner",
    )


def filter_to_duplicate_keys(
    rows: DataFrame, key: str, salt_by: str, store: CheckpointFn
) -> DataFrame:
    """Keep rows with a duplicate key, adding its row count as `members`. Most other rows are shuffled only once."""
    salted = _add_salt(rows, salt_by)
    duplicate_keys = store(
        _aggregate_with_salt_mask(salted, [key], members="count(1)").where(
            "members > 1"
        )
    )
    return _join_salted(
        filter_probable_matches(salted, duplicate_keys, key),
        duplicate_keys,
        [key],
        "inner",
    )


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return with_columns(
        rows, _salt=f"CAST(pmod(xxhash64({salt_by}, 'salt'), {NUM_SALTS}) AS int)"
    )


def _aggregate_with_salt_mask(
    salted: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    return aggregate_by(
        salted, keys, _salts="bit_or(shiftleft(1L, _salt))", **aggregates
    )


def _join_salted(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on keys and salt, replicating each group's row only for the salts it uses so small groups stay cheap."""
    replicated = with_columns(
        groups,
        _salt=f"explode(filter(sequence(0, {NUM_SALTS - 1}), salt -> bit_get(_salts, salt) = 1))",
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt", "_salts")
