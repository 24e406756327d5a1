"""Global row indexes and next-row values, computed without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airshed.llm.joins import document_key
from airshed.plans.checkpoints import CheckpointFn
from airshed.plans.frames import (
    with_columns,
    project,
    get_shuffle_partitions,
    aggregate_by,
)
from airshed.plans.sequences import MAX_BOUNDARIES, SliceBoundaries

# Sampled boundaries produce uneven blocks, so give each task many small blocks to limit skew.
BLOCKS_PER_TASK = 32
ROWS_PER_BLOCK = 2_000


def with_row_index(
    df: DataFrame, order_by: Sequence[str], checkpoint: CheckpointFn
) -> DataFrame:
    """Add a zero-based `position` column, sorted by `order_by` ascending with nulls first.

    `df` is evaluated twice, so checkpoint it first if it is expensive to compute.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        with_columns(
            sorted_df,
            _serial="monotonically_increasing_id()",
            _range="spark_partition_id()",
        )
    )
    partition_stats_df = aggregate_by(
        indexed_df, ["_range"], rows="count(1)", first="min(_serial)"
    )
    # The unpartitioned window only processes one row per shuffle partition.
    offsets_df = project(
        partition_stats_df,
        "_range",
        _shift="sum(rows) OVER (ORDER BY _range) - rows - first",
    )
    return project(
        indexed_df.join(broadcast(offsets_df), "_range"),
        *df.columns,
        position="_serial + _shift",
    )


def with_next_values(docs: DataFrame, *columns: str) -> DataFrame:
    """Add `next_<column>` values from the next document by descending `doc_id`, wrapping from last to first.

    Null ids sort last, and ties are broken by text hash. Sampled boundary rows split the circular ordering into
    blocks. Each boundary row is also replicated to the following block, so all other rows are shuffled only once.
    """
    row_count = max(1, docs.count())
    num_blocks = min(
        MAX_BOUNDARIES,
        max(
            row_count // ROWS_PER_BLOCK,
            min(row_count // 64, BLOCKS_PER_TASK * get_shuffle_partitions(docs)),
        ),
    )
    keyed_df = with_columns(docs, _place=document_key())
    sample_expr = f"collect_set(IF(pmod(xxhash64(_place), {row_count}) < {num_blocks}, _place, NULL))"
    boundaries_expr = f"transform(array_sort(array_union({sample_expr}, array(max(_place)))), cut -> to_json(cut))"
    boundaries = SliceBoundaries(
        tuple(filter(None, keyed_df.selectExpr(boundaries_expr).first()[0])),
        dict(keyed_df.dtypes)["_place"],
    )

    block_ranges_df = boundaries.count_passed(
        boundaries.count_passed(keyed_df, "_place", "_home", inclusive=False),
        "_place",
        "_beyond",
    )
    replicated_df = with_columns(
        block_ranges_df, _copy="explode(sequence(_home, _beyond))"
    )
    blocks_df = with_columns(
        replicated_df,
        _block=f"_copy % {max(1, len(boundaries.positions))}",
        _is_own="_copy = _home",
    )
    next_exprs = {
        f"next_{name}": f"lag({name}) OVER (PARTITION BY _block ORDER BY _is_own, _place)"
        for name in columns
    }
    return (
        with_columns(blocks_df, **next_exprs)
        .where("_is_own")
        .select(*docs.columns, *next_exprs)
    )
