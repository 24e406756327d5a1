"""A salted many-to-many equi-join that balances work even when a key is heavily skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.plans.frames import with_columns, get_shuffle_partitions, aggregate_by

TILE_ROWS = 1_000


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on `keys`, in tiles of about `tile_rows` by `tile_rows` rows. Both sides are read twice.

    The salt is a hash of each side's first column, which should identify the row, so task retries are deterministic.
    AQE detects skew from a join's input size. Here the input is small and the output is large, so tiles are
    distributed over a fixed number of partitions that AQE will not coalesce.
    """
    keys = list(keys)
    num_buckets = f"int(ceil(count(*) / {tile_rows}))"
    grid_sizes = aggregate_by(left, keys, _rows=num_buckets).join(
        aggregate_by(right, keys, _columns=num_buckets), keys
    )

    def assign_tiles(
        rows: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salt_expr = f"int(pmod(xxhash64({rows.columns[0]}), {salt_column}s))"
        tiled = with_columns(
            rows.join(grid_sizes, keys),
            **{
                salt_column: salt_expr,
                replica_column: f"explode(sequence(0, {replica_column}s - 1))",
            },
        )
        return tiled.drop("_rows", "_columns")

    tile_keys = [*keys, "_row", "_column"]
    num_partitions = get_shuffle_partitions(left)
    left_tiled = assign_tiles(left, "_row", "_column").repartition(
        num_partitions, *tile_keys
    )
    right_tiled = assign_tiles(right, "_column", "_row").repartition(
        num_partitions, *tile_keys
    )
    return left_tiled.join(right_tiled, tile_keys).drop("_row", "_column")
