"""Skew-resistant window functions over each key's ordered rows.

A regular window sorts all rows of a key in one task. `Sequences.of` samples the table to detect hot keys. If there
are none, its methods use regular windows. Otherwise, large keys are range-partitioned into slices at sampled
boundaries and windows run per slice. Each slice receives the state it needs from preceding slices: a few overlap
rows for a lookback, or one row of totals for a running aggregate.

Boundaries affect only how work is distributed, never the result, so a `Sequences` can be reused for any
table derived from the one it sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from airshed.functions.text import literal
from airshed.plans.checkpoints import written
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by

SLICE_ROWS_SETTING = "spark.airshed.sliceRows"
DEFAULT_SLICE_ROWS = 250_000

SLICE = "_slice"

# Caps the boundary list and the state passed between slices. Past this limit, slices grow instead.
MAX_BOUNDARIES = 65_536
SAMPLES_PER_BOUNDARY = 16

# Keep slices below the per-task row limit so a task is not overloaded when several hash to the same partition.
SLICES_PER_TASK = 4

# SQL templates that merge a slice's running aggregate with the aggregate of all preceding slices.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


class LookbackWindow(NamedTuple):
    """A single-column window function that reads at most `reach` preceding rows."""

    function: str
    frame: str
    column: str
    reach: int


def lag_value(column: str, offset: int = 1) -> LookbackWindow:
    """Define a lookback to the value of `column` at `offset` rows before the current row."""
    return LookbackWindow(f"lag({column}, {offset})", "", column, offset)


def rolling_aggregate(aggregate: str, column: str, window_size: int) -> LookbackWindow:
    """Define an aggregate over the current row and up to `window_size - 1` preceding rows."""
    return LookbackWindow(
        f"{aggregate}({column})",
        f"ROWS {window_size - 1} PRECEDING",
        column,
        window_size - 1,
    )


class RunningAggregate(NamedTuple):
    """A cumulative sum, max or min of an expression, including or excluding the current row."""

    aggregate: str
    value: str
    inclusive: bool = True


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted range boundaries, each a JSON-encoded struct of type `kind` whose first field is `key`."""

    positions: tuple[str, ...]
    kind: str

    def count_passed(
        self,
        rows: DataFrame,
        position: str,
        output_column: str,
        field: str = "",
        inclusive: bool = True,
    ) -> DataFrame:
        """Add the number of boundaries less than each row's `position`, also counting equal ones if `inclusive`.

        If `field` is given, only that field of each boundary is compared. The binary search is unrolled so that
        it stays in generated code.
        """
        rows = with_columns(rows, _position=position, **{output_column: "0"})
        comparison = f"{field} {'<=' if inclusive else '<'} _position"
        for bit in reversed(range(len(self.positions).bit_length())):
            pivots = self._constant(self.positions[(1 << bit) - 1 :: 2 << bit])
            rows = with_columns(
                rows,
                **{
                    output_column: f"2 * {output_column} + IF(get({pivots}, {output_column}){comparison}, 1, 0)"
                },
            )
        return rows.drop("_position")

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return each `_cut_key` with the `_slices` it can span. `MAX_BOUNDARIES` limits the broadcast size."""
        boundaries = spark.sql(
            f"SELECT posexplode({self._constant(self.positions)}.key) AS (cut, _cut_key)"
        )
        return broadcast(
            aggregate_by(
                boundaries, ["_cut_key"], _slices="sequence(min(cut), max(cut) + 1)"
            )
        )

    def _constant(self, positions: tuple[str, ...]) -> str:
        return f"from_json({literal('[' + ','.join(positions) + ']')}, 'array<{self.kind}>')"


@dataclass(frozen=True)
class Sequences:
    """Partition keys and a tie-free ordering for window functions. Without keys, the whole table is one sequence.

    Construct with `of` unless the number of rows per key is known to be small.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False
    tie_breakers: tuple[str, ...] = ()
    cuts: SliceBoundaries | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> "Sequences":
        """Sample a table's key and order columns, and compute slice boundaries for its large keys.

        Pass an upper bound on the number of rows as `row_count`, if known, to skip counting them.
        """
        unsliced = cls(tuple(keys), tuple(order))
        max_slice_rows = get_max_slice_rows(rows.sparkSession)
        row_count = rows.count() if row_count is None else row_count
        if row_count <= max_slice_rows:
            return unsliced

        rows_per_slice = max(
            1, max_slice_rows // SLICES_PER_TASK, row_count // MAX_BOUNDARIES
        )
        stride = min(SAMPLES_PER_BOUNDARY, rows_per_slice)
        positions = project(
            rows.sample(fraction=stride / rows_per_slice, seed=0),
            position=unsliced._position,
        )

        def matches_lagged_key(num_strides: int) -> str:
            return f"cut.key = get(sample, i - {num_strides * stride}).key"

        # In the sorted sample, a key is hot if it spans a task's worth of rows. It gets a boundary at every stride.
        boundaries_expr = (
            f"filter(sample, (cut, i) -> i % {stride} = 0 AND {matches_lagged_key(1)})"
        )
        has_hot_key, boundaries = project(
            project(positions, sample="sort_array(collect_list(position))"),
            has_hot_key=f"size(filter(sample, (cut, i) -> {matches_lagged_key(SLICES_PER_TASK)})) > 0",
            found=f"transform({boundaries_expr}, cut -> to_json(cut))",
        ).first()
        return (
            replace(
                unsliced,
                cuts=SliceBoundaries(
                    tuple(boundaries), dict(positions.dtypes)["position"]
                ),
            )
            if has_hot_key
            else unsliced
        )

    @property
    def is_sliced(self) -> bool:
        return self.cuts is not None

    def reversed(self) -> "Sequences":
        return replace(self, descending=not self.descending)

    def then_by(self, *columns: str) -> "Sequences":
        """Return a copy with tie-breaker columns, for a derived table with a few rows per original row."""
        return replace(self, tie_breakers=columns)

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialise an expensive DataFrame if the sequences are sliced, because slicing reads its input twice."""
        return written(rows) if self.is_sliced else rows

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column if the sequences are sliced. The other methods then reuse and preserve it."""
        if not self.is_sliced or SLICE in rows.columns:
            return rows
        return self.cuts.count_passed(rows, self._position, SLICE)

    def per_slice(self, dimension: DataFrame) -> DataFrame:
        """Replicate a dimension table (one row per key) to each `SLICE` of its key, if the sequences are sliced.

        Joining on keys and slice spreads a hot key across tasks and reuses the partitioning of a preceding window.
        """
        if not self.is_sliced:
            return dimension
        with_slice_ranges = dimension.join(
            self.cuts.keys(dimension.sparkSession),
            expr(f"{self._key} = _cut_key"),
            "left",
        )
        with_default_slice = self.cuts.count_passed(
            with_slice_ranges, self._key, "_only", field=".key"
        )
        return project(
            with_default_slice,
            *dimension.columns,
            **{SLICE: "explode(coalesce(_slices, array(_only)))"},
        )

    def look_back(self, rows: DataFrame, /, **columns: LookbackWindow) -> DataFrame:
        """Add window columns computed over a bounded number of preceding rows."""
        window_exprs = {
            name: f"{lookback.function} OVER ({self._window} {lookback.frame})"
            for name, lookback in columns.items()
        }
        if not self.is_sliced:
            return with_columns(rows, **window_exprs)
        sliced = self.with_slices(rows)
        windowed = with_columns(
            self._spread(
                union_by_name(sliced, self._lent_rows(sliced, list(columns.values())))
            ),
            **window_exprs,
        )
        return project(windowed.where("_lent IS NULL"), *rows.columns, *columns)

    def running(self, rows: DataFrame, /, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregate columns computed over all preceding rows."""
        window_exprs = {
            name: f"{spec.aggregate}({spec.value}) OVER ({self._window} {_cumulative_frame(spec.inclusive)})"
            for name, spec in columns.items()
        }
        if not self.is_sliced:
            return with_columns(rows, **window_exprs)
        sliced = self.with_slices(rows)
        # Small enough to broadcast: at most two rows per boundary, one for each adjacent slice.
        preceding_totals = broadcast(self._earlier_totals(sliced, columns))
        joined = with_columns(
            self._spread(sliced), **window_exprs, _key=self._key
        ).join(preceding_totals, ["_key", SLICE], "left")
        merge_exprs = {
            name: _MERGE_TEMPLATES[spec.aggregate].format(name, f"_earlier_{name}")
            for name, spec in columns.items()
        }
        return project(joined, *rows.columns, **merge_exprs)

    def number(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number within each sequence."""
        return self.running(rows, **{output_column: RunningAggregate("sum", "1L")})

    @property
    def _key(self) -> str:
        """The keys as a single struct expression, which makes equality on its fields null-safe."""
        return f"struct({', '.join(self.keys)})" if self.keys else "0"

    @property
    def _position(self) -> str:
        return f"struct({self._key} AS key, {', '.join(self.order)})"

    @property
    def _full_order(self) -> tuple[str, ...]:
        return (*self.order, *self.tie_breakers)

    @property
    def _window(self) -> str:
        return window_spec(
            (*self.keys, SLICE) if self.is_sliced else self.keys,
            self._full_order,
            self.descending,
        )

    def _spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition by key and slice. A window alone would not shuffle input already partitioned by key."""
        return sliced.repartition(*self.keys, SLICE)

    def _of_cut_keys(self, sliced: DataFrame) -> DataFrame:
        """Filter to rows whose key can span multiple slices."""
        if not self.keys:
            return sliced
        return sliced.join(
            self.cuts.keys(sliced.sparkSession), expr(f"{self._key} = _cut_key"), "semi"
        )

    def _lent_rows(
        self, sliced: DataFrame, lookbacks: list[LookbackWindow]
    ) -> DataFrame:
        """Build overlap rows by copying each slice's trailing rows to every later slice whose lookback needs them."""
        max_lookback = max(1, *(lookback.reach for lookback in lookbacks))
        required_columns = dict.fromkeys(
            [
                *self.keys,
                *self._full_order,
                *(lookback.column for lookback in lookbacks),
            ]
        )
        reverse_row_number = f"row_number() OVER ({self.reversed()._window})"
        trailing_rows = project(
            self._of_cut_keys(sliced),
            *required_columns,
            SLICE,
            _from_end=reverse_row_number,
        ).where(f"_from_end <= {max_lookback}")
        unsliced_window = window_spec(self.keys, self._full_order, self.descending)
        following_window = (
            f"{unsliced_window} ROWS BETWEEN 1 FOLLOWING AND {max_lookback} FOLLOWING"
        )
        trailing_rows = with_columns(
            trailing_rows,
            _borrowers=f"array_remove(collect_set({SLICE}) OVER ({following_window}), {SLICE})",
        )
        return project(
            trailing_rows,
            *required_columns,
            **{SLICE: "explode(_borrowers)"},
            _lent="true",
        )

    def _earlier_totals(
        self, sliced: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a sliced key, compute the aggregates over that key's preceding slices."""
        slice_aggregates = {
            name: f"{spec.aggregate}({spec.value})" for name, spec in columns.items()
        }
        slice_totals = aggregate_by(
            self._of_cut_keys(sliced),
            [f"{self._key} AS _key", SLICE],
            **slice_aggregates,
        )
        preceding_window = f"{window_spec(['_key'], [SLICE], self.descending)} {_cumulative_frame(inclusive=False)}"
        window_exprs = {
            f"_earlier_{name}": f"{spec.aggregate}({name}) OVER ({preceding_window})"
            for name, spec in columns.items()
        }
        return project(slice_totals, "_key", SLICE, **window_exprs)


def skew_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], row_id: str, how: str
) -> DataFrame:
    """Join skewed rows to a dimension table (one row per key), balancing tasks even if that table is shuffled."""
    sequences = Sequences.of(rows, keys, [row_id])
    join_keys = [*keys, SLICE] if sequences.is_sliced else list(keys)
    return (
        sequences.with_slices(rows)
        .join(sequences.per_slice(dimension), join_keys, how)
        .drop(SLICE)
    )


def window_spec(
    keys: Sequence[str], order: Sequence[str], descending: bool = False
) -> str:
    """Build the PARTITION BY and ORDER BY clauses of a SQL window."""
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return (
        partition_clause
        + "ORDER BY "
        + ", ".join(f"{column} DESC" if descending else column for column in order)
    )


def _cumulative_frame(inclusive: bool) -> str:
    return f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"


def first_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_column: str,
    descending: bool = False,
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `rank_column`.

    Up to the window group limit threshold, Spark applies the limit in each input partition before the shuffle,
    so hot keys do not need slicing.
    """
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_columns(
            rows,
            **{
                rank_column: f"row_number() OVER ({window_spec(keys, order, descending)})"
            },
        )
    else:
        ranked = replace(Sequences.of(rows, keys, order), descending=descending).number(
            rows, rank_column
        )
    return ranked.where(f"{rank_column} <= {n}")


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key."""
    return first_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key."""
    return first_n_per_key(rows, keys, order, 1, "_place", descending=True).drop(
        "_place"
    )
