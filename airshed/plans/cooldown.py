"""Parallel deduplication within a cooldown period.

A row is emitted unless it has the same fingerprint as the last emitted row and is less than one cooldown later.
This depends on earlier decisions, so it cannot be expressed as a window function. However, some rows are always
emitted: forced rows, rows whose fingerprint differs from the previous row's, and rows at least one cooldown later
than all preceding rows. These split a sequence into independent runs.

Runs are almost always short, so each is collected into an array and folded. Oversized runs, caused by a hot key
repeating one fingerprint, are resolved by pointer doubling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.times import SECOND
from airshed.plans.checkpoints import written
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by
from airshed.plans.sequences import RunningAggregate, Sequences, get_max_slice_rows

_COOLDOWN = f"cooldown_seconds * {SECOND}L"

# A fold copies its accumulator array on every append. Folding in nested blocks of these sizes keeps each array short.
_BLOCK_ROWS = (4_096, 64, 1)


def apply_cooldowns(
    rows: DataFrame,
    sequences: Sequences,
    cooldowns: Sequence[int],
    *,
    time: str,
    fingerprint: str,
    forced: str,
) -> DataFrame:
    """Return the rows emitted under each cooldown, tagged with that cooldown in `cooldown_seconds`.

    Args:
        rows: Input rows. All columns may be carried through the fold, so select only the required ones first.
        sequences: Partition keys and ordering. The ordering is a single id column and need not match time order.
        cooldowns: Positive cooldown durations in seconds, all evaluated in one pass over the rows.
        time: The timestamp column.
        fingerprint: The non-null column used to detect duplicates.
        forced: A SQL predicate for rows that are always emitted.
    """
    (row_id,) = sequences.order
    run_keys = [*sequences.keys, "_run"]
    settings = f"explode(array({', '.join(map(str, cooldowns))}))"
    helper_columns = {
        "_at": f"unix_micros({time})",
        "_print": fingerprint,
        "_forced": forced,
    }
    if not sequences.is_sliced:
        runs = _with_run_ids(
            with_columns(rows, **helper_columns), sequences, max(cooldowns)
        )
        return _fold_runs(runs, run_keys, row_id, settings).drop("_at", "_run")

    # Sliced sequences take several passes, so carry only the columns needed for deduplication.
    rows = written(rows)
    row_keys = [*sequences.keys, row_id]
    runs = written(
        _with_run_ids(
            project(rows, *row_keys, **helper_columns), sequences, max(cooldowns)
        )
    )
    long_runs = written(
        aggregate_by(runs, run_keys, _rows="count(*)").where(
            f"_rows > {get_max_slice_rows(rows.sparkSession)}"
        )
    )
    emitted = _fold_runs(
        runs.join(long_runs, run_keys, "anti"), run_keys, row_id, settings
    )
    if not long_runs.isEmpty():
        long_run_rows = with_columns(
            runs.join(long_runs, run_keys, "semi"), cooldown_seconds=settings
        )
        emitted = union_by_name(
            emitted,
            _traverse_chains(long_run_rows, [*run_keys, "cooldown_seconds"], row_id),
        )
    return rows.join(emitted.select(*row_keys, "cooldown_seconds"), row_keys)


def _with_run_ids(
    rows: DataFrame, sequences: Sequences, max_cooldown: int
) -> DataFrame:
    """Add `_run`, the id of the most recent row that is guaranteed to be emitted."""
    (row_id,) = sequences.order
    with_history = sequences.running(
        rows,
        _previous=RunningAggregate("max", f"struct({row_id}, _print)", inclusive=False),
        _latest=RunningAggregate("max", "_at", inclusive=False),
    )
    is_run_start = f"_forced OR _print IS DISTINCT FROM _previous._print OR _at - _latest >= {max_cooldown * SECOND}"
    flagged = with_columns(
        with_history, _opener=f"IF({is_run_start}, {row_id}, NULL)"
    ).drop("_previous", "_latest", "_print", "_forced")
    return sequences.running(
        sequences.settled(flagged), _run=RunningAggregate("max", "_opener")
    ).drop("_opener")


def _fold_runs(
    runs: DataFrame, run_keys: list[str], row_id: str, settings: str
) -> DataFrame:
    fields = dict.fromkeys(
        [row_id, *(column for column in runs.columns if column not in run_keys)]
    )
    grouped = aggregate_by(
        runs,
        run_keys,
        _members=f"sort_array(collect_list(struct({', '.join(fields)})))",
    )
    indices_expr = f"IF(size(_members) = 1, array(0), {_passing_indices_expr('1', 'size(_members)', '0')})"
    emitted_expr = f"transform({indices_expr}, place -> _members[place])"
    return with_columns(grouped, cooldown_seconds=settings).selectExpr(
        *run_keys, "cooldown_seconds", f"inline({emitted_expr})"
    )


def _passing_indices_expr(
    start: str, end: str, initial_index: str, depth: int = 0
) -> str:
    """Build a SQL array of `initial_index` (the last row emitted so far) and the emitted indices in [start, end)."""
    acc = f"passed_{depth}"
    index = f"place_{depth}"
    block_size = _BLOCK_ROWS[depth]
    last_emitted = f"element_at({acc}, -1)"
    if block_size == 1:
        cooldown_elapsed = (
            f"_members[{index}]._at - _members[{last_emitted}]._at >= {_COOLDOWN}"
        )
        merge_expr = f"IF({cooldown_elapsed}, concat({acc}, array({index})), {acc})"
    else:
        block_expr = _passing_indices_expr(
            index,
            f"least({index} + {block_size}, size(_members))",
            last_emitted,
            depth + 1,
        )
        merge_expr = f"concat({acc}, slice({block_expr}, 2, {block_size}))"
    return f"aggregate(sequence({start}, {end} - 1, {block_size}), array({initial_index}), ({acc}, {index}) -> {merge_expr})"


def _traverse_chains(rows: DataFrame, chain_keys: list[str], row_id: str) -> DataFrame:
    """Return the rows reachable from each run's first row, where each points to the first row a cooldown later.

    Uses pointer doubling: each iteration doubles both the visited part of the chain and the span of each pointer.
    """
    node_keys = [*chain_keys, row_id]
    pointers = written(_with_next_pointers(rows, chain_keys, row_id))
    visited = written(rows.where(f"{row_id} = _run").select(*node_keys))
    while not (
        frontier := written(
            visited.join(pointers, node_keys)
            .select(*chain_keys, "_next")
            .toDF(*node_keys)
        )
    ).isEmpty():
        visited = union_by_name(visited, frontier)
        next_pointers = pointers.toDF(*chain_keys, "_next", "_beyond")
        pointers = written(
            project(
                pointers.join(next_pointers, [*chain_keys, "_next"]),
                *node_keys,
                _next="_beyond",
            )
        )
    return visited


def _with_next_pointers(
    rows: DataFrame, chain_keys: list[str], row_id: str
) -> DataFrame:
    """Compute each row's `_next` pointer: the smallest id in its run among rows at least one cooldown later."""
    events = rows.selectExpr(
        *chain_keys,
        row_id,
        f"stack(2, _at, true, _at + {_COOLDOWN}, false) AS (_at, _is_row)",
    )
    reversed_sequences = Sequences.of(
        events, chain_keys, ["_at", "_is_row", row_id]
    ).reversed()
    events = reversed_sequences.running(
        events, _next=RunningAggregate("min", f"IF(_is_row, {row_id}, NULL)")
    )
    return events.where("NOT _is_row AND _next IS NOT NULL").select(
        *chain_keys, row_id, "_next"
    )
