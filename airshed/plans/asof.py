"""As-of join implemented as a single sorted pass over both inputs to avoid a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.plans.frames import with_columns, project, union_by_name
from airshed.plans.sequences import RunningAggregate, Sequences


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_order: tuple[str, str],
    fact_order: tuple[str, str],
    name: str,
) -> DataFrame:
    """Join each probe row to the latest fact row with matching keys at or before the probe's timestamp.

    Both inputs are scanned for statistics before the join, so checkpoint any that are expensive to compute.

    Args:
        probes: Left side of the join. All rows are preserved, and null keys never match.
        facts: Right side of the join, containing the candidate matches.
        keys: Equi-join key columns present on both sides.
        probe_order: Timestamp and id columns of `probes`.
        fact_order: Timestamp and id columns of `facts`. Ties are broken by the highest id.
        name: Output struct column containing the matched fact's non-key columns, or null if there is no match.
    """
    fact_columns = dict.fromkeys(
        [*fact_order, *(column for column in facts.columns if column not in keys)]
    )
    keyed_facts = facts.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    timeline = union_by_name(
        with_columns(
            probes, _time=probe_order[0], _id=probe_order[1], _is_probe="true"
        ),
        project(
            keyed_facts,
            *keys,
            _time=fact_order[0],
            _id=fact_order[1],
            _is_probe="false",
            _fact=f"struct({', '.join(fact_columns)})",
        ),
    )
    time_order = Sequences.of(timeline, keys, ["_time", "_is_probe", "_id"])
    matched = time_order.running(timeline, **{name: RunningAggregate("max", "_fact")})
    return project(matched.where("_is_probe"), *probes.columns, name)
