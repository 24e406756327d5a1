"""Mix sources to target weights with hash-based sampling, using built-in functions only.

Each document gets a sampling hash (`draw`). A source is repeated for as many full epochs as fit its target, then
documents with a hash below a threshold are sampled once more. The threshold is found with histograms: each level
narrows it to one bucket and splits only that bucket, so documents are never sorted. The sample for a smaller budget is
always a subset of the sample for a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.llm.joins import skew_safe_join, pack_columns
from airshed.plans.checkpoints import CheckpointFn, working_tables, written
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by
from airshed.plans.sequences import Sequences

DRAW_BITS = 60
BITS_PER_LEVEL = 10

_WORD_COUNT_EXPR = (
    r"CAST(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0) AS bigint)"
)
_COPY_COUNT_EXPR = "epochs + IF(draw < threshold, 1, 0)"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. `budget` is a multiple of the corpus word count; `max_epochs` caps the passes over a source."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with null last."""
    sources = written(
        project(
            docs, "source", is_null="source IS NULL", name="coalesce(source, '')"
        ).distinct()
    )
    numbered = Sequences.of(sources, [], ["is_null", "name"]).number(sources, "place")
    weights = ", ".join(f"{float(weight)}D" for weight in cycle)
    return project(
        numbered,
        "source",
        weight=f"get(array({weights}), CAST((place - 1) % {len(cycle)} AS int))",
    )


def compute_mix_allocations(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's `size` in words, its source's size and `target`, and its sampled `copies` and words (`taken`).

    The budget is split by `weights` (`source`, `weight`), and any source's shortfall is redistributed to the others.
    Each source's sampled word count is within half a document of its target. Null is treated as a regular source;
    sources without a positive weight are not sampled. A null text has size 0. Rows that share an id are sampled
    together, and rows with a null id are hashed by their text.
    """
    doc_sizes = written(_project_sampling_columns(docs, config))
    allocations = with_columns(
        skew_safe_join(
            doc_sizes,
            _build_sampling_plan(doc_sizes, weights, config),
            "origin",
            "draw",
        ),
        copies=_COPY_COUNT_EXPR,
    )
    allocations = with_columns(allocations, taken="size * copies")
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "origin.source", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row as allocated by `compute_mix_allocations`, adding or replacing a zero-based `epoch` column."""
    with working_tables(docs.sparkSession) as checkpoint:
        plan = _build_sampling_plan(
            checkpoint(_project_sampling_columns(docs, config)), weights, config
        )
    rows = with_columns(
        pack_columns(docs),
        origin=_null_safe_source_key("row."),
        draw=_sampling_hash("row.", config),
    )
    sampled = with_columns(
        skew_safe_join(rows, plan, "origin", "draw"), copies=_COPY_COUNT_EXPR
    ).where("copies > 0")
    repeated = project(sampled, "row", epoch="explode(sequence(0, copies - 1))")
    return repeated.select(
        repeated["row"].withField("epoch", repeated["epoch"]).alias("row")
    ).select("row.*")


def _null_safe_source_key(prefix: str = "") -> str:
    """Return SQL that wraps the source in a struct for use as a null-safe join key."""
    return f"named_struct('source', CAST({prefix}source AS string))"


def _sampling_hash(prefix: str, config: MixConfig) -> str:
    sampling_key = f"coalesce({prefix}doc_id, xxhash64({prefix}text))"
    return (
        f"shiftrightunsigned(xxhash64({sampling_key}, {config.seed}), {64 - DRAW_BITS})"
    )


def _project_sampling_columns(docs: DataFrame, config: MixConfig) -> DataFrame:
    return project(
        docs,
        "doc_id",
        origin=_null_safe_source_key(),
        size=_WORD_COUNT_EXPR,
        draw=_sampling_hash("", config),
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, full `epochs` and the hash `threshold` below which rows get an extra copy."""
    with working_tables(doc_sizes.sparkSession) as checkpoint:
        source_weights = aggregate_by(
            project(weights, "weight", origin=_null_safe_source_key()),
            ["origin"],
            weight="max(weight)",
        )
        sources = aggregate_by(doc_sizes, ["origin"], source_size="sum(size)").join(
            source_weights, "origin", "left"
        )
        sources = checkpoint(
            with_columns(
                sources,
                weight="greatest(weight, 0D)",
                supply=f"source_size * {config.max_epochs}",
            )
        )
        scale = _words_per_weight(sources, config)
        targets = with_columns(
            sources, target=f"least(CAST(supply AS double), {scale!r}D * weight)"
        )
        targets = with_columns(
            targets,
            epochs="CAST(coalesce(floor(try_divide(target, source_size)), 0) AS int)",
        )
        thresholds = _find_sampling_thresholds(
            doc_sizes,
            project(targets, "origin", wanted="target - epochs * source_size"),
            checkpoint,
        )
        plan = with_columns(
            targets.join(thresholds, "origin", "left"),
            threshold="coalesce(threshold, 0)",
        )
        return written(
            plan.select("origin", "source_size", "target", "epochs", "threshold")
        )


def _words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Find the words per unit of weight by water-filling until the budget is met or all sources are exhausted."""
    scale = 0.0
    while True:
        is_exhausted = f"{scale!r}D * weight >= supply"
        total_words, exhausted_supply, active_weight = aggregate_by(
            sources,
            words="sum(source_size)",
            given=f"sum(IF({is_exhausted}, supply, 0))",
            open_weight=f"sum(IF({is_exhausted}, 0, weight))",
        ).first()
        next_scale = (
            (config.budget * total_words - exhausted_supply) / active_weight
            if active_weight
            else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale


def _find_sampling_thresholds(
    doc_sizes: DataFrame, budgets: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Find the hash threshold for each source that brings its sampled word count closest to `wanted`."""
    search_ranges = checkpoint(
        with_columns(
            budgets.where("wanted > 0"), low="0L", high=f"{(1 << DRAW_BITS) - 1}L"
        )
    )
    thresholds = []
    for shift in range(DRAW_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        in_range = skew_safe_join(doc_sizes, search_ranges, "origin", "draw").where(
            "draw BETWEEN low AND high"
        )
        bucketed = with_columns(in_range, bucket=f"shiftright(draw, {shift})")
        aggregations = {"words": "sum(size)", "low": "min(draw)", "high": "max(draw)"}
        histogram = aggregate_by(
            bucketed, ["origin", "wanted", "bucket"], **aggregations
        )
        remaining = with_columns(
            histogram,
            wanted="wanted - (sum(words) OVER (PARTITION BY origin ORDER BY bucket) - words)",
        )
        boundary = checkpoint(remaining.where("wanted >= 0 AND wanted < words"))
        thresholds.append(
            project(
                boundary.where("low = high"),
                "origin",
                threshold="low + IF(2 * wanted >= words, 1, 0)",
            )
        )
        search_ranges = boundary.where("low < high").select(
            "origin", "wanted", "low", "high"
        )
        if search_ranges.isEmpty():
            break
    return union_by_name(*thresholds)
