"""Variable-order Markov models over the bytes of short strings, with Witten-Bell smoothing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from airshed.llm.joins import skew_safe_join
from airshed.llm.texts import as_bytes, build_list_array, map_text_blocks
from airshed.plans.checkpoints import CheckpointFn
from airshed.plans.frames import with_columns, project, aggregate_by

MAX_ORDER = 6

# A model stored as plain arrays so that it can be broadcast. Created by `build_model`.
MarkovModel = dict[str, np.ndarray]

# Backoff weight given to the next shorter context, per distinct continuation. Standard Witten-Bell uses 1, which
# overfits to contexts seen only in a random id (Carpenter, 2005).
ESCAPE_WEIGHT = 8

# Start and end markers. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"


class Symbols(NamedTuple):
    """String bytes and end markers. `grams[k]` packs each symbol with its k predecessors after a leading 1 bit."""

    grams: list[np.ndarray]
    rows: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, order: int) -> "Symbols":
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
        raw = as_bytes(strings)
        data = np.frombuffer(
            b"".join(_START * order + string + _END for string in raw), np.uint8
        ).astype(np.int64)
        positions = np.flatnonzero(data != _START[0])
        grams, packed = [], 0
        for lag in range(order + 1):
            packed = packed | data[positions - lag] << 8 * lag
            grams.append(packed | 1 << 8 * (lag + 1))
        return cls(
            grams, np.repeat(np.arange(len(raw)), [len(string) + 1 for string in raw])
        )


def build_model(grams: np.ndarray, counts: np.ndarray) -> MarkovModel:
    """Build a model of sorted n-grams and their counts, plus each context's total and number of continuations.

    Any subset of n-grams is a valid model. If a long context is missing, prediction backs off to a shorter one.
    """
    order = np.argsort(grams)
    grams = np.append(0, grams[order])
    counts = np.append(0, counts[order])
    contexts, context_starts, n_continuations = np.unique(
        grams >> 8, return_index=True, return_counts=True
    )
    totals = np.add.reduceat(counts, context_starts)
    return {
        "grams": grams,
        "counts": counts,
        "contexts": contexts,
        "totals": totals,
        "kinds": n_continuations,
    }


def prune_contexts(counts: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Drop contexts from the counts (`label`, `key`, `n`) that barely improve on the context without its oldest byte.

    A context is kept if its log-likelihood gain exceeds the shorter context's number of continuations (Akaike's
    criterion). The resulting order is high within names and words, and low within ids. There are no hot keys, because
    rows that share a key differ in only one byte.
    """
    context_window = "OVER (PARTITION BY label, shiftright(key, 8))"
    grams = checkpoint(
        with_columns(
            counts, total=f"sum(n) {context_window}", kinds=f"count(1) {context_window}"
        )
    )
    lower_order = project(
        grams, "label", "kinds", suffix="key", shorter_chance="n / total"
    )
    higher_order = with_columns(
        grams.drop("kinds"),
        suffix=_suffix("key", "CAST(length(bin(key)) DIV 8 AS int) - 1"),
    )
    joined = higher_order.join(lower_order, ["label", "suffix"], "left")
    with_gain = with_columns(
        joined, gain=f"sum(n * ln(n / total / shorter_chance)) {context_window}"
    )
    return with_gain.where("gain > kinds OR suffix = 1").select("label", "key", "n")


def mean_log_likelihood(model: MarkovModel, symbols: Symbols) -> np.ndarray:
    """Return each string's mean natural log-likelihood per symbol."""
    probabilities = np.full(len(symbols.rows), 1 / 256)
    for grams in symbols.grams:
        counts, totals, n_continuations = _lookup_counts(model, grams)
        escape = ESCAPE_WEIGHT * np.maximum(n_continuations, 1)
        probabilities = (counts + escape * probabilities) / (totals + escape)
    return np.bincount(symbols.rows, np.log(probabilities)) / np.bincount(symbols.rows)


def mean_log_ratios(
    counts: DataFrame, strings: DataFrame, order: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the mean log-likelihood `ratio` (true vs. false `label`) of each `string`, keyed by `string_id`.

    Scoring follows `mean_log_likelihood`. The models are a materialised table of counts of any size, looked up with
    salted joins.
    """

    def extract_longest_grams(texts: pa.Array) -> pa.Array:
        symbols = Symbols.of(texts, order)
        return build_list_array(symbols.grams[-1], symbols.rows, len(texts))

    gram = explode(
        map_text_blocks(extract_longest_grams, "array<bigint>", "string")
    ).alias("gram")
    symbols = checkpoint(strings.select("string_id", gram))
    ratios = checkpoint(
        _log_ratios(counts, symbols.select("gram").distinct(), order, checkpoint)
    )
    # Sum as decimals so that the result does not depend on row order.
    mean_sql = "CAST(sum(CAST(ratio AS decimal(18, 15))) AS double) / count(1)"
    return aggregate_by(
        skew_safe_join(symbols, ratios, "gram", "string_id"),
        ["string_id"],
        ratio=mean_sql,
    )


def _log_ratios(
    counts: DataFrame, grams: DataFrame, order: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the log `ratio` of the probabilities that the two models assign to each `gram`'s last symbol."""

    def sum_by_label(value: str) -> str:
        return f"array(sum(IF(label, {value}, 0)), sum(IF(label, 0, {value})))"

    def probability_sql(index: int) -> str:
        escape = f"{ESCAPE_WEIGHT} * greatest(step.kinds[{index}], 1)"
        smoothed = f"(coalesce(step.counts[{index}], 0) + {escape} * shorter) / (step.totals[{index}] + {escape})"
        return f"aggregate(steps, 1D / 256, (shorter, step) -> {smoothed})"

    with_context = with_columns(counts, context="shiftright(key, 8)")
    contexts = checkpoint(
        aggregate_by(
            with_context, ["context"], totals=sum_by_label("n"), kinds=sum_by_label("1")
        )
    )
    gram_counts = checkpoint(aggregate_by(counts, ["key"], counts=sum_by_label("n")))
    suffixes = with_columns(
        grams,
        key=f"explode(array({', '.join(_suffix('gram', n + 1) for n in range(order + 1))}))",
    )
    steps = checkpoint(with_columns(suffixes, context="shiftright(key, 8)"))
    matched_steps = checkpoint(
        skew_safe_join(steps, contexts, "context", "gram", values_per_row=4)
    )
    with_counts = skew_safe_join(
        matched_steps, gram_counts, "key", "gram", "left", values_per_row=2
    )
    grouped = aggregate_by(
        with_counts,
        ["gram"],
        steps="sort_array(collect_list(struct(key, counts, totals, kinds)))",
    )
    return project(
        grouped, "gram", ratio=f"ln({probability_sql(0)} / {probability_sql(1)})"
    )


def _suffix(gram: str, length: int | str) -> str:
    """Return SQL for the last `length` symbols of a packed n-gram, in the same packed format."""
    marker = f"shiftleft(1L, 8 * ({length}))"
    return f"(({gram} & ({marker} - 1)) | {marker})"


def _lookup_counts(
    model: MarkovModel, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's count and its context's total and number of continuations, with 0 for unseen entries."""
    gram_index = np.searchsorted(model["grams"], grams, side="right") - 1
    context_index = np.searchsorted(model["contexts"], grams >> 8, side="right") - 1
    is_known = model["contexts"][context_index] == grams >> 8
    counts = model["counts"][gram_index] * (model["grams"][gram_index] == grams)
    return (
        counts,
        model["totals"][context_index] * is_known,
        model["kinds"][context_index] * is_known,
    )
