"""Quality filters that reject text whose compression ratio is far from that of prose of the same length.

The fixed bands are wide enough for any prose. `fit_ratio_floors` tightens their lower bounds to fit a given corpus,
which also catches padding, table cells and duplicated words.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from airshed.llm.floors import (
    NO_FLOORS,
    Floors,
    Tolerance,
    cell_indices,
    compute_ratio_floors,
)
from airshed.llm.joins import pack_columns
from airshed.llm.texts import (
    HashedWords,
    build_translation_table,
    as_bytes,
    combine_hashes,
    map_text_blocks,
    records,
    tokenize_and_hash,
)
from airshed.plans.frames import with_columns, with_columns_no_pushdown


class CompressionBand(NamedTuple):
    """The accepted range of compressed-to-raw size ratios for texts of at least `min_bytes`."""

    min_bytes: int
    low: float
    high: float


# Wide enough for prose in alphabetic and ideographic scripts. Longer texts compress better and vary less.
PROSE_BANDS = (
    CompressionBand(0, 0.45, 2.00),
    CompressionBand(128, 0.38, 1.05),
    CompressionBand(256, 0.32, 0.92),
    CompressionBand(512, 0.27, 0.82),
    CompressionBand(1_024, 0.24, 0.76),
    CompressionBand(2_048, 0.22, 0.71),
    CompressionBand(4_096, 0.20, 0.66),
    CompressionBand(8_192, 0.18, 0.62),
    CompressionBand(16_384, 0.15, 0.58),
    CompressionBand(65_536, 0.12, 0.56),
)

REPEAT_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_CASE_SENSITIVE_ALPHABET = build_translation_table()

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = f"""struct<{" bigint, ".join(_COUNT_COLUMNS)} bigint, n_bytes bigint, ratio double, chunk_ratios array<double>,
    width int, step int, floor double>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    `bands` are calibrated for zstandard at `level`. `max_odd_chunks` is the maximum fraction of a text's chunks that
    may fall outside their band.
    """

    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1_024
    max_odd_chunks: float = 0.3
    min_words: int = 10
    max_repeat_percent: int = 20


def fit_ratio_floors(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tolerance: Tolerance = Tolerance(),
) -> Floors:
    """Fit a minimum expected compression ratio per text length and script, using all rows that pass the fixed `rules`.

    Null and empty texts are ignored, and rows are not deduplicated. An empty table yields no floors.
    """
    return compute_ratio_floors(
        _apply_quality_rules(docs.select("text"), "text", rules, NO_FLOORS).where(
            "kept"
        ),
        tolerance,
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), floors: Floors = NO_FLOORS
) -> DataFrame:
    """Compute quality metrics and a pass/fail result for each row, in one pass without a shuffle.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the characters
    `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in
    repeated 5-grams. `base_failed` flags texts with too few words or too many repeated words. Other rows are `kept`
    unless the compression ratio of the text, or of too many of its chunks, is outside the band for that length, or
    the text's ratio is below the `floor` for its length and script. `reason` names the first failed rule. Ratio
    bounds are inclusive. If `floors` has no entry for a text, its `floor` is null and only the fixed bands apply.

    Null and empty texts have zero counts and a null ratio, and fail as too short. Rows are evaluated independently,
    so duplicate rows and null ids are preserved. Texts are never truncated.
    """
    evaluated_df = _apply_quality_rules(
        docs.select("doc_id", "text"), "text", rules, floors
    )
    compression_cols = ("ratio", "floor", "n_chunks", "n_odd_chunks")
    return evaluated_df.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "reason", *compression_cols
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), floors: Floors = NO_FLOORS
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return (
        _apply_quality_rules(pack_columns(docs), "row.text", rules, floors)
        .where("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    df: DataFrame, text_col: str, rules: QualityRules, floors: Floors
) -> DataFrame:
    metrics_col = map_text_blocks(
        partial(_compute_metrics, rules=rules, floors=floors), _METRICS_SCHEMA, text_col
    )
    metrics_df = df.withColumn("measures", metrics_col).select("*", "measures.*")
    chunk_band = max(
        band for band in rules.bands if band.min_bytes <= rules.chunk_bytes
    )
    outlier_chunks_expr = f"filter(chunk_ratios, chunk -> chunk < {chunk_band.low} OR chunk > {chunk_band.high})"
    too_short = f"n_words < {rules.min_words}"
    too_many_repeats = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    chunk_counts_df = with_columns(
        metrics_df,
        n_chunks="size(chunk_ratios)",
        n_odd_chunks=f"size({outlier_chunks_expr})",
    )
    failure_conditions = {
        "too_short": too_short,
        "repeated_words": too_many_repeats,
        "repetitive": f"ratio < {_limit(rules, 'low')}",
        "incompressible": f"ratio > {_limit(rules, 'high')}",
        "odd_chunks": f"n_odd_chunks > {rules.max_odd_chunks} * n_chunks",
        "below_peers": "ratio < floor",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in failure_conditions.items()
    )
    evaluated_df = with_columns_no_pushdown(
        chunk_counts_df, reason=f"CASE {when_clauses} END"
    )
    return with_columns(
        evaluated_df,
        base_failed=f"{too_short} OR {too_many_repeats}",
        kept="reason IS NULL",
    )


def _limit(rules: QualityRules, bound: str) -> str:
    when_clauses = [
        f"WHEN n_bytes >= {band.min_bytes} THEN {getattr(band, bound)}"
        for band in sorted(rules.bands)
    ]
    return f"CASE {' '.join(reversed(when_clauses))} END"


def _compute_metrics(block: pa.Array, rules: QualityRules, floors: Floors) -> pa.Array:
    texts = as_bytes(block)
    words = tokenize_and_hash(texts, _CASE_SENSITIVE_ALPHABET)
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    frame_overhead = len(compress(b""))
    n_bytes = pc.binary_length(block).to_numpy().astype(np.int64)
    widths, steps = cell_indices(n_bytes, pc.utf8_length(block).to_numpy())

    def compute_ratio(data: bytes) -> float | None:
        return (len(compress(data)) - frame_overhead) / len(data) if data else None

    return records(
        n_words=words.counts,
        word_chars=[
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        n_symbols=[len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        n_dup_lines=[_count_duplicate_lines(text) for text in texts],
        n_repeat_words=_count_repeated_words(words),
        n_bytes=n_bytes,
        ratio=[compute_ratio(text) for text in texts],
        chunk_ratios=[
            [
                compute_ratio(chunk)
                for chunk in _split_into_chunks(text, rules.chunk_bytes)
            ]
            for text in texts
        ],
        width=widths,
        step=steps,
        floor=pa.array(floors[widths, steps], from_pandas=True),
    )


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split the text into chunks of exactly `size` bytes. The last chunk may overlap the previous one."""
    last_start = len(text) - size
    return (
        [
            text[start : start + size]
            for start in (*range(0, last_start, size), last_start)
        ]
        if last_start >= 0
        else []
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    ngrams = words.grams(REPEAT_WINDOW)
    keys = combine_hashes(ngrams.rows, ngrams.hashes)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = ngrams.starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.bounds))
