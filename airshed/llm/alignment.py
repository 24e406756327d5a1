"""Smith-Waterman local alignment of short word sequences, vectorized across pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from airshed.llm.texts import expand_ranges

# Per-word match score, mismatch (substitution) penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_PAIR_BATCH_SIZE = 512


def alignment_score(
    left_col: str, right_col: str, match_scores_col: str | None = None
) -> Column:
    """Return the best local alignment score between two `array<int>` columns.

    If given, `match_scores_col` holds a match score for each word in `right_col`, overriding `MATCH`.
    """

    @arrow_udf("int")
    def smith_waterman(*columns: pa.Array) -> pa.Array:
        batches = (
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(columns[0]), _PAIR_BATCH_SIZE)
        )
        return pa.array(
            np.concatenate(
                [_align(*(column[batch] for column in columns)) for batch in batches]
            )
        )

    return smith_waterman(*filter(None, (left_col, right_col, match_scores_col)))


def _align(
    left: pa.Array, right: pa.Array, match_scores: pa.Array | None = None
) -> np.ndarray:
    # The padding values are distinct and outside the int32 range, so they never match a word or each other.
    left_padded = _pad_sequences(left, filler=1 << 32)
    right_padded = _pad_sequences(right, filler=1 << 33)
    dp_row = np.zeros((len(left_padded), left_padded.shape[1] + 1), np.int32)
    gap_penalties = GAP * np.arange(dp_row.shape[1], dtype=np.int32)
    best_scores = np.zeros(len(left_padded), np.int32)
    padded_scores = (
        np.full(right_padded.shape, MATCH)
        if match_scores is None
        else _pad_sequences(match_scores, filler=0)
    ).astype(np.int32)
    for words, word_scores in zip(right_padded.T, padded_scores.T):
        diagonal = dp_row[:, :-1] + np.where(
            left_padded == words[:, None], word_scores[:, None], np.int32(-MISMATCH)
        )
        dp_row[:, 1:] = np.maximum(np.maximum(diagonal, dp_row[:, 1:] - GAP), 0)
        # With a linear gap penalty, the best gap ending in each cell is a cumulative maximum along the row.
        dp_row = np.maximum.accumulate(dp_row + gap_penalties, axis=1) - gap_penalties
        best_scores = np.maximum(best_scores, dp_row.max(axis=1))
    return best_scores


def _pad_sequences(sequences: pa.Array, filler: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    col_indices, row_indices = expand_ranges(np.zeros(len(lengths), np.int64), lengths)
    matrix = np.full((len(lengths), lengths.max()), filler, np.int64)
    matrix[row_indices, col_indices] = sequences.flatten().to_numpy()
    return matrix
