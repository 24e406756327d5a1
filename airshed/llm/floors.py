"""Estimate minimum compression ratios (floors) from a corpus, for detecting unusually repetitive texts.

Texts are binned by bytes per character (`width`), which separates scripts, and by log length (`step`). A text's peers
have the same width and a nearby length bin. Every statistic is a median of per-bin medians. A cluster of duplicates
occupies only one or two bins regardless of its size, so it cannot skew the baseline.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from airshed.plans.checkpoints import working_tables
from airshed.plans.frames import with_columns, project, aggregate_by

WIDTHS_PER_BYTE = 4
STEPS_PER_DOUBLING = 16

# Lookup table of the minimum accepted ratio by width and step, or NaN if there is none. A character has at most four
# bytes and a text fewer than 2 ** 31, which bounds the table to 70 KB.
Floors = np.ndarray
NO_FLOORS: Floors = np.full(
    (4 * WIDTHS_PER_BYTE + 1, 31 * STEPS_PER_DOUBLING + 1), np.nan
)

_CELL_KEYS = ["width", "step"]
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


@dataclass(frozen=True)
class Tolerance:
    """Outlier settings: a floor is `deviations` robust standard deviations below the median ratio.

    `min_gap` is the minimum margin as a fraction of that median. Peers are up to `reach` length bins away. Texts under
    `min_bytes` get no floor, because the compressor leaves some of them uncompressed but not others.
    """

    deviations: float = 4.0
    min_gap: float = 0.05
    reach: int = 8
    min_bytes: int = 256


def cell_indices(
    n_bytes: np.ndarray, n_characters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's width and step indices into a `Floors` table."""
    widths = np.rint(WIDTHS_PER_BYTE * n_bytes / np.maximum(n_characters, 1))
    return widths.astype(np.int32), (
        STEPS_PER_DOUBLING * np.log2(np.maximum(n_bytes, 1))
    ).astype(np.int32)


def compute_ratio_floors(metrics: DataFrame, tolerance: Tolerance) -> Floors:
    """Compute floors from all rows (`width`, `step`, `n_bytes`, `ratio`). Only a bounded-size histogram is shuffled.

    The margin widens when neighbouring bins are empty or peers are few, so sparse data causes few rejections.
    """
    radius = tolerance.reach

    def aggregate_nearby_bins(per_bin: DataFrame, **aggregates: str) -> DataFrame:
        exploded = with_columns(
            per_bin, step=f"explode(sequence(step - {radius}, step + {radius}))"
        )
        return aggregate_by(exploded, _CELL_KEYS, **aggregates).join(
            per_bin, _CELL_KEYS, "semi"
        )

    binned = project(
        metrics.where(f"n_bytes >= {tolerance.min_bytes}"),
        *_CELL_KEYS,
        ratio="round(ratio, 3)",
    )
    with working_tables(metrics.sparkSession) as store:
        histogram = store(aggregate_by(binned, [*_CELL_KEYS, "ratio"], n="count(1)"))
        baseline = aggregate_nearby_bins(
            aggregate_by(histogram, _CELL_KEYS, middle="percentile(ratio, 0.5, n)"),
            usual="median(middle)",
        )
        with_baseline = histogram.join(baseline, _CELL_KEYS)
        bin_stats = aggregate_by(
            with_baseline,
            _CELL_KEYS,
            texts="sum(n)",
            scatter="percentile(abs(ratio - usual), 0.5, n)",
        )
        peer_stats = aggregate_nearby_bins(
            bin_stats,
            scatter="median(scatter)",
            steps="count(1)",
            peers="count(1) * median(texts)",
        )

        margin = f"greatest({tolerance.deviations * _MAD_SCALE_FACTOR}D * scatter, {tolerance.min_gap}D * usual)"
        sparsity_factor = f"(1 + 2 / sqrt(peers)) * {2 * radius + 1} / steps"
        estimates = project(
            baseline.join(peer_stats, _CELL_KEYS),
            *_CELL_KEYS,
            floor=f"usual - {margin} * {sparsity_factor}",
        ).toArrow()
    floors = NO_FLOORS.copy()
    floors[estimates["width"].to_numpy(), estimates["step"].to_numpy()] = (
        estimates["floor"].to_numpy().clip(0)
    )
    return floors
