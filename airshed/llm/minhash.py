"""MinHash bands and odd sketches of word shingles (Mitzenmacher, Pagh and Pham, WWW 2014).

An odd sketch flips one bit for each MinHash sample. Samples that two documents share cancel in the XOR of their
sketches, so its population count measures only their differences and is most precise for near-duplicates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from airshed.llm.texts import (
    build_translation_table,
    as_bytes,
    combine_hashes,
    records,
    mix_hash64,
    tokenize_and_hash,
)

SKETCH_SCHEMA = "struct<n_shingles bigint, fingerprint binary, buckets array<bigint>, parity binary>"

_CASE_FOLDED_ALPHABET = build_translation_table(fold_case=True)
_SHINGLE_BATCH_SIZE = 256
_POOLING_THRESHOLD = 8


@dataclass(frozen=True)
class MinHash:
    """Links documents whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`%.

    The first `bands * band_samples` of the `samples` form the LSH bands, and all are hashed into `parity_bits` bits.
    A pair is pruned if its sketch distance is over `margin` standard deviations above the mean at the threshold.
    By default, the false negative rate is 4e-6 for a pair exactly at the threshold and 4e-9 at similarity 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    samples: int = 512
    bands: int = 64
    band_samples: int = 6
    parity_bits: int = 1_024
    margin: float = 5.0

    def __post_init__(self) -> None:
        if self.bands * self.band_samples > self.samples or self.parity_bits % 64:
            raise ValueError(
                "The bands must fit into the samples, and parity_bits must be a multiple of 64"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, deduplicated shingle hashes of each text."""
        shingles = tokenize_and_hash(as_bytes(texts), _CASE_FOLDED_ALPHABET).grams(
            self.shingle_words, keep_short=True
        )
        per_text = np.split(
            shingles.hashes.view(np.int64),
            np.searchsorted(shingles.rows, np.arange(1, len(texts))),
        )
        return [
            np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
            for hashes in map(np.sort, per_text)
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_SCHEMA` record per text: set size, 128-bit set hash, a bucket per band and odd sketch."""
        sets = self.shingle_sets(texts)
        indexes = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = mix_hash64(indexes).astype(np.uint32) | 1
        samples = combine_hashes(
            indexes,
            np.stack([_minhash_samples(shingles, multipliers) for shingles in sets]),
        )

        banded = samples[:, : self.bands * self.band_samples].reshape(
            len(sets), self.bands, self.band_samples
        )
        bits = (samples % self.parity_bits).astype(
            np.int64
        ) + self.parity_bits * np.arange(len(sets))[:, None]
        flip_counts = np.bincount(
            bits.ravel(), minlength=len(sets) * self.parity_bits
        ).reshape(len(sets), -1)
        return records(
            n_shingles=[len(shingles) for shingles in sets],
            fingerprint=[
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
            buckets=list(banded.sum(axis=2).view(np.int64)),
            parity=[row.tobytes() for row in np.packbits(flip_counts & 1, axis=1)],
        )

    def expected_distance(self, similarity: float) -> tuple[float, float]:
        """Return the mean and standard deviation of the Hamming distance between two odd sketches."""
        bits = self.parity_bits
        # Each sample on which the documents disagree flips two random bits.
        one_bit, two_bits = (
            (similarity + (1 - similarity) * (1 - n / bits) ** 2) ** self.samples
            for n in (2, 4)
        )
        variance = bits * (1 - two_bits + bits * (two_bits - one_bit**2)) / 4
        return bits * (1 - one_bit) / 2, math.sqrt(max(variance, 0))

    def links_within(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of verified edges (`a`, `b`) between the `label`s of the documents in `tile`.

        Documents that share a label are already connected and are not compared. A document also skips comparison with
        those of the most frequent label if an exact upper bound on similarity rules them all out.
        """
        initial_labels = tile["label"].to_numpy()
        parity = np.frombuffer(b"".join(tile["parity"].to_pylist()), np.uint64).reshape(
            len(tile), -1
        )
        sets = tile["shingles"].to_numpy()
        mean, stddev = self.expected_distance(self.percent / 100)

        unique_labels, counts = np.unique(initial_labels, return_counts=True)
        labels = initial_labels.copy()
        is_pending = np.ones(len(tile), bool)
        edges = []
        is_probe = initial_labels != unique_labels[counts.argmax()]
        for probe, may_join in zip(
            np.flatnonzero(is_probe), self._may_join(sets[is_probe], sets[~is_probe])
        ):
            is_pending[probe] = False
            others = np.flatnonzero(
                is_pending & (labels != labels[probe]) & (is_probe | may_join)
            )
            distances = np.bitwise_count(parity[others] ^ parity[probe]).sum(axis=1)
            candidates = others[distances <= mean + self.margin * stddev]
            if len(candidates):
                matched_labels = np.unique(
                    labels[candidates[self._are_linked(sets[probe], sets[candidates])]]
                )
                edges += [(labels[probe], label) for label in matched_labels]
                labels[np.isin(labels, matched_labels)] = labels[probe]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def _may_join(self, probes: np.ndarray, members: np.ndarray) -> list[bool]:
        """Check whether each probe could match a member, bounding similarity by the members' union and minimum size."""
        if len(members) < _POOLING_THRESHOLD:
            return [True] * len(probes)
        pooled = np.sort(np.concatenate(members))
        min_size = min(map(len, members))
        return [
            self._reaches(
                np.count_nonzero(_isin_sorted(probe, pooled)), len(probe) + min_size
            )
            for probe in probes
        ]

    def _are_linked(self, probe: np.ndarray, others: np.ndarray) -> np.ndarray:
        sizes = np.array([len(shingles) for shingles in others])
        overlap = np.add.reduceat(
            _isin_sorted(np.concatenate(others), probe),
            np.cumsum(sizes) - sizes,
            dtype=np.int64,
        )
        return self._reaches(overlap, len(probe) + sizes)

    def _reaches(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (total_size - overlap)


def _isin_sorted(shingles: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, shingles), mode="clip")
        == shingles
    )


def _minhash_samples(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute one MinHash sample per multiplier. Multiplying by an odd number permutes the odd 32-bit integers."""
    values = shingles.astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        products = values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
        np.minimum(min_hashes, products.min(axis=0), out=min_hashes)
    return min_hashes
