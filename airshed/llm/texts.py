"""Vectorised NumPy processing of text columns in small blocks, with words represented as 64-bit hashes."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Sized so that a block's working arrays fit in the CPU cache. A fixed per-row overhead caps the rows per block.
BLOCK_BYTES = 1 << 19
BYTES_PER_ROW = 256

# Lower than Spark's 64 MB default because each batch is held several times, off-heap and in every Python worker.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * BLOCK_BYTES

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

Piece = TypeVar("Piece")


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most `BLOCK_BYTES` plus one text in size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + BYTES_PER_ROW
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // BLOCK_BYTES)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts.slice(start, end - start)


def clean_text(column: str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 in a text column."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def prepare_text_for_udf(column: str) -> Column:
    """Apply `clean_text` to a UDF input, and set the session's Arrow batch size to `BATCH_BYTES` if it is unset."""
    conf = SparkSession.active().conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    return clean_text(column)


def map_text_blocks(
    kernel: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply `kernel` to each block of texts. It must return one value of SQL type `return_type` per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def to_typed_array(values: pa.Array | list) -> pa.Array:
        return (
            pa.array(values, arrow_type)
            if isinstance(values, list)
            else values.cast(arrow_type)
        )

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_typed_array(kernel(block)) for block in blocks(texts)]
        )

    return apply_kernel(prepare_text_for_udf(column))


def map_matching_texts(
    extract: Callable[[str], list],
    pattern: str,
    element_type: str,
    column: str = "text",
) -> Column:
    """Apply `extract` to each text that matches the RE2 prefilter `pattern`. Other texts get an empty array."""

    def kernel(texts: pa.Array) -> list:
        match_mask = pc.match_substring_regex(texts, pattern).to_pylist()
        return [
            extract(text.as_py()) if is_match else []
            for text, is_match in zip(texts, match_mask)
        ]

    return map_text_blocks(kernel, f"array<{element_type}>", column)


def count_keys(
    df: DataFrame,
    extract_keys: Callable[[Piece], np.ndarray],
    label: Column,
    column: str,
    chunker: Callable[[pa.Array], Iterator[Piece]] = blocks,
) -> DataFrame:
    """Count occurrences (`n`) of each integer `key` in the texts per non-null `label`, pre-aggregating each chunk."""
    labelled_df = df.select(
        label.alias("label"), prepare_text_for_udf(column).alias("text")
    ).where("label IS NOT NULL")

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label_value in batch["label"].unique():
                for chunk in chunker(
                    batch["text"].filter(pc.equal(batch["label"], label_value))
                ):
                    keys, counts = np.unique(
                        extract_keys(chunk).view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label_value, len(keys)),
                            "key": keys,
                            "n": counts,
                        }
                    )

    partial_counts = labelled_df.mapInArrow(
        count_per_chunk,
        f"label {dict(labelled_df.dtypes)['label']}, key bigint, n bigint",
    )
    return partial_counts.groupBy("label", "key").agg(F.sum("n").alias("n"))


def records(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `values` into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32),
        pa.array(values),
    )


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the given ranges, and the range index of each value."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - np.cumsum(lengths) + lengths)[range_indices],
        range_indices,
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers."""
    return mix_hash64(
        first.astype(np.uint64, copy=False) * _GOLDEN
        + second.astype(np.uint64, copy=False)
    )


def build_translation_table(
    separators: bytes = string.whitespace.encode(), fold_case: bool = False
) -> bytes:
    """Build a byte table for `tokenize_and_hash` that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


# Treats ASCII letters, digits and all non-ASCII bytes as word characters, and lowercases A-Z.
ALPHANUMERIC_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


class HashedNGrams(NamedTuple):
    """Word n-grams: each one's hash, the index of its first word in the block, and the row index of its text."""

    hashes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


class HashedWords(NamedTuple):
    """The word hashes of a block. The hashes for text `i` are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def grams(self, size: int, keep_short: bool = False) -> HashedNGrams:
        """Hash all n-grams of `size` words in each text. With `keep_short`, a shorter non-empty text is one n-gram."""
        counts = self.counts
        ngram_counts = np.maximum(
            counts - size + 1, np.minimum(counts, 1) if keep_short else 0
        )
        starts, row_indices = expand_ranges(self.bounds[:-1], ngram_counts)
        hashes = self.hashes[starts]
        words_left = self.bounds[1:][row_indices] - starts
        for offset in range(1, size):
            hashes = hashes * _GOLDEN + self.hashes.take(
                starts + offset, mode="clip"
            ) * (offset < words_left)
        return HashedNGrams(mix_hash64(hashes), starts, row_indices)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def tokenize_and_hash(texts: list[bytes], table: bytes) -> HashedWords:
    """Tokenize UTF-8 texts with a table from `build_translation_table`, and hash each word eight bytes at a time."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]).translate(table), np.uint8)
    in_word = data != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]

    lane_counts = (ends - starts + 7) >> 3
    lane_indices, word_indices = expand_ranges(np.zeros_like(starts), lane_counts)
    offsets = starts[word_indices] + 8 * lane_indices
    bytes_left = ends[word_indices] - offsets
    unaligned = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lane_hashes = combine_hashes(
        bytes_left, unaligned[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )

    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    hashes = np.add.reduceat(lane_hashes, np.cumsum(lane_counts) - lane_counts)
    return HashedWords(hashes, np.searchsorted(starts, text_starts))
