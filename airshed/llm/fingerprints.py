"""Document fingerprinting with content-defined chunking.

A rolling gear hash over the last 16 bytes determines chunk boundaries, so an insertion only moves nearby boundaries.
Chunk sizes are normalised as in FastCDC (Xia et al., 2016): a strict threshold applies below the target size and a
loose one above it. A fingerprint is the set of a text's chunk digests, each weighted by its chunk length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode_outer, expr, posexplode

from airshed.llm.joins import document_key, skew_safe_join
from airshed.llm.ordering import with_next_values
from airshed.llm.texts import as_bytes, clean_text, map_text_blocks, mix_hash64
from airshed.plans.checkpoints import working_tables, written
from airshed.plans.frames import with_columns, aggregate_by

# Each byte shifts the hash by one bit, so the window size in bytes equals the hash width in bits.
WINDOW_BYTES = 16
GEAR = mix_hash64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# Each chunk is packed into a non-negative bigint: a 47-bit digest in the high bits and a 16-bit length in the low bits.
_LENGTH_MASK = (1 << 16) - 1
_DIGEST_MASK = (1 << 63) - 1 - _LENGTH_MASK


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, target and maximum chunk sizes in UTF-8 bytes. Only a text's last chunk can be shorter than `least`.

    The boundary probability, `1 / usual`, is divided by `normalisation` below the target size and multiplied above it.
    """

    least: int = 16
    usual: int = 48
    most: int = 192
    normalisation: int = 4

    def __post_init__(self) -> None:
        if not (
            WINDOW_BYTES <= self.least <= self.usual <= self.most <= _LENGTH_MASK
            and self.normalisation >= 1
        ):
            raise ValueError(
                f"Sizes must ascend from {WINDOW_BYTES} to {_LENGTH_MASK}, and normalisation be positive"
            )

    @property
    def thresholds(self) -> tuple[int, int]:
        """The strict and loose thresholds, used before and after `usual` bytes. A lower hash ends the chunk."""
        hash_space = 1 << WINDOW_BYTES
        return (
            hash_space // (self.usual * self.normalisation),
            hash_space * self.normalisation // self.usual,
        )


def fingerprint(
    column: str = "text", config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return a text's distinct chunks as a sorted `array<bigint>`. Null or empty text gives an empty array."""
    return map_text_blocks(
        lambda texts: [sorted(set(chunks)) for chunks in _chunk_texts(texts, config)],
        "array<bigint>",
        column,
    )


def containment(query: str, reference: str) -> Column:
    """Return the byte-weighted fraction of `query` chunks in `reference`. An empty query matches only an empty one."""

    def sum_bytes(chunks: str) -> str:
        return f"aggregate({chunks}, 0L, (total, chunk) -> total + (chunk & {_LENGTH_MASK}))"

    shared_bytes = sum_bytes(f"array_intersect({query}, {reference})")
    return expr(
        f"IF(size({query}) = 0, double(size({reference}) = 0), {shared_bytes} / {sum_bytes(query)})"
    )


def fingerprint_to_hex(column: str) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk, the last four being the chunk length."""
    return expr(
        f"lower(array_join(transform({column}, chunk -> lpad(hex(chunk), 16, '0')), ''))"
    )


def chunk_documents(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per chunk: `doc_id`, the zero-based chunk `number`, the packed `chunk` and its size in `bytes`.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    ordered_chunks = map_text_blocks(
        lambda texts: list(_chunk_texts(texts, config)), "array<bigint>"
    )
    chunks = docs.select("doc_id", posexplode(ordered_chunks).alias("number", "chunk"))
    return chunks.withColumn("bytes", expr(f"chunk & {_LENGTH_MASK}"))


def compare_neighbours(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return `doc_id`, `text` and `fingerprint`, plus `next_text` by descending id and containment in it, `near_next`.

    Use this to find successive versions of a page in a crawl. The ordering wraps around, so a single document is
    compared with itself. Null texts are treated as empty, null ids sort last, and rows with duplicate ids are all kept,
    ordered by text hash. Empty input produces no rows, and other columns are ignored. Long texts are not truncated;
    chunking uses about ten times the text size in memory.
    """
    texts = docs.select("doc_id", clean_text("text").alias("text"))
    paired = with_next_values(
        texts.withColumn("fingerprint", fingerprint("text", config)),
        "text",
        "fingerprint",
    )
    return paired.withColumn(
        "near_next", containment("fingerprint", "next_fingerprint")
    ).drop("next_fingerprint")


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each `doc_id` with the `containment` of its fingerprint in the chunks of a reference corpus.

    This measures how much of a new crawl already exists in an earlier one, even for pages assembled from several
    sources. No document pairs are generated, and hot chunk keys are spread across tasks to avoid skew.

    Null and empty texts score 0, as does every text against an empty corpus. Duplicate rows are deduplicated, while
    different texts with the same id or a null id each get their own row. Long texts are not truncated. Empty `docs`
    produces no rows, and other columns are ignored.
    """
    chunk = explode_outer(fingerprint("text", config)).alias("chunk")
    chunk_bytes = f"chunk & {_LENGTH_MASK}"
    with working_tables(docs.sparkSession) as store:
        corpus_chunks = with_columns(
            store(corpus.select(chunk).distinct()), is_known="true"
        )
        doc_chunks = store(docs.select(expr(document_key()).alias("document"), chunk))
        joined = skew_safe_join(doc_chunks, corpus_chunks, "chunk", "document", "left")
        matched_fraction = f"coalesce(sum({chunk_bytes}) FILTER (WHERE is_known) / sum({chunk_bytes}), 0)"
        return written(
            aggregate_by(joined, ["document"], containment=matched_fraction).select(
                "document.doc_id", "containment"
            )
        )


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling `hash = 2 * hash + GEAR[byte]` at every byte offset. Each pass doubles the window size."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1 << bit for bit in range(WINDOW_BYTES.bit_length() - 1)):
        hashes[step:] += hashes[:-step] << step
    return hashes


def _chunk_texts(texts: pa.Array, config: ChunkingConfig) -> Iterator[list[int]]:
    """Yield each text's chunks in order. The minimum size covers the hash window, so texts are chunked independently."""
    encoded = as_bytes(texts)
    data = b"".join(encoded)
    hashes = _gear_hashes(data)
    strict_mask, loose_mask = (
        (hashes < threshold).tobytes() for threshold in config.thresholds
    )
    min_size = config.least
    target_size = config.usual
    max_size = config.most

    start = 0
    for text in encoded:
        chunks, text_end = [], start + len(text)
        while start < text_end:
            limit = min(start + max_size, text_end)
            loose_start = min(start + target_size - 1, limit)
            end = (
                strict_mask.find(1, start + min_size - 1, loose_start) + 1
                or loose_mask.find(1, loose_start, limit) + 1
                or limit
            )
            chunks.append(
                xxhash.xxh3_64_intdigest(data[start:end]) & _DIGEST_MASK | end - start
            )
            start = end
        yield chunks
