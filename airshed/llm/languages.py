"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating each letter's vector by its position
and multiplying the results (binding). Summing trigram vectors (bundling) gives the profile of a document or language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.llm.texts import combine_hashes, count_keys, map_text_blocks, records
from airshed.plans.frames import project, aggregate_by

UNDETERMINED = "und"
DIMENSIONS = 2_048
# Caps the broadcast profiles at 64 MB with the default dimensions.
MAX_LANGUAGES = 4_096
# Number of characters per chunk during trigram extraction.
CHUNK_CHARACTERS = 1 << 19

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_TRIGRAM_BATCH_SIZE = 512
# Lookup table from each byte of a bit-packed vector to its eight +1/-1 components.
_SIGNS = 1 - 2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float32
)


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted `languages` in sorted order, each with a unit-length row in `prototypes`."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    labelled_df: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit profiles on the full `text` of all rows with a non-null `lang`. `dimensions` must be a multiple of 64.

    Spark counts trigrams per language, bundles them within each task and sums the partial bundles. All sums are
    integers, so the result does not depend on partitioning. Languages whose texts contain no letters are skipped.
    """

    def bundle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["label"].dictionary_encode()
            order = np.argsort(batch["key"].to_numpy())
            entries = (
                column.to_numpy()[order]
                for column in (batch["key"], encoded.indices, batch["n"])
            )
            bundles = _bundle(*entries, np.zeros((len(encoded.dictionary), dimensions)))
            yield pa.record_batch(
                {"lang": encoded.dictionary, "vector": pa.array(list(bundles))}
            )

    counts = count_keys(
        labelled_df,
        lambda chunk: _extract_trigrams(chunk)[0],
        col("lang"),
        "text",
        _chunk_texts,
    )
    bundles = counts.mapInArrow(bundle_counts, "lang string, vector array<double>")
    sums = aggregate_by(
        project(bundles, "lang", "posexplode(vector)"),
        ["lang", "pos"],
        total="sum(col)",
    )
    profiles = aggregate_by(
        sums, ["lang"], vector="sort_array(collect_list(struct(pos, total))).total"
    )
    collected = profiles.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(collected) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has more than {MAX_LANGUAGES} values; is it the right column?"
        )
    vectors = (
        pc.list_flatten(collected["vector"])
        .to_numpy()
        .reshape(len(collected), dimensions)
    )
    return LanguageProfiles(collected["lang"].to_pylist(), _normalise_rows(vectors))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language (`lang_pred`) by nearest prototype. `score` is the cosine similarity, floored at 0.

    Only the text is used. The result is `und` with score 0 if the text is null or has no letters, or if no language
    was fitted. Ties go to the first language in sort order. Duplicate rows and null ids are preserved. Texts are never
    truncated. They are processed in chunks, so a task holds only the text and a count per distinct trigram.
    """
    languages = np.array([*profiles.languages, UNDETERMINED], object)
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)

    def predict(texts: pa.Array) -> pa.Array:
        prototypes = broadcast_prototypes.value
        vectors = _document_vectors(texts, prototypes.shape[1])
        # The last column is a sentinel for `und`, selected only if the text has no letters or there are no languages.
        cosines = np.column_stack(
            [
                _normalise_rows(vectors) @ prototypes.T,
                np.where(vectors.any(axis=1), -2, 2),
            ]
        )
        best = cosines.argmax(axis=1)
        scores = np.where(
            best < len(prototypes), cosines.max(axis=1).clip(0, 1).round(6), 0
        )
        return records(lang_pred=languages[best], score=scores)

    prediction = map_text_blocks(predict, "struct<lang_pred string, score double>")
    return docs.select("doc_id", prediction.alias("predicted")).select(
        "doc_id", "predicted.*"
    )


def _chunk_texts(texts: pa.Array) -> Iterator[str]:
    """Join and pad the texts with spaces, then yield chunks that overlap so each trigram falls in exactly one."""
    joined = " ".join(["", *texts.to_pylist(), ""])
    for start in range(0, len(joined), CHUNK_CHARACTERS):
        yield joined[start : start + CHUNK_CHARACTERS + _NGRAM_SIZE - 1]


def _extract_trigrams(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase trigrams centred on a letter, as packed integers, with offsets. Non-letters become spaces."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.int64)
    fold_table = np.bincount(code_points)
    present = np.flatnonzero(fold_table)
    fold_table[present] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE for char in map(chr, present)
    ]
    letters = fold_table[code_points]
    starts = np.flatnonzero(letters[1:-1] != _SPACE)
    packed = (
        (letters[:-2] << 2 * _CODE_POINT_BITS)
        | (letters[1:-1] << _CODE_POINT_BITS)
        | letters[2:]
    )
    return packed[starts], starts


def _count_chunk_trigrams(texts: pa.Array) -> Iterator[pa.Table]:
    """Yield a table per chunk with the count (`n`) of each `trigram` in each `row`. Equal trigrams are adjacent."""
    ends = np.cumsum(pc.utf8_length(texts).to_numpy() + 1)
    for chunk_index, chunk in enumerate(_chunk_texts(texts)):
        trigrams, starts = _extract_trigrams(chunk)
        row_counts = np.diff(
            np.searchsorted(starts, ends - chunk_index * CHUNK_CHARACTERS), prepend=0
        )
        encoded = pa.array(trigrams).dictionary_encode()
        rows = np.repeat(np.arange(len(texts)), row_counts)
        keys, counts = np.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(texts) + rows,
            return_counts=True,
        )
        indexes, rows = np.divmod(keys, len(texts))
        yield pa.table(
            {"trigram": encoded.dictionary.take(indexes), "row": rows, "n": counts}
        )


def _merge_counts(counts: pa.Table, more: pa.Table) -> pa.Table:
    grouped = pa.concat_tables([counts, more]).group_by(
        ["trigram", "row"], use_threads=False
    )
    return (
        grouped.aggregate([("n", "sum")])
        .rename_columns({"n_sum": "n"})
        .sort_by("trigram")
    )


def _document_vectors(texts: pa.Array, dimensions: int) -> np.ndarray:
    counts = reduce(_merge_counts, _count_chunk_trigrams(texts))
    entries = (counts[name].to_numpy() for name in ("trigram", "row", "n"))
    return _bundle(*entries, np.zeros((len(texts), dimensions), np.float32))


def _bundle(
    trigrams: np.ndarray, rows: np.ndarray, counts: np.ndarray, bundles: np.ndarray
) -> np.ndarray:
    """Add each trigram's vector to its row of `bundles` in place. Equal trigrams must be adjacent.

    Trigrams are weighted by the square root of their count so that a few frequent words do not dominate.
    """
    is_new = np.diff(trigrams, prepend=-1) != 0
    columns = np.cumsum(is_new) - 1
    group_starts = np.flatnonzero(is_new)
    weights = np.rint(4 * np.sqrt(counts))
    for start in range(0, len(group_starts), _TRIGRAM_BATCH_SIZE):
        vectors = _bind(
            trigrams[group_starts[start : start + _TRIGRAM_BATCH_SIZE]],
            bundles.shape[1],
        )
        entries = slice(*np.searchsorted(columns, [start, start + _TRIGRAM_BATCH_SIZE]))
        matrix = np.zeros((len(bundles), len(vectors)), bundles.dtype)
        matrix[rows[entries], columns[entries] - start] = weights[entries]
        bundles += matrix @ vectors
    return bundles


def _bind(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as vectors. Letter vectors are hashes with one bit per component, so multiplication is XOR."""
    lanes = np.arange(dimensions // 64)
    packed = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(_NGRAM_SIZE):
        letters = (trigrams >> position * _CODE_POINT_BITS) & (
            (1 << _CODE_POINT_BITS) - 1
        )
        packed ^= np.roll(combine_hashes(letters[:, None], lanes), position, axis=1)
    return _SIGNS.take(packed.view(np.uint8), axis=0).reshape(len(trigrams), dimensions)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
