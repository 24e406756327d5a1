"""Test held-out language ID accuracy and compare vectors with a reference bind-and-bundle implementation."""

import zlib
from collections import Counter

import numpy as np
import pytest

from airshed.llm.languages import (
    CHUNK_CHARACTERS,
    identify_languages,
    fit_language_profiles,
)
from airshed.llm.queries import language_report, read_table
from airshed.llm.texts import combine_hashes
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import column, collect_dicts, collect_tuples

EXAMPLES = [
    {
        "lang": "en",
        "text": "The weather in the north is rather wet, and the nights are getting longer.",
    },
    {
        "lang": "ru",
        "text": "Погода на севере довольно сырая, и ночи становятся длиннее.",
    },
    {"lang": "zh", "text": "北方的天气比较潮湿，夜晚越来越长。"},
    {"lang": None, "text": "Dieser Satz hat keine Sprache."},
    {"lang": "digits", "text": "123"},
    {"lang": "en", "text": None},
]


def reference_vector(text: str) -> np.ndarray:
    def encode_letter(letter: str) -> np.ndarray:
        return 1 - 2 * np.unpackbits(
            combine_hashes(np.array([ord(letter)]), np.arange(32)).view(np.uint8)
        ).astype(int)

    letters = "".join(char if char.isalpha() else " " for char in f" {text.lower()} ")
    counts = Counter(
        letters[n - 1 : n + 2] for n, letter in enumerate(letters) if letter != " "
    )
    bundle = np.zeros(2_048)
    for trigram, count in counts.items():
        rotated = [
            np.roll(encode_letter(letter), 64 * position)
            for position, letter in enumerate(reversed(trigram))
        ]
        bundle += np.rint(4 * count**0.5) * np.prod(rotated, axis=0)
    return bundle / np.linalg.norm(bundle)


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(with_conflicting_columns(make_corpus(spark, EXAMPLES)))


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    rows = collect_dicts(
        language_report(spark, data_dir).join(
            read_table(spark, data_dir, "documents"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    held_out_rows = [
        row for row in rows if row["held_out"] and row["lang"] and row["text"]
    ]
    assert np.mean([row["lang_pred"] == row["lang"] for row in held_out_rows]) >= 0.98


def test_score_is_cosine_similarity_of_trigram_vectors(spark, profiles):
    texts = ["Wetter, the NORTHERN nights!", "северные ночи", "北方的天气"]
    predictions = collect_tuples(
        identify_languages(make_corpus(spark, texts), profiles)
    )
    for (_, language, score), text, example in zip(predictions, texts, EXAMPLES):
        assert language == example["lang"]
        assert score == pytest.approx(
            reference_vector(text) @ reference_vector(example["text"]), abs=1e-6
        )


def test_trigrams_at_chunk_boundaries_are_counted_once(spark):
    texts = [
        " " * (CHUNK_CHARACTERS - shift)
        + "north wind"
        + "." * CHUNK_CHARACTERS
        + "north"
        for shift in range(8)
    ]
    fitted_profiles = fit_language_profiles(
        make_corpus(spark, [{"lang": "en", "text": texts[3]}])
    )
    assert fitted_profiles.prototypes[0] == pytest.approx(
        reference_vector("north wind north")
    )
    assert column(
        identify_languages(make_corpus(spark, texts), fitted_profiles),
        "score",
        by="doc_id",
    ) == [1] * len(texts)


def test_very_large_text_is_not_truncated(spark, profiles):
    text_expr = f"repeat('. ', 15000000 + int(id)) || '{EXAMPLES[1]['text']}' AS text"
    assert collect_tuples(
        identify_languages(
            spark.range(1).selectExpr("id AS doc_id", text_expr), profiles
        )
    ) == [(0, "ru", 1)]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "½ ² 😀 _"]
    predictions = column(
        identify_languages(
            with_conflicting_columns(make_corpus(spark, texts)), profiles
        ),
        "lang_pred",
        by="doc_id",
    )
    assert profiles.languages == ["en", "ru", "zh"]
    assert [language == "und" for language in predictions] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]


def test_handles_ties_duplicate_rows_and_empty_input(spark):
    tied_docs = make_corpus(
        spark, [{"doc_id": None, "lang": lang, "text": "same"} for lang in ("b", "a")]
    )
    assert (
        collect_tuples(identify_languages(tied_docs, fit_language_profiles(tied_docs)))
        == [(None, "a", 1)] * 2
    )
    empty_profiles = fit_language_profiles(make_corpus(spark, []))
    assert (
        collect_tuples(identify_languages(tied_docs, empty_profiles))
        == [(None, "und", 0)] * 2
    )
    assert identify_languages(make_corpus(spark, []), empty_profiles).isEmpty()
