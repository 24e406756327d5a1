"""Test quality metrics against a reference implementation, and filtering by compression ratio bands."""

import base64
import random
import re
from collections import Counter

import zstandard

from airshed.llm.quality import (
    PROSE_BANDS,
    CompressionBand,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from airshed.llm.queries import quality_report, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import column, collect_tuples

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_encoded_noise(size: int) -> str:
    """Return deterministic random bytes as line-wrapped Base64 text."""
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def test_counts_match_reference_on_edge_case_texts(spark):
    phrase = "a b c d e"
    at_threshold, above_threshold = (
        f"{phrase} {generate_prose(1, n_words)} {phrase}" for n_words in (40, 39)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        at_threshold,
        above_threshold,
        f"{phrase}\n\n \n{phrase}\n \n{phrase.upper()} <#>",
        phrase,
        phrase,
    ]
    assert collect_tuples(
        evaluate_quality(make_corpus(spark, texts)), *COUNT_COLUMNS
    ) == [(n, *reference_counts(t)) for n, t in enumerate(texts)]


def test_dataset_counts_match_reference_and_high_quality_docs_are_kept(spark, data_dir):
    report_df = quality_report(spark, data_dir)
    docs = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert collect_tuples(report_df, *COUNT_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in docs
    ]
    high_quality_df = report_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).where("quality = 1 AND NOT base_failed")
    assert set(collect_tuples(high_quality_df, "kept")) == {(True,)}


def test_each_rule_reports_its_rejection_reason(spark):
    expected_reasons = {
        generate_prose(1, 10): None,
        generate_prose(2, 30_000): None,
        generate_prose(3, 9): "too_short",
        generate_prose(4, 20) * 9: "repeated_words",
        " ".join(f"{'z' * 60}{n}" for n in range(200)): "repetitive",
        generate_encoded_noise(4_000): "incompressible",
        generate_prose(5, 1_500)
        + " ".join(f"{'z' * 60}{n}" for n in range(100)): "odd_chunks",
    }
    evaluated_df = evaluate_quality(make_corpus(spark, expected_reasons))
    assert column(evaluated_df, "reason", by="doc_id") == list(
        expected_reasons.values()
    )
    assert column(evaluated_df, "kept", by="doc_id") == [
        reason is None for reason in expected_reasons.values()
    ]


def test_compression_thresholds_depend_on_text_length(spark):
    rules = QualityRules(
        bands=(CompressionBand(0, 0, 2), CompressionBand(2_000, 0.9, 2))
    )
    evaluated_df = evaluate_quality(
        make_corpus(spark, [generate_prose(1, 100), generate_prose(1, 900)]), rules
    )
    assert column(evaluated_df, "kept", by="doc_id") == [True, False]


def test_filter_preserves_columns_duplicate_rows_and_null_ids(spark):
    valid_doc = {"doc_id": None, "text": generate_prose(1)}
    docs = with_conflicting_columns(
        make_corpus(spark, [valid_doc, valid_doc, None, "too short"])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and collect_tuples(
        filtered_df
    ) == collect_tuples(docs.where("doc_id IS NULL"))
    assert (
        drop_low_quality(docs.limit(0)).isEmpty()
        and evaluate_quality(docs).count() == 4
    )


def test_band_and_chunk_filtering_matches_reference(spark):
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    rng = random.Random(4)

    def is_within_band(data: bytes) -> bool:
        band = [band for band in PROSE_BANDS if band.min_bytes <= len(data)][-1]
        return (
            band.low
            <= (len(compress(data)) - len(compress(b""))) / len(data)
            <= band.high
        )

    def passes_quality_rules(text: str) -> bool:
        data = text.encode()
        chunks = (
            [data[: start + 1_024][-1_024:] for start in range(0, len(data), 1_024)]
            if len(data) >= 1_024
            else []
        )
        n_outlier_chunks = sum(not is_within_band(chunk) for chunk in chunks)
        return (
            not reference_counts(text)[-1]
            and is_within_band(data)
            and 10 * n_outlier_chunks <= 3 * len(chunks)
        )

    def generate_noise_or_padding(size: int) -> str:
        """Return either Base85-encoded random bytes or dash padding."""
        return rng.choice([base64.b85encode(rng.randbytes(size)).decode(), "-" * size])

    texts = [
        f"{generate_prose(n, rng.choice([12, 80, 400, 2_000]))} {generate_noise_or_padding(rng.randrange(2 << n % 14))}"
        for n in range(300)
    ]
    evaluated_df = evaluate_quality(make_corpus(spark, texts))
    assert column(evaluated_df, "kept", by="doc_id") == [
        passes_quality_rules(text) for text in texts
    ]
    assert {(None,), ("repetitive",), ("incompressible",), ("odd_chunks",)} <= set(
        collect_tuples(evaluated_df, "reason")
    )
