"""Test content-defined chunking and containment against a byte-by-byte reference. All texts are synthetic."""

import statistics

import pytest

from airshed.llm.fingerprints import (
    GEAR,
    ChunkingConfig,
    chunk_documents,
    compare_neighbours,
    containment,
    containment_in_corpus,
    fingerprint,
    fingerprint_to_hex,
)
from airshed.llm.ordering import with_row_index, with_next_values
from airshed.plans.checkpoints import written
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import column, collect_tuples


def reference_chunks(
    text: str | None, chunking: ChunkingConfig = ChunkingConfig()
) -> list[bytes]:
    chunks, chunk, rolling_hash = [], bytearray(), 0
    gear = GEAR.tolist()
    thresholds = chunking.thresholds
    for byte in (text or "").encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**16
        is_boundary = rolling_hash < thresholds[len(chunk) >= chunking.usual]
        if len(chunk) >= chunking.least and is_boundary or len(chunk) == chunking.most:
            chunks.append(bytes(chunk))
            chunk, rolling_hash = bytearray(), 0
    return chunks + [bytes(chunk)] * bool(chunk)


def reference_containment(text: str | None, other_text: str | None) -> float:
    chunks = set(reference_chunks(text))
    other_chunks = set(reference_chunks(other_text))
    return (
        sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
        if chunks
        else float(not other_chunks)
    )


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(16, 16, 16),
        ChunkingConfig(256, 1_024, 8_192, 2),
    ],
)
def test_chunks_match_rolling_hash_reference(spark, chunking):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, seed) for seed in range(60)),
        generate_prose(99, 150_000),
    ]
    actual = collect_tuples(
        chunk_documents(with_conflicting_columns(make_corpus(spark, texts)), chunking)
    )
    expected = [
        (n, *chunk)
        for n, text in enumerate(texts)
        for chunk in enumerate(reference_chunks(text, chunking))
    ]
    assert [(n, index, size) for n, index, _, size in actual] == [
        (n, index, len(c)) for n, index, c in expected
    ]
    pairs = {
        (actual_row[2], expected_row[2])
        for actual_row, expected_row in zip(actual, expected)
    }
    assert (
        len(pairs)
        == len({digest for digest, _ in pairs})
        == len({content for _, content in pairs})
    )


def test_normalisation_concentrates_chunk_sizes_around_target(spark):
    docs = make_corpus(spark, [generate_prose(1, 40_000)])
    baseline_sizes, normalised_sizes = (
        column(
            chunk_documents(docs, ChunkingConfig(normalisation=n)), "bytes", "number"
        )
        for n in (1, 4)
    )
    assert statistics.pstdev(normalised_sizes) < statistics.pstdev(baseline_sizes) / 2
    assert 48 <= statistics.mean(normalised_sizes) <= 60


def test_containment_is_shift_resistant_and_asymmetric(frame):
    text = generate_prose(1, 2_000)
    pairs = [
        (text, f"x{text}"),
        (text, f"{generate_prose(2, 6_000)} {text}"),
        (f"{generate_prose(2, 6_000)} {text}", text),
    ]
    pairs += [
        (text, replace_random_words(text, 20, 1)),
        (text, generate_prose(3, 2_000)),
        (None, ""),
        ("", text),
        (text, None),
    ]
    df = frame(
        {"id": "int", "a": "string", "b": "string"},
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    fingerprinted = df.select(
        "id", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    scores = column(
        fingerprinted.withColumn("share", containment("a", "b")), "share", by="id"
    )
    assert scores == [reference_containment(*pair) for pair in pairs]
    assert scores == pytest.approx([1, 1, 0.25, 0.8, 0, 1, 0, 0], abs=0.1)


def test_hex_fingerprint_includes_chunk_lengths(spark):
    fingerprinted = make_corpus(spark, ["one", "one", None]).withColumn(
        "chunks", fingerprint()
    )
    first, second, empty = column(
        fingerprinted.withColumn("spelled", fingerprint_to_hex("chunks")),
        "spelled",
        by="doc_id",
    )
    assert (
        first == second and len(first) == 16 and first.endswith("0003") and empty == ""
    )


def test_compares_each_document_with_preceding_id(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1),
        generate_prose(1),
        replace_random_words(generate_prose(1), 2, 1),
        None,
    ]
    compared = compare_neighbours(with_conflicting_columns(make_corpus(spark, texts)))
    assert collect_tuples(compared, "doc_id", "next_text", "near_next") == [
        (n, texts[n - 1] or "", reference_containment(text, texts[n - 1]))
        for n, text in enumerate(texts)
    ]


def test_next_values_wrap_around_across_blocks_with_duplicate_and_null_ids(spark):
    rows = [
        {"doc_id": None if n % 50 == 0 else n // 3 - 99, "text": f"t{n // 2}"}
        for n in range(6_000)
    ]
    docs = make_corpus(spark, rows).repartition(7)
    sorted_rows = (
        docs.selectExpr("doc_id", "xxhash64(text) AS hash", "text")
        .orderBy("doc_id", "hash")
        .collect()
    )
    expected = [
        (row.doc_id, row.text, sorted_rows[n - 1].doc_id, sorted_rows[n - 1].text)
        for n, row in enumerate(sorted_rows)
    ]
    actual = collect_tuples(
        with_next_values(docs, "doc_id", "text"),
        "doc_id",
        "text",
        "next_doc_id",
        "next_text",
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_row_index_is_contiguous_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed = with_row_index(
            spark.range(5_000).selectExpr("nullif(-id, -4999) AS key"), ["key"], written
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert collect_tuples(indexed, "position", "key") == list(
        enumerate([None, *range(-4_998, 1)])
    )


def test_very_large_text_is_chunked_without_truncation(spark):
    (total_bytes,) = (
        chunk_documents(make_corpus(spark, [generate_prose(1, 50_000) * 100]))
        .selectExpr("sum(bytes)")
        .first()
    )
    assert total_bytes == 100 * len(generate_prose(1, 50_000)) > 25_000_000


def test_single_document_is_its_own_neighbour_and_empty_input_returns_no_rows(spark):
    assert collect_tuples(
        compare_neighbours(make_corpus(spark, ["one"])), "next_text", "near_next"
    ) == [("one", 1)]
    assert (
        compare_neighbours(make_corpus(spark, [])).isEmpty()
        and chunk_documents(make_corpus(spark, [])).isEmpty()
    )


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError, match="ascend"):
        ChunkingConfig(least=8)


def test_containment_in_corpus_counts_chunks_from_any_document(spark, no_broadcasts):
    corpus_texts = [
        generate_prose(1, 400),
        generate_prose(2, 400),
        generate_prose(2, 400),
        None,
        "",
        "la " * 1_000,
    ]
    texts = [
        corpus_texts[0],
        f"{corpus_texts[1]} {corpus_texts[0]}",
        replace_random_words(corpus_texts[0], 10, 1),
        generate_prose(3, 400),
        *EDGE_CASE_TEXTS,
    ]
    corpus_chunks = {chunk for text in corpus_texts for chunk in reference_chunks(text)}
    chunk_sets = [set(reference_chunks(text)) for text in texts]
    result = containment_in_corpus(
        with_conflicting_columns(make_corpus(spark, texts)),
        with_conflicting_columns(make_corpus(spark, corpus_texts)),
    )
    scores = column(result, "containment", by="doc_id")
    assert scores == pytest.approx(
        [
            sum(map(len, chunks & corpus_chunks)) / max(1, sum(map(len, chunks)))
            for chunks in chunk_sets
        ]
    )
    assert scores[0] == 1 > scores[1] > 0.8 and scores[3] == 0


def test_containment_in_corpus_handles_duplicate_rows_and_empty_inputs(spark):
    docs = make_corpus(
        spark, [{"doc_id": None, "text": generate_prose(seed)} for seed in (1, 1, 2)]
    )
    assert column(
        containment_in_corpus(docs, make_corpus(spark, [generate_prose(1)])),
        "containment",
        by="containment",
    ) == [0, 1]
    assert (
        collect_tuples(containment_in_corpus(docs, make_corpus(spark, [])))
        == [(None, 0)] * 2
    )
    assert containment_in_corpus(make_corpus(spark, []), docs).isEmpty()
