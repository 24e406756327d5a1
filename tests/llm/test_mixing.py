"""Test source mix targets against a reference implementation and sampling thresholds against a full sort."""

import random
import re
from collections import Counter

import pytest

from airshed.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    compute_mix_allocations,
    mix_sources,
)
from airshed.llm.queries import read_table, source_mix_report
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples

WEIGHT_SCHEMA = {"source": "string", "weight": "double"}


def reference_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * source_sizes.total()
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source, allocation in allocations.items()
                if allocation > 2 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in over_cap:
            targets[source], budget = (
                2 * source_sizes[source],
                budget - 2 * source_sizes[source],
            )
            del weights[source]
    return targets


def assert_mix_matches_targets(allocations: list[dict], docs: list[tuple]) -> None:
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, _ in docs
    }
    source_sizes = Counter()
    for doc_id, _, source in docs:
        source_sizes[source] += word_counts[doc_id]
    assert sorted((row["doc_id"], row["size"]) for row in allocations) == sorted(
        word_counts.items()
    )
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in allocations if row["source"] == source]
        assert all(
            row["source_size"] == source_sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        assert all(
            0 <= row["copies"] <= 2 and row["taken"] == row["copies"] * row["size"]
            for row in source_rows
        )


def test_mix_meets_targets_with_skewed_source_and_edge_case_rows(spark, no_broadcasts):
    rng = random.Random(2)
    sources = [*["hot"] * 6, "Zed", "é", "", None]
    rows = [
        {"text": "w " * rng.randrange(30), "source": rng.choice(sources)}
        for _ in range(6_000)
    ]
    rows += [
        *({"text": text, "source": "odd"} for text in EDGE_CASE_TEXTS),
        {"text": None, "source": "wordless"},
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    allocations_df = compute_mix_allocations(
        docs, assign_round_robin_weights(docs, (3, 1, 2))
    )
    assert_mix_matches_targets(
        collect_dicts(allocations_df), collect_tuples(docs, "doc_id", "text", "source")
    )


def test_dataset_mix_meets_targets_without_python_udfs_or_document_shuffle(
    spark, data_dir, capsys
):
    allocations_df = source_mix_report(spark, data_dir)
    allocations_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Sort|hashpartitioning", capsys.readouterr().out
    )
    assert_mix_matches_targets(
        collect_dicts(allocations_df),
        collect_tuples(
            read_table(spark, data_dir, "documents"), "doc_id", "text", "source"
        ),
    )


def test_samples_select_lowest_hashes_and_are_nested_across_budgets(spark, frame):
    docs = spark.range(5_000, numPartitions=3).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    ids_in_hash_order = [
        doc_id
        for _, doc_id in collect_tuples(
            docs.selectExpr("shiftrightunsigned(xxhash64(doc_id, 0), 4)", "doc_id")
        )
    ]
    for budget in (0.1, 0.7):
        mixed_df = mix_sources(
            docs, frame(WEIGHT_SCHEMA, [("web", 1.0)]), MixConfig(budget=budget)
        )
        assert [doc_id for (doc_id,) in collect_tuples(mixed_df, "doc_id")] == sorted(
            ids_in_hash_order[: int(5_000 * budget)]
        )


def test_mix_upsamples_full_rows_and_excludes_unweighted_sources(spark, frame):
    duplicate_doc = {"doc_id": None, "text": "a b", "source": None}
    docs = with_conflicting_columns(
        make_corpus(
            spark,
            [duplicate_doc, duplicate_doc, {"text": "c d e f", "source": "unlisted"}],
        )
    )
    mixed_df = mix_sources(docs, frame(WEIGHT_SCHEMA, [(None, 1.0), ("absent", 9.0)]))
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert collect_tuples(mixed_df, "epoch", "text", "draw") == [
        (epoch, "a b", "mine") for epoch in (0, 0, 1, 1)
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = make_corpus(spark, [])
    assert compute_mix_allocations(
        docs, assign_round_robin_weights(docs, (1,))
    ).isEmpty()
