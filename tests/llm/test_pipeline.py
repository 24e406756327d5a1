"""Test that each stage's output propagates to the final mix. The email, password and benchmark item are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airshed.plans.checkpoints import written
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_tuples

BENCHMARK_TEXT = generate_prose(99, 30)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        make_arrow_table(
            {"item_id": "bigint", "text": "string"}, [(1, BENCHMARK_TEXT)]
        ),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        generate_prose(1),
        "spam " * 50,
        replace_random_words(generate_prose(1), 1, 1),
        f"{generate_prose(2)} {BENCHMARK_TEXT}",
    ]
    rows.append(f"{generate_prose(3)} ann@example.org password=Summer2024!")
    null_id_doc = {"doc_id": None, "text": generate_prose(4, 60_000), "source": "web"}
    docs = with_conflicting_columns(
        make_corpus(
            spark,
            [
                *rows,
                {"doc_id": 0, "text": generate_prose(1)},
                null_id_doc,
                *EDGE_CASE_TEXTS[:4],
            ],
        )
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = written(stage(spark, docs, folder))
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_tuples(docs, "doc_id")]

    assert ids_by_stage == {
        "quality_rules": [0, 0, 2, 3, 4, None],
        "near_duplicates": [0, 3, 4, None],
        "decontamination": [0, 4, None],
        "personal_data": [0, 4, None],
        "source_mix": [0, 0, 4, 4, None],
    }
    redacted_text = f"{generate_prose(3)} [EMAIL] password=[SECRET]"
    assert collect_tuples(
        docs.where("doc_id = 4 AND epoch = 1"), "text", "n_chars"
    ) == [(redacted_text, len(redacted_text))]


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("quality_rules", 2),
        ("near_duplicates", 11),
        ("decontamination", 12),
        ("personal_data", 12),
    ],
)
def test_stage_handles_unfiltered_edge_case_rows(spark, folder, name, count):
    duplicate_doc = {"doc_id": 50, "text": generate_prose(1)}
    docs = with_conflicting_columns(
        make_corpus(
            spark, [*EDGE_CASE_TEXTS, duplicate_doc, duplicate_doc, {"doc_id": None}]
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result_df.columns == docs.columns and len(collect_tuples(result_df)) == count


def test_mix_handles_edge_case_rows_and_overwrites_existing_epoch_column(spark, folder):
    docs = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, {"doc_id": None}])
    ).selectExpr("'mine' AS epoch", "*")
    mixed_df = corpus_pipeline.mix(spark, docs, folder)
    assert mixed_df.columns == docs.columns and set(
        collect_tuples(mixed_df, "epoch", "kept")
    ) == {(0, "mine"), (1, "mine")}


def test_pipeline_handles_empty_corpus(spark, folder):
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.isEmpty() and mixed_df.columns == [*DOCUMENT_SCHEMA, "epoch"]
