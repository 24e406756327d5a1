"""Test learned compression floors against a reference implementation and adversarial corpora. All texts are synthetic."""

import math
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from airshed.llm.floors import Tolerance, compute_ratio_floors
from airshed.llm.quality import drop_low_quality, evaluate_quality, fit_ratio_floors
from airshed.llm.queries import quality_report, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples

PROSE_SAMPLES = [generate_prose(seed, 200 + seed) for seed in range(600)]
PADDED_TEXT = generate_prose(1_000, 250).replace(" ", " ||| ")
MEASUREMENT_SCHEMA = {
    "width": "int",
    "step": "int",
    "n_bytes": "bigint",
    "ratio": "double",
}


def reference_floors(rows: list[tuple]) -> dict:
    ratios = defaultdict(list)
    for width, step, n_bytes, ratio in rows:
        if n_bytes >= 256:
            ratios[width, step].append(ratio)
    neighborhoods = {
        cell: [
            peer
            for peer in ratios
            if peer[0] == cell[0] and abs(peer[1] - cell[1]) <= 8
        ]
        for cell in ratios
    }
    medians = {
        cell: median(median(ratios[peer]) for peer in neighborhoods[cell])
        for cell in ratios
    }
    floors = {}
    for cell, peers in neighborhoods.items():
        mad = median(
            median(abs(ratio - medians[peer]) for ratio in ratios[peer])
            for peer in peers
        )
        sample_size = len(peers) * median(len(ratios[peer]) for peer in peers)
        margin = max(4 * 1.4826 * mad, 0.05 * medians[cell])
        floors[cell] = max(
            0,
            medians[cell] - margin * (1 + 2 / math.sqrt(sample_size)) * 17 / len(peers),
        )
    return floors


def get_rejected_docs(spark, texts: list) -> list[tuple]:
    docs = make_corpus(spark, texts)
    return collect_tuples(
        evaluate_quality(docs, floors=fit_ratio_floors(docs)).where("NOT kept"),
        "doc_id",
        "reason",
    )


def test_floors_match_reference(frame):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([4] * 50 + [7]),
            rng.randrange(130, 190),
            rng.choice([255, 256]),
            round(rng.gauss(0.5, 0.01), 3),
        )
        for _ in range(2_000)
    ]
    floors = compute_ratio_floors(frame(MEASUREMENT_SCHEMA, rows), Tolerance())
    actual = {
        cell: floor for cell, floor in np.ndenumerate(floors) if not np.isnan(floor)
    }
    assert actual == pytest.approx(reference_floors(rows))


def test_floors_reject_padding_that_passes_fixed_bands(spark):
    assert collect_tuples(
        evaluate_quality(make_corpus(spark, [PADDED_TEXT])), "kept", "floor"
    ) == [(True, None)]
    assert get_rejected_docs(spark, [PADDED_TEXT, *PROSE_SAMPLES]) == [
        (0, "below_peers")
    ]


def test_large_duplicate_clusters_do_not_bias_floors(spark):
    rng = random.Random(4)
    high_entropy_text = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(400)
    )
    texts = [
        *[PADDED_TEXT] * 700,
        *(replace_random_words(high_entropy_text, 1, seed) for seed in range(700)),
        *PROSE_SAMPLES,
    ]
    assert get_rejected_docs(spark, texts) == [
        (doc_id, "below_peers") for doc_id in range(700)
    ]


def test_majority_script_floor_does_not_apply_to_rare_script(spark):
    cyrillic = generate_prose(1_000, 250).translate(
        {ord("a") + offset: ord("а") + offset for offset in range(26)}
    )
    assert get_rejected_docs(spark, [cyrillic, *PROSE_SAMPLES]) == []


def test_filter_applies_floors_with_edge_case_rows(spark):
    null_id_doc = {"doc_id": None, "text": PROSE_SAMPLES[0]}
    docs = with_conflicting_columns(
        make_corpus(
            spark,
            [
                *PROSE_SAMPLES,
                PADDED_TEXT,
                null_id_doc,
                null_id_doc,
                "😀" * 900,
                *EDGE_CASE_TEXTS,
            ],
        )
    )
    filtered_df = drop_low_quality(docs, floors=fit_ratio_floors(docs))
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in (*range(len(PROSE_SAMPLES)), None, None)
    ]
    assert np.isnan(fit_ratio_floors(docs.limit(0))).all()


def test_rejects_most_low_quality_docs_that_pass_base_rules(spark, data_dir):
    labelled_df = quality_report(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    kept_flags = collect_tuples(
        labelled_df.where("quality = 0 AND NOT base_failed"), "kept"
    )
    assert kept_flags.count((False,)) >= kept_flags.count((True,))
