"""Test near-duplicate clustering against a brute-force pairwise reference."""

from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm import duplicates
from airshed.llm.duplicates import drop_near_duplicates, cluster_near_duplicates
from airshed.llm.minhash import MinHash
from airshed.llm.queries import near_duplicate_report, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def reference_duplicate_clusters(docs: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    labels, inverted_index = {doc_id: doc_id for doc_id in shingle_sets}, defaultdict(
        list
    )
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                min_label, max_label = sorted([labels[doc_id], labels[other_id]])
                labels = {
                    node: min_label if label == max_label else label
                    for node, label in labels.items()
                }
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in sorted(shingle_sets)
    ]


def make_tile(texts: list[str], labels: list[int]) -> pa.Table:
    parity = MinHash().sketches(pa.array(texts)).field("parity")
    return pa.table(
        {
            "label": labels,
            "parity": parity,
            "shingles": MinHash().shingle_sets(pa.array(texts)),
        }
    )


@pytest.fixture(scope="module")
def hard_texts() -> list:
    """Return copies above and below the similarity threshold, a transitive chain, a shared passage and edge cases."""
    original = generate_prose(1, 200)
    passage = generate_prose(2, 80)
    words = [f"w{n}" for n in range(400)]
    return [
        *(replace_random_words(original, 1 + seed % 9, seed) for seed in range(90)),
        *(" ".join(words[start : start + 100]) for start in range(300, 0, -10)),
        *(f"{passage} {generate_prose(seed, seed % 40)}" for seed in range(100, 180)),
        *(generate_prose(3, n_words) for n_words in (79, 104, 138, 60)),
        *[original] * 30,
        original.upper().replace(" ", "\n"),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one one",
    ]


def test_clusters_match_brute_force(spark, hard_texts):
    assert collect_tuples(
        cluster_near_duplicates(make_corpus(spark, hard_texts)), *COLUMNS
    ) == reference_duplicate_clusters(list(enumerate(hard_texts)))


def test_skips_pairwise_comparison_of_similar_but_unlinked_clusters():
    words = [f"w{n}" for n in range(200)]
    originals = [
        " ".join(words),
        " ".join(f"b{n}" if n % 25 == 12 else word for n, word in enumerate(words)),
    ]
    tile = make_tile(
        [replace_random_words(originals[seed % 2], 1, seed) for seed in range(600)],
        [0, 1] * 300,
    )
    with patch.object(MinHash, "_are_linked") as mock_are_linked:
        assert len(MinHash().links_within(tile)) == 0
    mock_are_linked.assert_not_called()


def test_cluster_pruning_preserves_links_including_at_threshold():
    words = [f"w{n}" for n in range(260)]
    members = [" ".join(words[:length]) for length in range(156, 176)]
    probes = [" ".join(words[:length]) for length in range(100, 260)]
    probes += [
        replace_random_words(members[seed % 20], 3 + seed % 5, seed)
        for seed in range(100)
    ]
    member_sets = [shingles(text) for text in members]
    margins = []
    for probe in probes:
        probe_set = shingles(probe)
        margins.append(
            max(
                100 * len(probe_set & member_set) - 75 * len(probe_set | member_set)
                for member_set in member_sets
            )
        )
        assert len(
            MinHash().links_within(make_tile([*members, probe], [0] * 20 + [1]))
        ) == (margins[-1] >= 0)
    assert min(margins) < 0 < max(margins) and 0 in margins


def test_small_tiles_find_all_links_without_centre_documents(
    spark, hard_texts, monkeypatch, no_broadcasts
):
    around_centres = duplicates._around_centres
    monkeypatch.setattr(
        duplicates,
        "_around_centres",
        lambda candidates: around_centres(candidates).limit(0),
    )
    clusters = cluster_near_duplicates(
        make_corpus(spark, hard_texts), block_shingles=4_000
    )
    assert collect_tuples(clusters, *COLUMNS) == reference_duplicate_clusters(
        list(enumerate(hard_texts))
    )


def test_two_very_long_documents_are_assigned_a_single_tile(frame):
    schema = dict.fromkeys(["host", "doc_id", "label", "n_shingles"], "bigint")
    candidates = frame(schema, [(1, n, n, 10**7) for n in (1, 2)])
    assert collect_tuples(
        duplicates._assign_block_pairs(
            candidates, 1_000, among_visitors=True
        ).selectExpr("size(tiles)")
    ) == [(1,), (1,)]


def test_clusters_match_brute_force_on_dataset(spark, data_dir):
    docs = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert collect_tuples(
        near_duplicate_report(spark, data_dir)
    ) == reference_duplicate_clusters(docs)


def test_odd_sketch_hamming_distance_matches_expected_distribution():
    minhash, z_scores = MinHash(), []
    for seed in range(200):
        texts = [
            generate_prose(seed, 300),
            replace_random_words(generate_prose(seed, 300), 2 + seed % 10, seed),
        ]
        left_sketch, right_sketch = (
            np.frombuffer(row["parity"], np.uint8)
            for row in minhash.sketches(pa.array(texts)).tolist()
        )
        left_set, right_set = map(shingles, texts)
        mean, stddev = minhash.expected_distance(
            len(left_set & right_set) / len(left_set | right_set)
        )
        z_scores.append(
            (np.bitwise_count(left_sketch ^ right_sketch).sum() - mean) / stddev
        )
    assert abs(np.mean(z_scores)) < 0.25 and 0.8 < np.std(z_scores) < 1.2


def test_drop_near_duplicates_handles_duplicate_and_null_ids(spark):
    rows = [
        (7, generate_prose(1)),
        (7, generate_prose(1)),
        (9, replace_random_words(generate_prose(1), 1, 1)),
        (None, generate_prose(1)),
        (None, generate_prose(1)),
    ]
    rows += [(3, generate_prose(2)), (3, generate_prose(3)), (4, None), (5, None)]
    docs = with_conflicting_columns(
        make_corpus(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id") == [
        (3,),
        (3,),
        (4,),
        (5,),
        (7,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).isEmpty()
