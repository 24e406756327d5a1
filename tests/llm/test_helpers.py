"""Test word hashing, salted joins, Bloom filters and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import bloom
from airshed.llm.bloom import build_bloom_filter, filter_probable_matches
from airshed.llm.components import connected_components
from airshed.llm.joins import skew_safe_join, with_group_aggregates
from airshed.llm.texts import (
    BLOCK_BYTES,
    build_translation_table,
    blocks,
    tokenize_and_hash,
)
from airshed.plans.checkpoints import written
from tests.support import collect_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB \n\0é", max_size=40), max_size=6))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts):
    encoded = [text.encode() for text in texts]
    words = tokenize_and_hash(encoded, build_translation_table())
    assert words.counts.tolist() == [len(text.split()) for text in encoded]
    for size in (1, 3):
        ngrams = [
            tuple(tokens[n : n + size])
            for tokens in map(bytes.split, encoded)
            for n in range(len(tokens) - size + 1)
        ]
        pairs = set(zip(ngrams, words.grams(size).hashes.tolist(), strict=True))
        assert len(pairs) == len(set(ngrams)) == len({value for _, value in pairs})


def test_blocks_limit_size_without_splitting_texts():
    texts = ["a" * size for size in [0, 10, 3 * BLOCK_BYTES, 5, *[100_000] * 20]]
    text_blocks = [block.to_pylist() for block in blocks(pa.array(texts))]
    assert sum(text_blocks, []) == texts
    assert all(len("".join(block[:-1])) <= BLOCK_BYTES for block in text_blocks)


def test_hot_key_is_spread_across_partitions(spark, no_broadcasts):
    skewed_df = spark.range(3_000).selectExpr("id", "IF(id < 2000, 0, id) AS key")
    lookup_df = written(spark.range(2_500).selectExpr("id AS key", "id + 1 AS value"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = skew_safe_join(skewed_df, lookup_df, "key", "id", "left")
        aggregated_df = with_group_aggregates(
            skewed_df, ["key"], "id", value="count(1)"
        )
        for df in (joined_df, aggregated_df):
            partition_sizes = collect_tuples(
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
                "count",
            )
            assert max(partition_sizes) < (1_000,)
        assert collect_tuples(joined_df, "id", "value") == list(
            enumerate([*[1] * 2000, *range(2001, 2501), *[None] * 500])
        )
        assert collect_tuples(aggregated_df, "id", "value") == [
            (n, 2000 if n < 2000 else 1) for n in range(3000)
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("xxhash64(id) AS hash")
    values = hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    match_mask = build_bloom_filter(hashes_df.limit(10_000)).may_hold(values)
    assert match_mask[:10_000].all() and match_mask[10_000:].mean() < 0.002


@pytest.mark.parametrize(
    ("slots", "most_admitted"), [(bloom.MAX_TABLE_SLOTS, 2_200), (2, 20_000)]
)
def test_bloom_filter_table_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, slots, most_admitted
):
    monkeypatch.setattr(bloom, "MAX_TABLE_SLOTS", slots)
    matches = collect_tuples(
        filter_probable_matches(spark.range(20_000), spark.range(2_000), "id")
    )
    assert (
        matches[:2_000] == [(n,) for n in range(2_000)]
        and len(matches) <= most_admitted
    )


@pytest.mark.parametrize("links_per_task", [10_000, 40])
def test_components_are_labelled_by_min_id(frame, links_per_task):
    ids = random.Random(1).sample(range(-500, 500), 120)
    chain, star = ids[:60], ids[60:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    labels_df = connected_components(
        frame({"a": "bigint", "b": "bigint"}, edges), written, links_per_task
    )
    assert collect_tuples(labels_df, "doc_id", "label") == sorted(
        (node, min(component)) for component in (chain, star) for node in component
    )
