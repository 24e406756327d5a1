"""Benchmark decontamination: generate candidate pairs from rare n-grams, then verify them with local alignment."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from airshed.llm.alignment import MATCH, alignment_score
from airshed.llm.bloom import BloomFilter, build_bloom_filter
from airshed.llm.joins import (
    broadcast_if_small,
    document_key,
    skew_safe_join,
    pack_columns,
    with_group_aggregates,
)
from airshed.llm.texts import (
    ALPHANUMERIC_TABLE,
    HashedWords,
    as_bytes,
    build_list_array,
    map_text_blocks,
    expand_ranges,
    records,
    tokenize_and_hash,
)
from airshed.plans.checkpoints import CheckpointFn, working_tables, written
from airshed.plans.frames import with_columns, project, aggregate_by

log = logging.getLogger(__name__)

# Matches non-ASCII punctuation and characters of scripts written without spaces (tokenized as one word per character).
_NON_ASCII_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pM\pN\x00-\x7F]"
)
_PASSAGES_SCHEMA = "array<struct<first_word bigint, text_words bigint, words array<int>, grams array<bigint>>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search parameters and match thresholds for benchmark leak detection.

    Documents and benchmark items are split into passages of `2 * stride` words with 50% overlap, so any copied span of
    `stride` words is fully contained in a passage on each side. Passages that share `min_seeds` seeds are aligned.

    An n-gram of `seed_words` words is a seed if it occurs in at most `rare` items or at most `rare` distinct passages.
    This keeps the join linear in the size of its inputs while still detecting heavily duplicated leaks. If a window of
    `seed_window` consecutive n-grams in an item has too few seeds, its rarest n-grams are used as a fallback.

    An alignment must score the equivalent of half the item's words, clamped between `least_words` (or the item length,
    if shorter) and `enough_words`. The same rule must also hold with boilerplate excluded. Boilerplate is any n-gram
    of `stock_words` words shared by more than `rare` items, such as an instruction prefixed to every question.
    """

    seed_words: int = 3
    min_seeds: int = 2
    rare: int = 4
    seed_window: int = 8
    stock_words: int = 6
    stride: int = 64
    least_words: int = 8
    enough_words: int = 13

    def needed_points(self, n_words: str) -> str:
        return f"{MATCH} * least({n_words}, {self.enough_words}, greatest({self.least_words}, {n_words} / 2))"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per `document` and `benchmark` item (`item_id`, `text`) that it contains, verbatim or edited.

    `aligned_words` is the best alignment score, measured in matching words. `score` is that value as a fraction of the
    item length (capped at `stride` words), and `first_word` is the passage's start offset. Case and punctuation are
    ignored. An item shorter than a seed only matches a document's entire text. Null texts and texts with no words
    never match, and long texts are not truncated. Documents, items and passages are deduplicated.
    """
    with working_tables(docs.sparkSession) as store:
        item_passages = _build_item_passages(benchmark, config, store)
        item_ngrams = store(_extract_seed_ngrams(item_passages, config))
        bloom_filters = [
            build_bloom_filter(df.select("gram"))
            for df in (item_ngrams, item_ngrams.where("is_scarce"))
        ]
        doc_passages = docs.select(expr(document_key()).alias("document"), "text")
        doc_passages = doc_passages.select(
            "document", inline(_extract_candidate_passages(config, *bloom_filters))
        )
        occurrences = store(
            with_columns(doc_passages, passage="xxhash64(words, grams)").drop(
                "text_words"
            )
        )

        passages = store(occurrences.select("passage", "words", "grams").distinct())
        pairs = store(_find_candidate_pairs(passages, item_ngrams, config, store))
        log.info(
            "Seeds bring %d pairs of a passage and an item together", pairs.count()
        )
        alignments = _align_candidate_pairs(
            pairs.join(passages.drop("grams"), "passage"), item_passages, config, store
        )
        matches = skew_safe_join(
            occurrences.select("document", "first_word", "passage"),
            alignments,
            "passage",
            "document",
        )
        return written(_score_leaks(matches, config))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return a `contaminated` flag and leaked item count (`n_items`) for every row, including duplicates and null ids.

    `item_id` and `score` describe the top-scoring leak (ties go to the smallest id). Clean documents get null and 0.
    """
    leaks = find_leaks(docs, benchmark, config)
    best_leaks = aggregate_by(
        leaks,
        ["document"],
        items="count(1)",
        best="min(struct(-score AS lack, item_id))",
    )
    joined = project(docs, document=document_key()).join(
        broadcast_if_small(best_leaks, leaks.count()), "document", "left"
    )
    return project(
        joined,
        "document.doc_id",
        contaminated="items IS NOT NULL",
        n_items="coalesce(items, 0)",
        item_id="best.item_id",
        score="coalesce(-best.lack, 0D)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark leak, preserving all columns."""
    leaks = find_leaks(docs, benchmark, config).select("document")
    rows = with_columns(pack_columns(docs), document=document_key("row."))
    return rows.join(
        broadcast_if_small(leaks, leaks.count()), "document", "left_anti"
    ).select("row.*")


def _build_item_passages(
    benchmark: DataFrame, config: LeakSearchConfig, store: CheckpointFn
) -> DataFrame:
    """Split items into passages with per-word `gains` (0 for boilerplate) and a non-boilerplate count, `own_words`."""
    items = project(
        benchmark.select("item_id", "text").distinct(),
        "*",
        item="xxhash64(item_id, text)",
    )
    exploded = items.select(
        "item", "item_id", inline(_extract_candidate_passages(config))
    )
    content_hash = "bit_xor(xxhash64(first_word, words)) OVER (PARTITION BY item)"
    item_passages = store(
        with_columns(exploded, piece="xxhash64(item, first_word)", wording=content_hash)
    )

    size = config.stock_words
    id_columns = ("piece", "wording", "first_word")
    ngram_hashes = f"transform(sequence(1, size(words) - {size - 1}), start -> xxhash64(slice(words, start, {size})))"
    ngrams = item_passages.where(f"size(words) >= {size}").selectExpr(
        *id_columns, f"posexplode({ngram_hashes}) AS (start, phrase)"
    )
    frequent = with_group_aggregates(
        ngrams,
        ["phrase"],
        "piece",
        f"items > {config.rare}",
        items="count(DISTINCT wording)",
    )
    boilerplate = store(
        project(
            frequent, *id_columns, place=f"explode(sequence(start, start + {size - 1}))"
        )
    )
    boilerplate_positions = aggregate_by(
        boilerplate, ["piece"], stock="collect_set(place)"
    )
    boilerplate_counts = aggregate_by(
        boilerplate, ["wording"], stock_words="count(DISTINCT first_word + place)"
    )
    weighted = with_columns(
        item_passages.join(boilerplate_positions, "piece", "left").join(
            boilerplate_counts, "wording", "left"
        ),
        gains=f"transform(words, (word, place) -> IF(array_contains(stock, place), 0, {MATCH}))",
        own_words="text_words - coalesce(stock_words, 0)",
    )
    return store(weighted.drop("stock", "stock_words"))


def _extract_seed_ngrams(
    item_passages: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return n-grams that include a non-boilerplate word. `is_scarce` flags passages with fewer than `min_seeds`."""
    ngrams = item_passages.selectExpr("*", "posexplode(grams) AS (place, gram)")
    eligible = ngrams.where(
        f"own_words = 0 OR array_max(slice(gains, place + 1, {config.seed_words})) > 0"
    )
    is_scarce = (
        f"size(collect_set(gram) OVER (PARTITION BY piece)) < {config.min_seeds}"
    )
    return project(eligible, "piece", "wording", "place", "gram", is_scarce=is_scarce)


def _find_candidate_pairs(
    passages: DataFrame,
    item_ngrams: DataFrame,
    config: LeakSearchConfig,
    store: CheckpointFn,
) -> DataFrame:
    """Pair each distinct document `passage` with every item passage (`piece`) that shares enough seeds with it."""
    doc_ngrams = project(passages, "passage", gram="explode(array_distinct(grams))")
    item_counts = aggregate_by(item_ngrams, ["gram"], items="count(DISTINCT wording)")
    counts = store(
        item_counts.join(
            aggregate_by(doc_ngrams, ["gram"], passages="count(1)"), "gram", "left"
        ).fillna(0)
    )
    window = f"PARTITION BY piece, place DIV {config.seed_window} ORDER BY items * passages, gram"
    ranked = with_columns(
        skew_safe_join(item_ngrams, counts, "gram", "piece"),
        rank=f"dense_rank() OVER ({window})",
    )
    seeds = ranked.where(
        f"passages > 0 AND (least(items, passages) <= {config.rare} OR rank <= {config.min_seeds})"
    )
    hits = skew_safe_join(
        doc_ngrams,
        store(seeds.select("gram", "piece", "is_scarce").distinct()),
        "gram",
        "passage",
    )
    seed_counts = aggregate_by(
        hits, ["passage", "piece", "is_scarce"], seeds="count(1)"
    )
    return seed_counts.where(f"is_scarce OR seeds >= {config.min_seeds}").select(
        "passage", "piece"
    )


def _align_candidate_pairs(
    pairs: DataFrame,
    item_passages: DataFrame,
    config: LeakSearchConfig,
    store: CheckpointFn,
) -> DataFrame:
    """Return alignments whose `points` meet the leak threshold, skipping pairs with too little word overlap."""
    item_details = project(
        item_passages,
        "piece",
        "item_id",
        "text_words",
        "own_words",
        "gains",
        item_words="words",
    )
    paired = skew_safe_join(
        pairs, item_details, "piece", "passage", values_per_row=2 * config.stride
    )
    max_overlap = "size(array_intersect(item_words, words)) + size(item_words) - size(array_distinct(item_words))"
    aligned = paired.where(
        f"{MATCH} * ({max_overlap}) >= {config.needed_points('text_words')}"
    ).select(
        "passage",
        "item_id",
        "text_words",
        "own_words",
        alignment_score("words", "item_words").alias("points"),
        alignment_score("words", "item_words", "gains").alias("own_points"),
    )
    is_leak = f"points >= {config.needed_points('text_words')} AND own_points >= {config.needed_points('own_words')}"
    return store(store(aligned).where(is_leak).drop("own_words", "own_points"))


def _score_leaks(matches: DataFrame, config: LeakSearchConfig) -> DataFrame:
    best_matches = aggregate_by(
        matches,
        ["document", "item_id", "text_words"],
        best="max(struct(points, -first_word AS back))",
    )
    leaks = with_columns(
        best_matches, aligned_words=f"best.points / {MATCH}", first_word="-best.back"
    )
    scored = with_columns(
        leaks, score=f"least(1D, aligned_words / least(text_words, {config.stride}))"
    )
    return scored.drop("best", "text_words")


def _tokenize(texts: pa.Array) -> HashedWords:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_BOUNDARY_PATTERN, r" \1 "
    )
    return tokenize_and_hash(as_bytes(normalised), ALPHANUMERIC_TABLE)


def _extract_candidate_passages(
    config: LeakSearchConfig,
    seed_filter: BloomFilter | None = None,
    scarce_filter: BloomFilter | None = None,
) -> Column:
    """Return the words and matching n-grams of passages with enough `seed_filter` hits or any `scarce_filter` hit."""

    def split_passages(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        ngrams = words.grams(config.seed_words, keep_short=True)
        hits = seed_filter.may_hold(ngrams.hashes) if seed_filter else slice(None)
        hashes = ngrams.hashes[hits].view(np.int64)
        positions = ngrams.starts[hits]

        steps, rows = expand_ranges(
            np.zeros(len(texts), np.int64),
            np.maximum(1, (words.counts - 1) // config.stride),
        )
        starts = words.bounds[rows] + steps * config.stride
        ends = np.minimum(starts + 2 * config.stride, words.bounds[rows + 1])
        first_hits = np.searchsorted(positions, starts)
        last_starts = np.maximum(ends - config.seed_words, np.minimum(starts, ends - 1))
        hit_counts = np.searchsorted(positions, last_starts, side="right") - first_hits
        is_scarce = (
            scarce_filter.may_hold(hashes.view(np.uint64))
            if scarce_filter
            else np.ones(len(hashes), bool)
        )
        cum_weights = np.append(0, np.cumsum(np.where(is_scarce, config.min_seeds, 1)))
        selected = np.flatnonzero(
            cum_weights[first_hits + hit_counts] - cum_weights[first_hits]
            >= config.min_seeds
        )

        def gather_slices(
            values: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
        ) -> pa.Array:
            indices, parent_indices = expand_ranges(
                offsets[selected], lengths[selected]
            )
            return build_list_array(values[indices], parent_indices, len(selected))

        passages = records(
            first_word=steps[selected] * config.stride,
            text_words=words.counts[rows[selected]],
            words=gather_slices(words.hashes.astype(np.int32), starts, ends - starts),
            grams=gather_slices(hashes, first_hits, hit_counts),
        )
        return build_list_array(passages, rows[selected], len(texts))

    return map_text_blocks(split_passages, _PASSAGES_SCHEMA)
