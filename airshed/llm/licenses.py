"""License detection: find license mentions, notices and license texts in documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.automata import Automaton, Runs
from airshed.llm.license_templates import LICENSES, Template
from airshed.llm.texts import (
    ALPHANUMERIC_TABLE,
    as_bytes,
    build_list_array,
    map_text_blocks,
    records,
    tokenize_and_hash,
)
from airshed.plans.frames import with_columns, project

_MATCH_SCHEMA = "struct<label string, is_mention boolean, first_word bigint, end_word bigint, score double>"


def match_licenses(
    docs: DataFrame, templates: Sequence[Template] = LICENSES
) -> DataFrame:
    """Return each row's word count (`n_words`) and all template `matches`, in one pass without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, indexed from 0. A match
    must contain all required words; its `score` is the fraction of the template's literal words that matched,
    including optional ones. Null and empty texts have no words. Duplicate rows and null ids are preserved, and texts
    are never truncated.
    """
    automata = [Automaton.compile(template.markup) for template in templates]
    labels = np.array([template.label for template in templates])
    mention_flags = np.array([template.is_mention for template in templates])
    max_exact_words = np.array([automaton.most_exact_words() for automaton in automata])

    def scan(texts: pa.Array) -> pa.Array:
        words = tokenize_and_hash(as_bytes(texts), ALPHANUMERIC_TABLE)
        hits = [automaton.matches(words) for automaton in automata]
        runs = Runs(*map(np.concatenate, zip(*hits)))
        order = np.argsort(runs.start, kind="stable")
        runs = runs.where(order)
        template_ids = np.repeat(
            np.arange(len(hits)), [len(hit.start) for hit in hits]
        )[order]
        rows = np.searchsorted(words.bounds, runs.start, side="right") - 1
        matches = records(
            label=labels[template_ids],
            is_mention=mention_flags[template_ids],
            first_word=runs.start - words.bounds[rows],
            end_word=runs.next - words.bounds[rows],
            score=runs.exact / max_exact_words[template_ids],
        )
        return records(
            n_words=words.counts, matches=build_list_array(matches, rows, len(texts))
        )

    scan_result = map_text_blocks(
        scan, f"struct<n_words bigint, matches array<{_MATCH_SCHEMA}>>"
    )
    return docs.select("doc_id", scan_result.alias("scan")).select("doc_id", "scan.*")


def summarise_licenses(matches_df: DataFrame) -> DataFrame:
    """Flatten each row of `match_licenses` output into summary columns.

    `n_base`, `first_word`, `last_word` and `base_labels` describe the mentions. `labels` covers all matches, and
    `score` is the highest non-mention score, or 0. Labels are deduplicated, sorted and comma-separated.
    """

    def labels_sql(matches: str) -> str:
        return f"array_join(sort_array(array_distinct({matches}.label)), ',')"

    return project(
        with_columns(matches_df, mentions="filter(matches, found -> found.is_mention)"),
        "doc_id",
        "n_words",
        n_base="CAST(size(mentions) AS bigint)",
        first_word="array_min(mentions.first_word)",
        last_word="array_max(mentions.first_word)",
        base_labels=labels_sql("mentions"),
        labels=labels_sql("matches"),
        score="coalesce(array_max(filter(matches, found -> NOT found.is_mention).score), 0D)",
    )
