"""Test license detection and compare template automata with equivalent regular expressions."""

import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from airshed.llm.automata import Automaton
from airshed.llm.licenses import match_licenses, summarise_licenses
from airshed.llm.queries import license_report, read_table
from airshed.llm.texts import ALPHANUMERIC_TABLE, tokenize_and_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import column, collect_tuples

MENTION_COLUMNS = (
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
)
LICENSE_NAMES = {
    "gpl": b"gnu general public license",
    "apache": b"apache license",
    "cc-by": b"cc by",
    "mit": b"mit license",
}

# Templates of single-letter words, mapped to equivalent regexes over those letters.
EQUIVALENT_REGEXES = {
    "a [b] c": "ab?c",
    "[a [b]] c [a]": "(ab?)?ca?",
    "a {any:0-2} b {any:1-3} c": "a.{0,2}b.{1,3}c",
    "(a|b c|[c] b) [a|b] a": "(a|bc|c?b)[ab]?a",
}


def reference_mentions(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = {label: name.split() for label, name in LICENSE_NAMES.items()}
    matches = [
        (n, label)
        for label, phrase in phrases.items()
        for n in range(len(words))
        if words[n : n + len(phrase)] == phrase
    ]
    positions = [position for position, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )


@settings(deadline=None, database=None)
@given(
    st.sampled_from(list(EQUIVALENT_REGEXES)),
    st.lists(st.text("abc", max_size=12), max_size=4),
)
@example("[a [b]] c [a]", ["a", "c"])
def test_automaton_matches_equivalent_regex(template, texts):
    words = tokenize_and_hash(
        [" ".join(text).encode() for text in texts], ALPHANUMERIC_TABLE
    )
    matches = Automaton.compile(template).matches(words)
    expected = {
        (offset + start, offset + end)
        for offset, text in zip(words.bounds.tolist(), texts)
        for end in range(len(text) + 1)
        for start in range(end)
        if re.fullmatch(EQUIVALENT_REGEXES[template], text[start:end])
    }
    assert set(zip(matches.start.tolist(), matches.next.tolist())) <= expected
    assert sorted(matches.next.tolist()) == sorted({end for _, end in expected})


@pytest.mark.parametrize(
    "template", ["a [b", "a b)", "a (b]", "{any:1-2} a", "[a]", "a {any}", ""]
)
def test_invalid_template_raises_value_error(template):
    with pytest.raises(ValueError):
        Automaton.compile(template)


def test_mentions_match_reference(spark, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT",
        "License",
        "CC_BY cc-by; écc by\nmit LICENSE",
        f"{generate_prose(1, 99_000)} Apache\tLicense",
    ]
    summary_df = summarise_licenses(
        match_licenses(with_conflicting_columns(make_corpus(spark, texts)))
    )
    assert collect_tuples(summary_df, *MENTION_COLUMNS) == [
        (n, *reference_mentions(text)) for n, text in enumerate(texts)
    ]
    docs = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert collect_tuples(license_report(spark, data_dir), *MENTION_COLUMNS) == [
        (n, *reference_mentions(t)) for n, t in docs
    ]


def test_mandatory_wording_must_match_exactly(spark):
    isc = """Permission to use, copy, modify, and{} distribute this software for {} purpose with or without fee is
     * hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
    expected_labels = {
        isc.format("/or", "any"): "isc",
        isc.format("", "any"): "isc",
        isc.format("", "any noncommercial"): "",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "available under a Creative Commons Attribution-ShareAlike License": "cc-by-sa",
        "Released under the terms of the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
        "This work is licensed under the GNU General Public License v3.": "gpl,gpl-3.0",
        "We discussed the Apache License.": "apache",
        "Copyright (c) 2031 Made Up, Inc. All rights reserved.": "all-rights-reserved",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": "lgpl-2.1",
        "Photo: CC BY-NC-ND 4.0": "cc-by,cc-by-nc-nd",
        "Map (CC BY-SA), icons CC BY-NC 3.0": "cc-by,cc-by-nc,cc-by-sa",
    }
    summary_df = summarise_licenses(match_licenses(make_corpus(spark, expected_labels)))
    assert column(summary_df, "labels", by="doc_id") == list(expected_labels.values())
    scores = column(summary_df, "score", by="doc_id")
    assert scores[0] == 1 and 0.9 < scores[1] < 1 and scores[2] == scores[7] == 0


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_corpus(spark, [{"doc_id": None, "text": "mit license"}] * 2)
    assert (
        collect_tuples(summarise_licenses(match_licenses(docs)), "doc_id", "labels")
        == [(None, "mit")] * 2
    )
    assert match_licenses(make_corpus(spark, [])).isEmpty()
