"""Test PII validation against reference regexes, and pattern bootstrapping. All identifiers are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from airshed.llm.identifiers import checked_spans, mentions
from airshed.llm.personal_data import (
    BootstrapConfig,
    discover_patterns,
    find_personal_data,
    redact_personal_data,
)
from airshed.llm.queries import personal_data_report, read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import column, collect_tuples


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    doubled = [2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]]
    return (sum(doubled) + sum(extract_digits(value)[::-2])) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


TEXT_FRAGMENTS = [
    *"a_@. -(😀",
    "b.c",
    "@d.e",
    "+1",
    "1.2",
    ".255",
    "256",
    "007",
    "4111 1111",
    "11111111",
]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@example(
    "a@b.c_d@e.f @g.h@i.j 999.1.2.3.4 1.2.3.4.5.6.7.8 4111-1111-1111-1111 +1 (017) 555-7713."
)
def test_checked_spans_match_reference(text):
    assert checked_spans(text) == reference_spans(text)


def test_repeated_partial_matches_are_scanned_in_linear_time():
    for fragment in ("a", "1", "1.", "1 ", "a@", "@a.b", "+1", "a-", "[at]"):
        assert len(mentions(fragment * 100_000 + "é@")) <= 100_001


def test_report_matches_reference_on_dataset(spark, data_dir):
    docs = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    for (doc_id, text), (*report, reported_spans) in zip(
        docs, collect_tuples(personal_data_report(spark, data_dir)), strict=True
    ):
        spans = [":".join(map(str, span)) for span in reference_spans(text or "")]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        assert report == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ]
        assert set(spans) <= set(reported_spans.split(","))


def test_bootstrapping_discovers_new_formats_iteratively(spark, no_broadcasts):
    local_numbers = [f"555-01{n:02}-77" for n in range(20)]
    texts = [
        "fax 020 7946 0000",
        "as said, 555-0100-77 it is",
        "write to kim[at]example[dot]org",
        *(f"call me +44 20 7946 {n:04}" for n in range(200)),
        *(f"write to user{n}@example.org" for n in range(30)),
        *(f"call me {number}" for number in local_numbers),
        *(f"fax {number}" for number in local_numbers),
        *(f"order {4_000_000 + n}" for n in range(30)),
        *["order +44 20 7946 0001"] * 300,
    ]
    spans = column(find_personal_data(make_corpus(spark, texts)), "spans", by="doc_id")
    matches = [
        [(span["kind"], text[span["start"] : span["end"]]) for span in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]
    assert matches[:3] == [
        [("phone", "020 7946 0000")],
        [("phone", local_numbers[0])],
        [("email", "kim[at]example[dot]org")],
    ]
    assert not any(
        doc_matches
        for text, doc_matches in zip(texts, matches)
        if text.startswith("order 4")
    )

    first_iteration = discover_patterns(
        make_corpus(spark, texts), bootstrap=BootstrapConfig(iterations=1)
    )
    assert (0,) not in collect_tuples(first_iteration.spans, "document.doc_id")
    assert ("call me <number>", "phone") in collect_tuples(
        first_iteration.patterns, "pattern", "kind"
    )


def test_known_format_detects_phone_number_adjacent_to_ip_address(spark):
    texts = [
        "+1 (202) 555-0199 192.168.100.200",
        "+1 000 000",
        *(f"+1 (202) 555-01{n:02}" for n in range(9)),
    ]
    redacted_texts = column(
        redact_personal_data(make_corpus(spark, texts)), "text", by="doc_id"
    )
    assert redacted_texts == ["[PHONE] [IP]", "+1 000 000", *["[PHONE]"] * 9]


def test_custom_seeds_bootstrap_new_pii_type(spark, frame):
    seeds_df = frame(
        {"kind": "string", "value": "string"},
        [*(("passport", f"xk{n:06}") for n in range(9)), (None, None)],
    )
    docs = make_corpus(
        spark, [*(f"passport XK{n:06}" for n in range(10)), "model XK999999"]
    )
    redacted_texts = column(redact_personal_data(docs, seeds_df), "text", by="doc_id")
    assert redacted_texts == ["passport [PASSPORT]"] * 10 + ["model XK999999"]


def test_redaction_merges_overlaps_and_keeps_all_rows_and_columns(spark):
    duplicate_doc = {
        "doc_id": None,
        "text": "😀 ann@10.0.0.1, +1 10.20.30.40 and 4111 1111 1111 1111",
    }
    docs = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, duplicate_doc, duplicate_doc])
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert column(redacted_df, "text", by="doc_id") == [
        *EDGE_CASE_TEXTS,
        *["😀 [EMAIL], [PHONE] and [CARD]"] * 2,
    ]


def test_empty_input_has_no_personal_data(spark):
    assert find_personal_data(make_corpus(spark, [])).isEmpty()


def test_propagated_confidence_scores_match_reference(spark):
    rng = random.Random(6)
    config = BootstrapConfig(min_confidence=0.35)
    values = [
        *(f"+44 20 7946 {n:04}" for n in range(25)),
        *(f"10.0.0.{n}" for n in range(25)),
    ]
    values += [f"555-01{n:02}-77" for n in range(30)]
    pools = {"call": values[:25] + values[50:58], "host": values[25:50] + values[58:62]}
    pools |= {"fax": values[50:58] + values[62:66], "lot": values[64:]}
    texts = [
        f"{prefix} {rng.choice(pool)}"
        for prefix, pool in pools.items()
        for _ in range(120)
    ]

    graph, scores = defaultdict(set), {}
    for text in texts:
        (mention,) = mentions(text)
        graph[mention.before[0]].add(mention.value)
        scores |= {mention.value: (1, mention.kind)} if mention.kind else {}
    seed_values = set(scores)
    for _ in range(config.iterations):
        candidates_by_value = defaultdict(list)
        for instances in graph.values():
            pattern_confidence = Counter()
            for confidence, kind in (
                scores[value] for value in instances & set(scores)
            ):
                pattern_confidence[kind] += confidence / (len(instances) + config.doubt)
            for value in instances - set(scores):
                candidates_by_value[value] += [
                    (score, kind)
                    for kind, score in pattern_confidence.items()
                    if score >= config.min_confidence
                ]
        scores |= {
            value: max(candidates)
            for value, candidates in candidates_by_value.items()
            if candidates
        }

    spans = collect_tuples(
        discover_patterns(make_corpus(spark, texts), bootstrap=config).spans,
        "document.doc_id",
        "confidence",
        "kind",
    )
    expected = {
        value: (pytest.approx(scores[value][0], abs=1e-5), scores[value][1])
        for value in set(scores) - seed_values
    }
    assert {
        texts[doc_id].partition(" ")[2]: tuple(rest) for doc_id, *rest in spans
    } == expected
    assert (
        len({round(confidence, 4) for _, confidence, _ in spans}) == 3
        and len(expected) < 30
    )
