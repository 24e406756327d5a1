"""Test URL rules against a reference implementation and Markov models on held-out URLs. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm.markov import (
    ESCAPE_WEIGHT,
    Symbols,
    mean_log_likelihood,
    prune_contexts,
    build_model,
)
from airshed.llm.queries import URL_RULES, read_table, url_report
from airshed.llm.urls import classify_urls, fit_url_model
from airshed.plans.checkpoints import written
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import column, collect_tuples

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}
LABELLED_URL_SCHEMA = {"url": "string", "rejected": "boolean"}


def reference_rule_match(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    host, path = host.encode().lower().decode(), re.split("[?#]", rest[len(host) :])[0]
    matches = [
        r
        for r in URL_RULES
        if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)
    ]
    best = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def assert_matches_reference_rules(result_df, pages: list[tuple]) -> None:
    for (_, url), row in zip(
        pages,
        collect_tuples(result_df, "page_id", "host", "path", "rule", "verdict"),
        strict=True,
    ):
        *expected, verdict = reference_rule_match(url)
        assert list(row[1:4]) == expected and row[4] in (
            [verdict] if verdict else ["allow", "block"]
        )


def test_longest_matching_rule_takes_precedence(spark, frame, data_dir):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://COM/",
        "http://a.WWW.Example.com/en/x?y",
        "http://myexample.com/en/",
        "http://Éx.example.com/en/#a",
        "http://example.com/EN/",
        "http://a.net?/es/",
        "http://a.net:80/es/",
        "x?u=http://a.net/fr/://b.com/",
        "http://a\n.net/es/\n",
        "http://a.org/" + "é" * 200_000,
    ]
    pages = [*enumerate(urls), (None, urls[-2]), (None, urls[-2])]
    assert_matches_reference_rules(
        classify_urls(with_conflicting_columns(frame(PAGE_SCHEMA, pages)), URL_RULES),
        pages,
    )
    assert_matches_reference_rules(
        url_report(spark, data_dir),
        collect_tuples(read_table(spark, data_dir, "pages"), *PAGE_SCHEMA),
    )


def test_log_likelihoods_match_reference_witten_bell_smoothing():
    training = ["abab", "abc", "b", ""]
    test_texts = ["abca", "", "zz"]
    counts = Counter(
        f"^^{s}$"[n - order : n + 1]
        for s in training
        for n in range(2, len(s) + 3)
        for order in range(3)
    )

    def probability(gram: str) -> float:
        backoff = probability(gram[1:]) if len(gram) > 1 else 1 / 256
        seen = [count for other, count in counts.items() if other[:-1] == gram[:-1]]
        escape = ESCAPE_WEIGHT * len(seen)
        return (
            (counts[gram] + escape * backoff) / (sum(seen) + escape)
            if seen
            else backoff
        )

    expected = [
        np.mean(
            [math.log(probability(f"^^{s}$"[n : n + 3])) for n in range(len(s) + 1)]
        )
        for s in test_texts
    ]
    model = build_model(
        *np.unique(
            np.concatenate(Symbols.of(pa.array(training), 2).grams), return_counts=True
        )
    )
    assert mean_log_likelihood(
        model, Symbols.of(pa.array(test_texts), 2)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [500_000, 1_000])
def test_classifies_held_out_urls_with_calibrated_probabilities(frame, max_grams):
    rng = random.Random(4)
    words = {
        True: "casino win bets pills xxx free".split(),
        False: "library science news recipes garden town".split(),
    }

    def make_url(is_spam: bool) -> str:
        return f"https://{'-'.join(rng.sample(words[is_spam], 2))}{rng.randrange(99)}.example/{rng.randrange(10**4)}"

    # With 10% label noise, a well-calibrated model should be about 90% confident.
    training = [
        (make_url(n % 2 == 0), (n % 2 == 0) != (rng.random() < 0.1))
        for n in range(4_000)
    ]
    model = fit_url_model(
        frame(LABELLED_URL_SCHEMA, [*training, (None, True), (make_url(True), None)]),
        max_grams=max_grams,
    )
    result_df = classify_urls(
        frame(PAGE_SCHEMA, [(n, make_url(n < 200)) for n in range(400)]), [], model
    )
    verdicts = np.array(column(result_df, "verdict", by="page_id"))
    assert np.mean(verdicts == ["block"] * 200 + ["allow"] * 200) >= 0.95
    assert 0.75 < np.mean(column(result_df, "block_chance", by="page_id")[:200]) < 0.95


def test_context_pruning_matches_reference_criterion(frame):
    transitions = defaultdict(Counter)
    for label in (True, False):
        text = generate_prose(label, 1_500).encode()
        for pos in range(3, len(text)):
            for order in range(4):
                transitions[label, text[pos - order : pos]][text[pos : pos + 1]] += 1
    counts, expected = [], []
    for (label, context), seen in transitions.items():
        backoff = transitions[label, context[1:]]
        gain = sum(
            n * math.log(n / seen.total() * backoff.total() / backoff[symbol])
            for symbol, n in seen.items()
        )
        rows = [
            (label, int.from_bytes(b"\1" + context + symbol), n)
            for symbol, n in seen.items()
        ]
        counts += rows
        expected += rows if gain > len(backoff) or not context else []
    pruned_df = prune_contexts(
        frame({"label": "boolean", "key": "bigint", "n": "bigint"}, counts), written
    )
    assert sorted(collect_tuples(pruned_df)) == sorted(expected) and len(
        expected
    ) < len(counts)


def test_model_too_large_to_broadcast_retains_all_hosts_and_matches_broadcast_scores(
    frame, no_broadcasts
):
    rng = random.Random(5)
    hosts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(200)
    ]
    training = [
        (f"http://{host}.example/{page}", n < 100)
        for n, host in enumerate(hosts)
        for page in range(20)
    ]
    urls = [
        *(f"http://{host}.example/new" for host in hosts),
        None,
        "",
        "http://é.example/" + "é" * 9_000,
    ]
    pages = frame(PAGE_SCHEMA, [*enumerate(urls), (None, urls[0]), (None, urls[0])])
    models = fit_url_model(
        frame(LABELLED_URL_SCHEMA, training), max_grams=100
    ), fit_url_model(frame(LABELLED_URL_SCHEMA, training))
    columns = "page_id", "url", "verdict", "block_chance"
    joined, broadcast = (
        collect_tuples(classify_urls(pages, [], model), *columns) for model in models
    )
    assert [row[2] for row in joined[:200]] == ["block"] * 100 + ["allow"] * 100
    assert [row[:3] for row in joined] == [row[:3] for row in broadcast]
    assert [row[3] for row in joined] == pytest.approx(
        [row[3] for row in broadcast], abs=1e-9
    )


def test_unmatched_urls_are_allowed_without_examples_of_both_classes(frame):
    pages = frame(
        PAGE_SCHEMA,
        [(0, "http://a.org/"), *((n, f"http://a.net/es/{n}") for n in range(1, 9))],
    )
    assert collect_tuples(
        classify_urls(pages, URL_RULES), "page_id", "verdict", "block_chance"
    )[0] == (0, "allow", 0.5)
    assert classify_urls(frame(PAGE_SCHEMA, []), URL_RULES).isEmpty()
