"""Test manifests against reference Merkle trees built in pure Python. All documents are synthetic."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, lower

from airshed.llm.merkle import (
    LEAF_FIELDS,
    audit_copy,
    audit_documents,
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_leaves,
)
from airshed.plans.checkpoints import written
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc: dict) -> str:
    values = (doc[name] for name in LEAF_FIELDS)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, parent_proofs = reference_tree(
        [sha256_hex(*group) for group in groups], fan_out
    )
    proof_parts = [
        (group[:i], group[i + 1 :], proof)
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]
    return root, [
        [("".join(left), "".join(right)), *proof] for left, right, proof in proof_parts
    ]


def reference_manifest(docs: list[dict], fan_out: int = 16) -> list[tuple]:
    """Return each document with its leaf hash, subroot, root and inclusion proof."""

    def sort_key(doc: dict) -> tuple:
        source, doc_id = doc["source"], doc["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            reference_leaf_hash(doc),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), lambda doc: doc["source"])
    ]
    subtrees = [
        reference_tree([reference_leaf_hash(doc) for doc in group], fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (doc, reference_leaf_hash(doc), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for doc, proof in zip(group, proofs)
    ]


def assert_matches_reference_manifest(docs, fan_out: int) -> None:
    actual = collect_tuples(
        build_manifest(docs, fan_out).select(
            "doc_id", "leaf", "subroot", "root", proof_digest()
        )
    )
    assert Counter(actual) == Counter(
        (doc["doc_id"], *digests, sha256_hex(*map("".join, proof)))
        for doc, *digests, proof in reference_manifest(collect_dicts(docs), fan_out)
    )


@pytest.mark.parametrize(("fan_out", "largest"), [(16, 33_000), (2, 17)])
def test_manifest_matches_reference_across_tree_shapes(spark, fan_out, largest):
    # The two non-ASCII source names sort differently in UTF-8 and UTF-16.
    sizes = {
        None: 3,
        "": 1,
        "hot": largest,
        "full": 16,
        "～": 2,
        "😀": 17,
        **{f"s{n}": 1 for n in range(11)},
    }
    rows = [
        {"source": source, "text": f"{source}{n}"}
        for source, size in sizes.items()
        for n in range(size)
    ]
    assert_matches_reference_manifest(
        make_corpus(spark, reversed(rows)).repartition(5), fan_out
    )


def test_each_edge_case_row_has_a_leaf(spark):
    duplicate_doc = {
        "doc_id": -7,
        "text": "same",
        "lang": "en",
        "n_chars": -4,
        "source": "web",
    }
    rows = [
        *EDGE_CASE_TEXTS,
        duplicate_doc,
        duplicate_doc,
        {**duplicate_doc, "text": "other"},
        {"doc_id": None},
        {"doc_id": None, "text": "-"},
    ]
    assert_matches_reference_manifest(
        with_conflicting_columns(make_corpus(spark, rows)), 16
    )


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    ((leaf, subroot, root, proof),) = collect_tuples(
        build_manifest(make_corpus(spark, ["one"])), "leaf", "subroot", "root", "proof"
    )
    assert leaf == subroot == root and proof == []
    assert build_manifest(make_corpus(spark, [])).isEmpty()


def test_only_modified_rows_fail_inline_and_stored_manifest_audits(spark):
    docs = make_corpus(
        spark,
        [
            {"source": f"s{n % 3}", "text": ["Mixed", "lower", None][n % 5 % 3]}
            for n in range(60)
        ],
    )
    expected = [(n, n % 5 % 3 != 0) for n in range(60)]
    audited_df = written(audit_documents(docs, {"text": lower("text")}))
    assert collect_tuples(audited_df, "doc_id", "verified") == expected

    received_df = docs.withColumn("text", lower("text")).select(
        "doc_id", leaf_digest().alias("received")
    )
    assert (
        collect_tuples(
            verify_leaves(audited_df.join(received_df, "doc_id"), "received"),
            "doc_id",
            "verified",
        )
        == expected
    )


def test_audit_verifies_copy_against_manifest_and_trusted_root(spark):
    def make_docs(*rows: tuple):
        return with_conflicting_columns(
            make_corpus(
                spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
            )
        )

    def audit(copy_df, manifest) -> dict:
        return {
            row.pop("doc_id"): tuple(row.values())
            for row in collect_dicts(audit_copy(copy_df, manifest, trusted_root))
        }

    original_df = make_docs(
        (None, "no id"),
        (1, EDGE_CASE_TEXTS[-1]),
        (2, None),
        (3, "lost"),
        (4, "twice"),
        (4, "twice"),
    )
    copy_df = make_docs(
        (None, "no id"),
        (1, EDGE_CASE_TEXTS[-1]),
        (2, ""),
        (4, "twice"),
        (5, "slipped in"),
    )
    manifest = written(build_manifest(original_df))
    trusted_root = manifest.first().root
    assert audit(copy_df, with_conflicting_columns(manifest)) == {
        None: (1, 0, 0, "intact"),
        1: (1, 0, 0, "intact"),
        2: (0, 1, 1, "altered"),
        3: (0, 1, 0, "missing"),
        4: (1, 1, 0, "missing"),
        5: (0, 0, 1, "unlisted"),
    }
    forged_manifest = build_manifest(copy_df).withColumn("root", lit(trusted_root))
    assert set(audit(copy_df, forged_manifest).values()) == {(0, 0, 1, "unlisted")}
    assert audit(make_docs(), manifest.limit(0)) == {}
