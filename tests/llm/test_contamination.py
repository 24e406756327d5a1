"""Test detection of verbatim and edited leaks of synthetic benchmark items."""

import logging
import random

from airshed.llm.alignment import alignment_score
from airshed.llm.contamination import drop_contaminated, find_leaks, flag_contaminated
from airshed.llm.queries import contamination_report, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import column, collect_tuples

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def reference_alignment_score(left: list, right: list) -> int:
    best_score = 0
    previous_row = [0] * (len(right) + 1)
    for left_word in left:
        row = [0]
        for j, right_word in enumerate(right):
            row.append(
                max(
                    0,
                    previous_row[j] + (2 if left_word == right_word else -1),
                    previous_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
        previous_row = row
    return best_score


def test_alignment_score_matches_smith_waterman_reference(spark):
    rng = random.Random(3)
    pairs = [
        (n, *([rng.randrange(-2, 3) for _ in range(rng.randrange(30))] for _ in "ab"))
        for n in range(700)
    ]
    df = spark.createDataFrame(pairs, "id int, a array<int>, b array<int>").coalesce(1)
    scores = column(
        df.withColumn("points", alignment_score("a", "b")), "points", by="id"
    )
    assert scores == [
        reference_alignment_score(left, right) for _, left, right in pairs
    ]


def test_detects_verbatim_and_edited_items_at_any_position(spark, frame, no_broadcasts):
    item = generate_prose(1, 40)
    long_item = generate_prose(2, 900)
    short_item = "what is seven times six?"
    words = item.split()
    item_id_by_text = {
        item: 1,
        f"{generate_prose(3, 50_000)} «{item.upper().replace(' ', ', ')}»": 1,
        f"{generate_prose(4, 110)} {replace_random_words(item, 10, 1)} {generate_prose(5)}": 1,
        " ".join([*words[:9], "now", "then", *words[9:20], *words[23:]]): 1,
        " ".join(words[20:] + words[:20]): 1,
        f"{generate_prose(6)} {' '.join(long_item.split()[500:530])}": 2,
        f"{generate_prose(7)} {short_item}": 3,
        "请问：七乘以六等于多少？谢谢": 4,
        f"{generate_prose(8)} {' '.join(words[:12])}": None,
        "what is seven times nine?": None,
        " ".join(reversed(words)): None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
        "one": 6,
        "one more": None,
        f"{generate_prose(9)} Define: entropy, briefly. {generate_prose(10)}": 7,
        "define entropy now briefly": None,
    }
    items = [
        (1, item),
        (1, item),
        (9, item),
        (2, long_item),
        (3, short_item),
        (4, "七乘以六等于多少"),
    ]
    items += [(5, None), (6, "one"), (7, "define entropy briefly")]
    flagged = flag_contaminated(
        make_corpus(spark, item_id_by_text), frame(ITEM_SCHEMA, items)
    ).cache()
    assert column(flagged, "item_id", by="doc_id") == list(item_id_by_text.values())
    assert column(flagged, "contaminated", by="doc_id") == [
        item_id is not None for item_id in item_id_by_text.values()
    ]
    expected_score = (
        reference_alignment_score(list(item_id_by_text)[2].split(), words) / 80
    )
    assert collect_tuples(
        flagged.where("doc_id < 3"), "doc_id", "n_items", "score"
    ) == [(0, 2, 1), (1, 2, 1), (2, 2, expected_score)]
    flagged.unpersist()


def test_detects_frequent_partial_and_full_leaks(spark, frame):
    phrase = generate_prose(1, 15)
    item = generate_prose(2, 30)
    docs = make_corpus(
        spark,
        [
            f"{generate_prose(seed)} {item if seed % 2 else phrase}"
            for seed in range(10, 2_210)
        ],
    )
    benchmark = frame(
        ITEM_SCHEMA, [(None, f"{phrase} {generate_prose(3, 40)}"), (2, item)]
    )
    leaks = find_leaks(docs, benchmark)
    assert collect_tuples(leaks, "document.doc_id", "item_id") == [
        (n, 2 if n % 2 else None) for n in range(2_200)
    ]


def test_detects_frequent_edited_leak_and_ignores_common_phrase(spark, frame):
    words = generate_prose(1, 40).split()
    # Synthetic leak: the item with every fifth word replaced.
    leak = " ".join(
        "other" if index % 5 == 4 else word for index, word in enumerate(words)
    )
    embedded_leaks = [f"{generate_prose(seed, 30)} {leak}" for seed in range(10, 1_110)]
    clean_texts = [
        f"{generate_prose(seed, 30)} {' '.join(words[:5])}" for seed in range(10, 1_110)
    ]
    leaks = find_leaks(
        make_corpus(spark, [*[leak] * 1_100, *embedded_leaks, *clean_texts]),
        frame(ITEM_SCHEMA, [(1, " ".join(words))]),
    )
    expected_score = reference_alignment_score(leak.split(), words) / 80
    assert collect_tuples(leaks, "document.doc_id", "score") == [
        (doc_id, expected_score) for doc_id in range(2_200)
    ]


def test_shared_boilerplate_alone_is_not_flagged(spark, frame):
    instruction = generate_prose(1, 14)
    items = [(n, f"{instruction} {generate_prose(100 + n, 60)}") for n in range(50)]
    variants = [(50 + n, f"{generate_prose(2, 20)} {n}") for n in range(9)]
    item_id_by_text = {
        f"{generate_prose(3)} {instruction} {generate_prose(4)}": None,
        f"{instruction} {' '.join(items[3][1].split()[14:18])}": None,
        generate_prose(2, 20): None,
        items[7][1]: 7,
        generate_prose(108, 60): 8,
        f"{generate_prose(5)} {variants[4][1]}": 54,
    }
    flagged = flag_contaminated(
        make_corpus(spark, item_id_by_text), frame(ITEM_SCHEMA, items + variants)
    )
    expected = [
        (n, item_id, int(item_id is not None))
        for n, item_id in enumerate(item_id_by_text.values())
    ]
    assert collect_tuples(flagged, "doc_id", "item_id", "n_items") == expected


def test_common_phrase_adds_no_candidate_pairs(spark, frame, caplog):
    def count_candidate_pairs(phrase: str) -> int:
        docs = make_corpus(
            spark, [f"{generate_prose(n, 30)} d{n} {phrase}" for n in range(1_000)]
        )
        items = [
            (
                n,
                f"{generate_prose(n + 5_000, 10)} i{n} {phrase} j{n} {generate_prose(n + 9_000, 20)}",
            )
            for n in range(200)
        ]
        with caplog.at_level(logging.INFO, "airshed.llm.contamination"):
            assert find_leaks(docs, frame(ITEM_SCHEMA, items)).isEmpty()
        return caplog.records[-1].args[0]

    assert (
        count_candidate_pairs("which of the following")
        == count_candidate_pairs("")
        < 100
    )


def test_edited_leak_precision_and_recall_against_brute_force(spark, frame):
    rng = random.Random(8)
    items = [generate_prose(n, rng.randrange(6, 60)).split() for n in range(20)]

    def apply_random_edits(words: list[str], edit_rate: float) -> list[str]:
        """Apply a substitution, deletion or insertion at each word with probability `edit_rate`."""
        weights = [3 / edit_rate - 3, 1, 1, 1]
        return [
            token
            for word in words
            for token in rng.choices([[word], ["x"], [], [word, "y"]], weights)[0]
        ]

    docs = [
        [
            *generate_prose(n + 50, 9).split(),
            *apply_random_edits(rng.choice(items), rng.uniform(0.05, 0.45)),
        ]
        for n in range(300)
    ]
    expected = {
        (doc_id, item_id, score / 2)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(doc, item)) / 2
        >= min(len(item), 13, max(8, len(item) / 2))
    }
    leaks = find_leaks(
        make_corpus(spark, map(" ".join, docs)),
        frame(ITEM_SCHEMA, list(enumerate(map(" ".join, items)))),
    )
    actual = set(collect_tuples(leaks, "document.doc_id", "item_id", "aligned_words"))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 200


def test_report_flags_only_verbatim_and_near_duplicate_items_in_dataset(
    spark, data_dir
):
    items = dict(
        collect_tuples(read_table(spark, data_dir, "benchmark"), "item_id", "text")
    )
    docs = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    normalised = {doc_id: " ".join((text or "").split()) for doc_id, text in docs}
    verbatim_ids = {
        n
        for n, text in normalised.items()
        if any(" ".join(item.split()) in text for item in items.values())
    }
    flagged = dict(
        collect_tuples(
            contamination_report(spark, data_dir).where("contaminated"),
            "doc_id",
            "item_id",
        )
    )
    assert verbatim_ids and verbatim_ids <= set(flagged)
    assert all(
        reference_alignment_score(normalised[n].split(), items[flagged[n]].split())
        >= 16
        for n in set(flagged) - verbatim_ids
    )


def test_drop_contaminated_handles_duplicate_and_null_ids(spark, frame):
    rows = [
        (1, generate_prose(1)),
        (1, generate_prose(2)),
        (1, generate_prose(2)),
        (None, generate_prose(1)),
        (None, None),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    clean_docs = drop_contaminated(
        docs, with_conflicting_columns(frame(ITEM_SCHEMA, [(None, generate_prose(1))]))
    )
    assert clean_docs.columns == docs.columns and collect_tuples(
        clean_docs, "doc_id", "text"
    ) == [rows[1], rows[2], rows[4]]


def test_empty_corpus_or_benchmark_has_no_leaks(spark, frame):
    assert flag_contaminated(
        make_corpus(spark, []), frame(ITEM_SCHEMA, [(1, generate_prose(1))])
    ).isEmpty()
    assert collect_tuples(
        flag_contaminated(
            make_corpus(spark, [generate_prose(1)]), frame(ITEM_SCHEMA, [])
        )
    ) == [(0, False, 0, None, 0)]
