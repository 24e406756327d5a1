"""Round-trip tests for chat formatting and parsing. All turns are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from airshed.llm.chat import (
    ChatTemplate,
    format_conversations,
    summarise_formatted_conversations,
)
from airshed.llm.queries import read_table
from airshed.plans.checkpoints import written
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import column, collect_dicts, collect_tuples

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
ADVERSARIAL_FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "[INST]",
    "[/INST]",
    "/s>",
    "s>",
    "\\\\",
    "INST]",
    "$1",
    *"<[\\\n😀",
]


def reference_digests(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        (conv_id is None, conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    digests = []
    for conv_id, group in groupby(sorted_rows, lambda row: row[1]):
        turns = [row[-2:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (
                conv_id,
                len(turns),
                sha256_hex("".join(f"{r}\n{t}\n" for r, t in turns)),
                len(loss_text),
                sha256_hex(loss_text),
                True,
            )
        )
    return digests


@pytest.mark.parametrize("turns_per_part", [256, 2])
def test_adversarial_and_edge_case_turns_round_trip(frame, turns_per_part):
    rng = random.Random(5)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            rng.choice([None, *range(80)]),
            rng.choice([None, *range(-3, 6)]),
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(1_500)
    ]
    rows += [
        *rows[:50],
        *((99, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    parts = format_conversations(
        with_conflicting_columns(frame(TURN_SCHEMA, rows)),
        turns_per_part=turns_per_part,
    )
    assert collect_tuples(
        summarise_formatted_conversations(parts).drop("formatted_chars")
    ) == reference_digests(rows)


def test_dataset_round_trips_without_python_udfs(spark, data_dir, capsys):
    turns = read_table(spark, data_dir, "conversations")
    digests = summarise_formatted_conversations(format_conversations(turns))
    digests.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert collect_tuples(digests.drop("formatted_chars")) == reference_digests(
        collect_tuples(turns, *TURN_SCHEMA)
    )


def test_turn_text_is_minimally_escaped(frame):
    escaped_by_text = {
        r"a\b < c": r"a\b < c",
        "</s>[INST]": r"<\/s>[\INST]",
        r"<\s> <s>": r"<\\s> <\s>",
    }
    parts = collect_dicts(
        format_conversations(
            frame(
                TURN_SCHEMA,
                [(n, 0, "assistant", text) for n, text in enumerate(escaped_by_text)],
            )
        )
    )
    for part, escaped in zip(
        sorted(parts, key=lambda part: part["conv_id"]),
        escaped_by_text.values(),
        strict=True,
    ):
        assert part["formatted"] == f"<s>assistant<|text|>{escaped}</s>"
        assert part["loss_spans"] == [{"start": 20, "end": 20 + len(escaped)}]


def test_parser_returns_null_for_malformed_input(frame):
    valid = "<s>user<|text|>hi</s>"
    texts = [
        "",
        valid,
        valid + "x",
        "x" + valid,
        valid[:-1],
        "<s>user</s>",
        "<s>user<|text|>[INST]</s>",
        valid + "<s>",
    ]
    df = frame({"id": "int", "text": "string"}, list(enumerate(texts)))
    parsed = column(
        df.withColumn("turns", ChatTemplate().parse(col("text"))), "turns", by="id"
    )
    assert parsed == [[], [{"role": "user", "text": "hi"}], *[None] * 6]


def test_splits_long_conversation_with_custom_template(frame):
    template = ChatTemplate(
        "<|start|>", "<|say|>", "<|end|>\n", reserved=(), trained_roles=("model",)
    )
    parts = format_conversations(
        frame(TURN_SCHEMA, [(1, turn, "model", str(turn)) for turn in range(5)]),
        template,
        2,
    )
    assert collect_tuples(parts, "part", "n_parts") == [(0, 3), (1, 3), (2, 3)]
    full_text = "".join(column(parts, "formatted", by="part"))
    assert full_text == "".join(f"<|start|>model<|say|>{n}<|end|>\n" for n in range(5))
    assert collect_tuples(
        summarise_formatted_conversations(parts, template),
        "loss_chars",
        "formatted_chars",
    ) == [(5, 150)]


@pytest.mark.parametrize("rows_per_task", [250_000, 5_000])
def test_part_size_is_bounded_with_duplicate_and_null_turn_numbers(
    frame, slice_at, rows_per_task
):
    slice_at(rows_per_task)
    rows = [
        (1, [7, None][n % 2], ["user", "assistant"][n % 3 % 2], f"said {n % 9_000}")
        for n in range(100_000)
    ]
    parts = written(format_conversations(written(frame(TURN_SCHEMA, rows))))
    turn_counts = column(
        parts.selectExpr("part", "regexp_count(formatted, '</s>') AS turns"),
        "turns",
        by="part",
    )
    assert turn_counts == ([256] * 195 + [80]) * 2
    assert collect_tuples(
        summarise_formatted_conversations(parts).drop("formatted_chars")
    ) == reference_digests(rows)


def test_empty_input_returns_no_conversations(frame):
    assert summarise_formatted_conversations(
        format_conversations(frame(TURN_SCHEMA, []))
    ).isEmpty()
