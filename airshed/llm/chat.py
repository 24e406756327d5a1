"""Chat formatting that is proved by parsing it back, using built-in functions only.

    conversation := turn*
    turn         := turn_start role role_end text turn_end

A role or text holds no control string. To say one, it puts a backslash after the string's first character, and the
parser takes one backslash away again. So no tokenizer can find a control string that the template did not write.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from airshed.llm.texts import clean_text
from airshed.plans.frames import with_columns, aggregate_by
from airshed.plans.sequences import Sequences

TURNS_PER_PART = 256

# Rows without a turn number sort after all others.
_MAX_TURN_INDEX = (1 << 63) - 1
# Very many tied turns are dealt to tasks by so much of their texts, and then sorted by all of it.
_OPENING_CHARACTERS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around a turn, further ones that the model reserves, and the roles that it learns."""

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def render(self, turn: Column) -> Column:
        return concat(
            lit(self.turn_start),
            turn["role"],
            lit(self.role_end),
            turn["text"],
            lit(self.turn_end),
        )

    def parse(self, formatted: Column) -> Column:
        """The turns (role, text) of a formatted text, or null if it does not follow the grammar."""
        any_control = "|".join(
            map(re.escape, sorted(self.controls, key=len, reverse=True))
        )
        one_turn = array(*map(lit, self.controls[:3]))

        def turns(fields: Column) -> Column:
            def every_third(first: int) -> Column:
                return F.filter(fields, lambda _, index: index % 3 == first)

            expected = flatten(array_repeat(one_turn, (size(fields) / 3).cast("int")))
            in_order = regexp_extract_all(formatted, lit(any_control), 0) == expected
            read = zip_with(
                every_third(1),
                every_third(2),
                lambda role, text: _turn_struct(role, text, self.unescape),
            )
            return when(in_order & (array_join(every_third(0), "") == ""), read)

        return _let(split(formatted, any_control), turns)

    def escapes(self) -> list[Callable[[Column], Column]]:
        """Ever stronger escapes: none, of control strings, and also of what already looks like an escaped one."""
        return [
            lambda content: content,
            lambda content: regexp_replace(content, self._openings(""), r"$0\\"),
            lambda content: regexp_replace(content, self._openings(r"\\*"), r"$0\\"),
        ]

    def unescape(self, content: Column) -> Column:
        restored = regexp_replace(content, "(" + self._openings(r"\\+") + r")\\", "$1")
        return when(content.contains("\\"), restored).otherwise(content)

    def _openings(self, between: str) -> str:
        """A pattern for the first character of a control string whose rest follows after `between`."""
        return "|".join(
            f"{re.escape(control[0])}(?={between}{re.escape(control[1:])})"
            for control in self.controls
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows (`conv_id`, `turn`, `role`, `text`) as `formatted` text, with the `loss_spans` to train on.

    Each turn gets the weakest escape with which it parses back to its source. The assembled text is parsed once
    more, and `verified` says that it gave exactly the source's turns. A span (start, end) counts code points.

    A conversation comes in `n_parts` rows of up to `turns_per_part` turns, even if their numbers tie, so that no task
    holds all of a very long one in memory; joined in order of `part`, they are its whole text. A null role or text is
    empty, and a null `conv_id` is one conversation. Rows without a turn number come last, ties sort by role and text,
    and repeated rows all stay.
    """
    position = coalesce(col("turn").cast("bigint"), lit(_MAX_TURN_INDEX))
    source = _turn_struct(clean_text("role"), clean_text("text"))
    rows = turns.select(
        struct("conv_id").alias("chat"),
        position.alias("position"),
        source.alias("source"),
    )
    rows = with_columns(rows, stretch=f"position DIV {turns_per_part}")

    key = ["chat", "stretch"]
    sizes = aggregate_by(
        rows, key, shares=f"(count(1) + {turns_per_part - 1}) DIV {turns_per_part}"
    )
    counts = with_columns(
        sizes,
        n_parts="sum(shares) OVER (PARTITION BY chat)",
        first_part="sum(shares) OVER (PARTITION BY chat ORDER BY stretch) - shares",
    )
    rows = with_columns(
        rows, role="source.role", opening=f"left(source.text, {_OPENING_CHARACTERS})"
    )
    stretches = Sequences.of(rows, key, ["position", "role", "opening"]).then_by(
        "source"
    )
    shared = with_columns(
        stretches.number(rows, "place"), share=f"(place - 1) DIV {turns_per_part}"
    )
    parts = aggregate_by(
        shared,
        [*key, "share"],
        sources="sort_array(collect_list(struct(position, source))).source",
    )
    parts = with_columns(
        parts.join(counts.hint("shuffle_hash"), key), part="first_part + share"
    )

    parts = parts.withColumn(
        "escaped", transform("sources", lambda turn: _escape_turn(turn, template))
    )
    parts = parts.withColumn(
        "formatted",
        array_join(transform("escaped", lambda turn: template.render(turn)), ""),
    )
    return parts.select(
        "chat.conv_id",
        "part",
        "n_parts",
        "formatted",
        _loss_spans(col("escaped"), template).alias("loss_spans"),
        template.parse(col("formatted")).eqNullSafe(col("sources")).alias("verified"),
    )


def summarise_formatted_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Counts and SHA-256 digests of each whole conversation, from the output of `format_conversations` alone.

    `turns_sha256` covers role, newline, text and newline of every parsed turn. `loss_chars` and `loss_sha256` cover the
    unescaped text under the loss spans. A digest has to see its input in one piece, so the parts of a long
    conversation meet in one task here; a conversation of one part sends on only its digests.
    """
    formatted = col("formatted")
    parsed = parts.withColumn("turns", template.parse(formatted))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    masked = transform(
        "loss_spans",
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    unescaped = transform(masked, lambda text: template.unescape(text))
    read = parsed.withColumns(
        {"lines": array_join(lines, ""), "loss": array_join(unescaped, "")}
    )

    is_whole = col("n_parts") == 1

    def digest(column: str) -> Column:
        piece = when(is_whole, sha2(column, 256)).otherwise(col(column)).alias("piece")
        joined = array_join(
            sort_array(collect_list(struct("part", piece)))["piece"], ""
        )
        return when(is_whole, joined).otherwise(sha2(joined, 256))

    totals = read.groupBy("conv_id", "n_parts").agg(
        F.sum(size("turns")).alias("n_turns"),
        digest("lines").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        digest("loss").alias("loss_sha256"),
        F.sum(length(formatted)).alias("formatted_chars"),
        bool_and("verified").alias("verified"),
    )
    return totals.drop("n_parts")


def _turn_struct(
    role: Column,
    text: Column,
    rewrite: Callable[[Column], Column] = lambda content: content,
) -> Column:
    return struct(rewrite(role).alias("role"), rewrite(text).alias("text"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used inside other lambdas."""
    return transform(array(value), lambda bound: use(bound))[0]


def _escape_turn(source: Column, template: ChatTemplate) -> Column:
    """Render, parse and compare, with one escape after another, until the turn comes back identical."""

    def if_identical(attempt: Column) -> Column:
        return when(
            _let(template.render(attempt), template.parse) == array(source), attempt
        )

    *weaker, strongest = (
        _turn_struct(source["role"], source["text"], escape)
        for escape in template.escapes()
    )
    return coalesce(*(_let(attempt, if_identical) for attempt in weaker), strongest)


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = (
            state["length"]
            + len(template.turn_start + template.role_end)
            + length(turn["role"])
        )
        end = start + length(turn["text"])
        extended = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"].isin(*template.trained_roles), extended).otherwise(
            state["spans"]
        )
        return struct(
            (end + len(template.turn_end)).alias("length"), spans.alias("spans")
        )

    nothing = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start int, end int>>").alias("spans"),
    )
    return aggregate(turns, nothing, advance)["spans"]
