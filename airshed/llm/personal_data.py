"""Detect and redact personal data (PII) by bootstrapping context patterns from known identifiers.

Identifiers that pass format validation are the seeds. Each mention links its value (an instance) to a few patterns:
the surrounding words with a placeholder for the value's coarse shape, such as `call me <number>`, and the digit
format of a number that starts with a plus sign. A pattern's confidence is the fraction of its distinct instances
known to be of one kind, and is propagated to its unlabelled instances.
"""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, inline

from airshed.llm.identifiers import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    checked_spans,
    mentions,
    replace_spans,
)
from airshed.llm.joins import (
    broadcast_if_small,
    document_key,
    skew_safe_join,
    pack_columns,
)
from airshed.llm.texts import map_matching_texts, prepare_text_for_udf
from airshed.plans.checkpoints import CheckpointFn, working_tables, written
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by

_SPAN_SCHEMA = "struct<kind string, start bigint, end bigint>"
_MENTION_SCHEMA = f"{_SPAN_SCHEMA[:-1]}, shape string, value string, before array<string>, after array<string>>"

_INSTANCE_HASH = "xxhash64(lower(value))"
_SLOT = "'<' || shape || '>'"
_PATTERNS = (
    f"get(before, 0) || ' ' || {_SLOT}",
    f"get(before, 1) || ' ' || get(before, 0) || ' ' || {_SLOT}",
    f"get(before, 0) || ' ' || {_SLOT} || ' ' || get(after, 0)",
    f"{_SLOT} || ' ' || get(after, 0) || ' ' || get(after, 1)",
    # The digit format catches phone numbers that run into an adjacent number. Other kinds have no format pattern,
    # because any additional number it matched would already have failed validation.
    "IF(startswith(value, '+'), '<' || translate(value, '123456789', '000000000') || '>', NULL)",
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping. A pattern is trusted if its confidence is at least `min_confidence`.

    `doubt` is a smoothing term added to each pattern's instance count, so rare patterns are not trusted by chance.
    Confidence decays with each of the `iterations`, which limits semantic drift.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: int = 2


class DiscoveryResult(NamedTuple):
    """Trusted `patterns` (pattern, kind, confidence, instances) and discovered `spans`, excluding validated spans."""

    patterns: DataFrame
    spans: DataFrame


def discover_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DiscoveryResult:
    """Learn patterns from the whole corpus. `seeds` (`kind`, `value`) supplies extra known identifiers of any kind.

    Instances are deduplicated per pattern, and ties between kinds resolve to the last in alphabetical order. Every
    occurrence of a discovered identifier is flagged. Values are persisted only as hashes.
    """
    with working_tables(docs.sparkSession) as checkpoint:
        document_col = expr(document_key()).alias("document")
        mentions_df = docs.select(
            document_col,
            inline(map_matching_texts(mentions, PREFILTER_PATTERN, _MENTION_SCHEMA)),
        )
        enriched_df = with_columns(
            mentions_df,
            instance=_INSTANCE_HASH,
            patterns=f"array_compact(array({', '.join(_PATTERNS)}))",
        )
        occurrences_df = checkpoint(
            enriched_df.select(
                "document", "kind", "start", "end", "instance", "patterns"
            )
        )
        edges_df = checkpoint(
            project(occurrences_df, "instance", pattern="explode(patterns)").distinct()
        )

        labels_df = occurrences_df.select("instance", "kind")
        if seeds is not None:
            labels_df = union_by_name(
                labels_df, project(seeds, "kind", instance=_INSTANCE_HASH)
            )
        known_df = aggregate_by(
            labels_df.where("kind IS NOT NULL"), ["instance"], kind="max(kind)"
        )
        known_df, patterns_df = _propagate(
            edges_df,
            checkpoint(with_columns(known_df, confidence="1D")),
            bootstrap,
            checkpoint,
        )

        unvalidated_df = occurrences_df.where("kind IS NULL").select(
            "document", "start", "end", "instance"
        )
        spans_df = (
            skew_safe_join(unvalidated_df, known_df, "instance", "document")
            .drop("instance")
            .distinct()
        )
        return DiscoveryResult(written(patterns_df), written(spans_df))


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's validated spans (`checked`) and all its `spans` as (kind, start, end), sorted by kind and start.

    Kinds follow the order of `KINDS`, with extra kinds from `seeds` last. Null and empty texts yield empty arrays.
    Duplicate rows and rows with a null id each get their own result. Texts are scanned in full, in linear time.
    """
    validated_spans = map_matching_texts(
        checked_spans, PREFILTER_PATTERN, _SPAN_SCHEMA, "row.text"
    )
    annotated_df = _with_spans(
        docs, discover_patterns(docs, seeds, bootstrap).spans
    ).withColumn("checked", validated_spans)
    rank_expr = f"coalesce(nullif(array_position(array{KINDS}, span.kind), 0), {len(KINDS) + 1})"
    ranked_spans_expr = f"transform(concat(checked, discovered), span -> struct({rank_expr} AS rank, span AS span))"
    return project(
        annotated_df,
        "row.doc_id",
        "checked",
        spans=f"sort_array({ranked_spans_expr}).span",
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    also: DataFrame | None = None,
) -> DataFrame:
    """Replace each personal data span in `text` with its kind, such as `[EMAIL]`, preserving all rows and columns.

    Null texts stay null. `also` supplies extra spans (`document`, `kind`, `start`, `end`) to redact in the same pass.
    """
    spans_df = discover_patterns(docs, seeds, bootstrap).spans
    annotated_df = _with_spans(
        docs, union_by_name(spans_df, also) if also else spans_df
    )
    redacted_text = coalesce(
        _redact_text(prepare_text_for_udf("row.text"), col("discovered")),
        col("row.text"),
    )
    return annotated_df.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _propagate(
    edges_df: DataFrame,
    known_df: DataFrame,
    bootstrap: BootstrapConfig,
    checkpoint: CheckpointFn,
) -> tuple[DataFrame, DataFrame]:
    """Alternately score patterns and instances until no new instances are found or the iteration limit is reached."""
    patterns_df = checkpoint(_trusted_patterns(edges_df, known_df, bootstrap))
    for _ in range(bootstrap.iterations):
        candidates_df = skew_safe_join(edges_df, patterns_df, "pattern", "instance")
        best_labels_df = aggregate_by(
            candidates_df, ["instance"], best="max(struct(confidence, kind))"
        ).select("instance", "best.*")
        new_instances_df = checkpoint(
            best_labels_df.join(known_df, "instance", "left_anti")
        )
        if new_instances_df.isEmpty():
            break
        known_df = union_by_name(known_df, new_instances_df)
        patterns_df = checkpoint(_trusted_patterns(edges_df, known_df, bootstrap))
    return known_df, patterns_df


def _trusted_patterns(
    edges_df: DataFrame, known_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    labelled_edges_df = skew_safe_join(
        edges_df, known_df, "instance", "pattern", "left"
    )
    # Decimal sums are exact, so the result for a pattern at the threshold does not depend on partitioning.
    kind_scores_df = aggregate_by(
        labelled_edges_df,
        ["pattern", "kind"],
        n="count(1)",
        trust="sum(CAST(confidence AS decimal(7, 6)))",
    )
    totals_df = aggregate_by(
        kind_scores_df, ["pattern"], instances="sum(n)", best="max(struct(trust, kind))"
    )
    confidence_expr = f"CAST(best.trust AS double) / (instances + {bootstrap.doubt})"
    scored_df = project(
        totals_df, "pattern", "best.kind", "instances", confidence=confidence_expr
    )
    return scored_df.where(f"confidence >= {bootstrap.min_confidence}D")


def _with_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Join each `row` to its `discovered` spans. Callers recompute validated spans, which keeps this join small."""
    doc_spans_df = aggregate_by(
        spans_df, ["document"], discovered="collect_list(struct(kind, start, end))"
    )
    keyed_df = with_columns(pack_columns(docs), document=document_key("row."))
    joined_df = keyed_df.join(
        broadcast_if_small(doc_spans_df, spans_df.count()), "document", "left"
    )
    return with_columns(joined_df, discovered="coalesce(discovered, array())")


def _redact_text(text: Column, discovered_spans: Column) -> Column:
    """Redact validated and discovered spans. Return null if there is no prefilter match and no discovered span."""

    def redact_spans(text: str, discovered_spans: list[dict]) -> str:
        spans = [*checked_spans(text), *(Span(**span) for span in discovered_spans)]
        return replace_spans(text, spans, lambda span: f"[{span.kind.upper()}]")

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        may_have_spans = pc.or_(
            pc.match_substring_regex(texts, PREFILTER_PATTERN),
            pc.greater(span_lists.value_lengths(), 0),
        )
        for i in pc.indices_nonzero(may_have_spans).to_pylist():
            redacted[i] = redact_spans(texts[i].as_py(), span_lists[i].as_py())
        return pa.array(redacted, pa.string())

    return redact(text, discovered_spans)
