"""Features for the secret classifier: length, character patterns, dictionary coverage, path and surrounding words."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline, lit

from airshed.llm.joins import skew_safe_join
from airshed.llm.secret_candidates import SECRET_NAMES, find_candidates
from airshed.llm.texts import as_bytes, count_keys, map_text_blocks
from airshed.plans.checkpoints import working_tables, written
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by

# Words common in placeholders and source code that may be missing from a prose corpus.
CODE_WORDS = """access admin auth change client config database default dummy environ example false file here insert
    local name none null optional pass password placeholder please private public redacted replace request required
    sample secret server settings string test todo token true undefined user value your""".split()

# Match transitions between character classes, runs within a class, and repeated characters.
_TRANSITION_PATTERNS = {
    "case_changes": r"[a-z](?=[A-Z])",
    "digit_changes": r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "symbol_changes": r"[A-Za-z0-9](?=[^A-Za-z0-9])",
    "digit_runs": r"[0-9](?=[0-9])",
    "capital_runs": r"[A-Z](?=[A-Z])",
    "repeats": r"(.)(?=\1)",
}

# Indicators that a value is code, is assigned to a variable, or follows a password keyword or URL username.
_INDICATOR_PATTERNS = {
    "code_signs": ("value", r"^[$%]|[<>(){}\[\]]|[a-z]\.[A-Za-z]"),
    "assigned": ("before", r"[:=]>? ?[\x22\x27]?\z"),
    "login": ("before", r"(?i)((passw(or)?d|pwd)\W+|://[^\s:/@]+:)\z"),
}
NUMERIC_FEATURES = (
    "length",
    *_TRANSITION_PATTERNS,
    *_INDICATOR_PATTERNS,
    "surprise",
    "coverage",
    "code_coverage",
    "cues",
)

_WORDS_BEFORE, _WORDS_AFTER = 3, 2

_SHORTEST_WORD, _LONGEST_WORD = 4, 20
# At each offset, capture the longest run of letters that could be a word.
_STEM_PATTERN = re.compile(f"(?=([a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}))")


@dataclass(frozen=True)
class Dictionary:
    """A persisted table of known words, with byte-bigram surprisal (in bits) estimated from those words."""

    words: DataFrame
    pair_bits: Broadcast

    def surprise(self, column: str) -> Column:
        """Return the mean byte-bigram surprisal of each value in `column`."""

        def mean_surprisal(value: str) -> float:
            data = np.frombuffer(f" {value} ".encode(), np.uint8)
            return bigram_surprisal.value[data[:-1], data[1:]].mean()

        bigram_surprisal = self.pair_bits
        return map_text_blocks(
            lambda values: [
                mean_surprisal(value.lower()) for value in values.to_pylist()
            ],
            "double",
            column,
        )

    def with_coverage(self, findings_df: DataFrame) -> DataFrame:
        """Add `coverage`, the fraction of characters in each `value` that are part of a dictionary word."""
        keyed_df = with_columns(findings_df, _digest="unhex(sha2(value, 256))")
        stems_col = inline(
            map_text_blocks(
                _extract_stems, "array<struct<start int, stem string>>", "value"
            )
        )
        prefixes_expr = f"transform(sequence({_SHORTEST_WORD}, length(stem)), size -> left(stem, size))"
        with working_tables(findings_df.sparkSession) as checkpoint:
            stems_df = checkpoint(
                keyed_df.select("_digest", "value")
                .distinct()
                .select("_digest", stems_col)
            )
            substrings_df = project(
                stems_df, "_digest", "start", word=f"explode({prefixes_expr})"
            )
            matches_df = skew_safe_join(
                substrings_df, self.words, "word", "_digest, start"
            )
            offsets_df = project(
                matches_df,
                "_digest",
                place="explode(sequence(start, start + length(word) - 1))",
            )
            covered_counts_df = written(
                aggregate_by(offsets_df, ["_digest"], _covered="count(DISTINCT place)")
            )
        joined_df = skew_safe_join(
            keyed_df,
            covered_counts_df,
            "_digest",
            "before, after, path",
            "left",
            values_per_row=5,
        )
        coverage_expr = "coalesce(_covered, 0) / greatest(length(lower(value)), 1)"
        return with_columns(joined_df, coverage=coverage_expr).drop(
            "_digest", "_covered"
        )


def build_corpus_dictionary(
    docs: DataFrame, candidates_df: DataFrame | None = None
) -> Dictionary:
    """Build a dictionary from `CODE_WORDS` and all corpus words of 4 to 20 ASCII letters.

    Occurrences inside candidates are excluded; otherwise every secret would match its own dictionary entries. Pass
    a persisted `candidates_df` to avoid extracting the candidates again.
    """
    spark = docs.sparkSession
    candidates_df = candidates_df or find_candidates(docs, "doc_id")
    weighted_words_df = union_by_name(
        _extract_words(docs, "text", weight=1),
        _extract_words(candidates_df, "value", weight=-1),
    )
    word_counts_df = aggregate_by(weighted_words_df, ["word"], n="sum(weight)").where(
        "n > 0"
    )
    code_words_df = spark.range(1).select(explode(lit(CODE_WORDS)).alias("word"))
    words_df = written(
        union_by_name(
            word_counts_df.select("word").where(~col("word").isin(CODE_WORDS)),
            code_words_df,
        )
    )

    bigram_counts = np.ones((256, 256))
    for _, bigram, count in count_keys(
        words_df, _encode_bigrams, lit(True), "word"
    ).collect():
        bigram_counts[divmod(bigram, 256)] += count
    return Dictionary(
        words_df,
        spark.sparkContext.broadcast(
            -np.log2(bigram_counts / bigram_counts.sum(axis=1, keepdims=True))
        ),
    )


def with_features(findings_df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add `NUMERIC_FEATURES` and a `terms` array of the words in `path` and the nearest words in `before` and `after`."""
    findings_df = findings_df.fillna("", ["value", "before", "after", "path"])
    per_character = "/ greatest(length(value), 1)"
    ratio_exprs = {
        name: f"regexp_count(value, r'{pattern}') {per_character}"
        for name, pattern in _TRANSITION_PATTERNS.items()
    }
    strip_code_words_expr = f"regexp_replace(value, '(?i){'|'.join(sorted(CODE_WORDS, key=len, reverse=True))}', '')"
    ratio_exprs["code_coverage"] = (
        f"(length(value) - length({strip_code_words_expr})) {per_character}"
    )
    indicator_exprs = {
        name: f"regexp_count({column}, r'{pattern}')"
        for name, (column, pattern) in _INDICATOR_PATTERNS.items()
    }
    word_exprs = {
        column: f"regexp_extract_all(lower({column}), '[a-z]+', 0)"
        for column in ("before", "after", "path")
    }
    context_exprs = {
        "before": f"slice(reverse({word_exprs['before']}), 1, {_WORDS_BEFORE})",
        "after": f"slice({word_exprs['after']}, 1, {_WORDS_AFTER})",
        "path": word_exprs["path"],
    }
    term_arrays = ", ".join(
        f"transform({expr}, word -> '{column}:' || word)"
        for column, expr in context_exprs.items()
    )
    keyword_count_expr = (
        f"size(filter({context_exprs['before']}, word -> word RLIKE '{SECRET_NAMES}'))"
    )
    features_df = with_columns(
        findings_df,
        length="length(value)",
        terms=f"concat({term_arrays})",
        cues=keyword_count_expr,
        **ratio_exprs,
        **indicator_exprs,
    )
    return dictionary.with_coverage(features_df).withColumn(
        "surprise", dictionary.surprise("value")
    )


def _extract_words(df: DataFrame, column: str, weight: int) -> DataFrame:
    tokens_df = project(
        df,
        run=f"explode(regexp_extract_all({column}, '[A-Za-z]{{{_SHORTEST_WORD},}}', 0))",
    )
    return project(
        tokens_df.where(f"length(run) <= {_LONGEST_WORD}"),
        word="lower(run)",
        weight=str(weight),
    )


def _encode_bigrams(words: pa.Array) -> np.ndarray:
    byte_values = np.frombuffer(
        b" ".join([b"", *as_bytes(words), b""]), np.uint8
    ).astype(np.int64)
    return byte_values[:-1] * 256 + byte_values[1:]


def _extract_stems(values: pa.Array) -> list:
    return [
        [(match.start(), match[1]) for match in _STEM_PATTERN.finditer(value.lower())]
        for value in values.to_pylist()
    ]
