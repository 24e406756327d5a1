"""High-recall regular expressions for finding candidate secrets in text."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, xxhash64

from airshed.llm.texts import map_matching_texts

# Common secret keywords. Each is rare in the labelled findings, so they are also counted as one combined feature.
SECRET_NAMES = "key|token|secret|passw(?:or)?d|pwd|credentials?|auth"

# Detection rules, each capturing the secret value in group 1. If matches overlap, the earlier rule takes precedence.
RULES = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]*)",
    "url_password": r"://[^\s:/@]+:([^\s/@]+)@",
    "assignment": rf"""(?i:{SECRET_NAMES})["']? ?[:=]>? ?["']?([^\s"',;]{{6,}})""",
    "long_token": r"([A-Za-z0-9+/_-]{20,})",
}

_PATTERNS = {rule: re.compile(pattern, re.ASCII) for rule, pattern in RULES.items()}
# Matches a plain word of any length, or several joined by hyphens or slashes.
_WORDS_PATTERN = re.compile(r"(?:[A-Z]?[a-z]++[/-]?)++")
_CONTEXT_CHARACTERS = 48
_CANDIDATE_SCHEMA = "struct<rule string, start bigint, end bigint, value string, before string, after string>"


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate: `doc_id`, `path`, `rule`, `start`, `end`, `value`, and `before`/`after` context.

    `path_col` names the column that holds a document's origin. Offsets are in code points, and `end` is exclusive.
    Null and empty texts yield no rows, and duplicate rows yield duplicate candidates. `text_hash` distinguishes texts
    that share an id.
    """
    candidates_col = map_matching_texts(
        _extract_candidates, "|".join(RULES.values()), _CANDIDATE_SCHEMA
    )
    texts_df = docs.select("doc_id", "text", col(path_col).cast("string").alias("path"))
    return texts_df.withColumn("text_hash", xxhash64("text")).select(
        "doc_id", "text_hash", "path", inline(candidates_col)
    )


def _extract_candidates(text: str) -> list[tuple]:
    candidates = []
    matched_mask = bytearray(len(text))
    for rule, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0 and not (
                rule == "long_token" and _WORDS_PATTERN.fullmatch(match.group(1))
            ):
                matched_mask[start:end] = b"\1" * (end - start)
                before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
                after = text[end : end + _CONTEXT_CHARACTERS]
                candidates.append((rule, start, end, match.group(1), before, after))
    return candidates
