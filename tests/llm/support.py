"""Helpers that build small test corpora for the text operators. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

_SYLLABLES = (
    "an ber cho da el fin go hu ist ka lo men nu or pa qui ros sen ta ul ven wy".split()
)

# Covers null and blank texts, unusual whitespace, characters of every UTF-8 byte length, and very long texts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words \x00joined \x1c\x85",
    "Ünï çödé İ ß 漢字 😀 𝒳 ÀB àb\r\nÜnï çödé İ ß 漢字 😀 𝒳 ÀB àb\r\n",
    "a" * 300_000,
    "7" * 100_000,
    "la " * 200_000,
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "score",
    "size",
    "spans",
    "label",
    "document",
    "text_hash",
    "part",
    "draw",
    "_salt",
    "a.b",
)


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate language-like random text that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_corpus(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or partial records. `doc_id` defaults to the zero-based row index."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": index, **record} for index, record in enumerate(records)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
