"""Substring join implemented as an equi-join on character n-grams."""

from pyspark.sql import DataFrame

from airshed.plans.checkpoints import checkpoint
from airshed.plans.frames import with_columns, project, aggregate_by

# Each text is looked up using the largest of these n-gram sizes that does not exceed its length.
_NGRAM_SIZES = "array(1, 2, 3, 4, 6, 9, 14)"


def substring_join(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Join each non-empty `text` to every `name` that contains it. Both inputs must be deduplicated.

    A name can contain a text only if it contains the text's rarest n-gram, so only those names are checked.
    """
    ngram_size = f"array_max(filter({_NGRAM_SIZES}, size -> size <= length(text)))"
    text_ngrams = checkpoint(
        _explode_ngrams(
            with_columns(texts.where("text != ''"), size=ngram_size), "text"
        )
    )
    names_with_sizes = with_columns(
        names, size=f"explode(filter({_NGRAM_SIZES}, size -> size <= length(name)))"
    )
    name_ngrams = checkpoint(
        _explode_ngrams(names_with_sizes, "name").join(
            text_ngrams.select("gram").distinct(), "gram", "semi"
        )
    )

    frequencies = aggregate_by(name_ngrams, ["gram"], frequency="count(*)")
    rarest_ngrams = aggregate_by(
        text_ngrams.join(frequencies, "gram", "left"),
        ["text"],
        gram="min(struct(coalesce(frequency, 0), gram)).gram",
    )
    return (
        rarest_ngrams.join(name_ngrams, "gram")
        .where("contains(name, text)")
        .select("text", "name")
    )


def _explode_ngrams(rows: DataFrame, column: str) -> DataFrame:
    ngrams_expr = f"transform(sequence(1, length({column}) - size + 1), start -> substr({column}, start, size))"
    return project(rows, column, gram=f"explode(array_distinct({ngrams_expr}))")
