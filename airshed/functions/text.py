"""City name and key normalisation, and helpers for lookups and string templates."""

from collections.abc import Mapping
from string import Formatter

# ASCII whitespace. By default, Spark's `trim` removes only spaces.
WHITE_SPACE = r"' \t\n\u000B\u000C\r'"


def literal(value: str | float) -> str:
    """Convert a Python string or number to a SQL literal. Floats become doubles rather than decimals."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def is_in(value: str, choices: tuple[str, ...]) -> str:
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def lookup(value: str, mapping: Mapping, default: str = "NULL") -> str:
    """Look up a value in a small mapping of constants, falling back to `default`."""
    entries = ", ".join(
        f"{literal(key)}, {literal(result)}" for key, result in mapping.items()
    )
    return f"coalesce(try_element_at(map({entries}), {value}), {default})"


def bucketize(
    value: str, comparison: str, buckets: Mapping, default: str | float
) -> str:
    """Map a value to the bucket with the tightest matching bound, or `default` if none match. Nulls stay null."""
    bounds = sorted(buckets, reverse=comparison.startswith(">"))
    cases = " ".join(
        f"WHEN {value} {comparison} {bound} THEN {literal(buckets[bound])}"
        for bound in bounds
    )
    return f"CASE {cases} WHEN {value} IS NOT NULL THEN {literal(default)} END"


def format_template(template: str, **values: str) -> str:
    """Replace `{name}` placeholders with expressions, defaulting to the column of the same name."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        if text:
            parts.append(literal(text))
        if name:
            parts.append(f"string({values.get(name, name)})")
    return f"concat({', '.join(parts)})"


def trim_whitespace(text: str) -> str:
    """Trim ASCII whitespace. `btrim` is slow, so it runs only if either end is a space or control character."""
    return f"IF({text} >= '!' AND substr({text}, -1) >= '!', {text}, btrim({text}, {WHITE_SPACE}))"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or only whitespace."""
    return f"({text} IS NULL OR {text} < '!' AND btrim({text}, {WHITE_SPACE}) = '')"


def live_key(city: str) -> str:
    """Build the city key for the live feed by trimming and lowercasing the name."""
    return f"lower({trim_whitespace(city)})"


def history_key(city: str) -> str:
    """Build the city key for daily history: drop any country suffix, collapse whitespace, trim and lowercase."""
    return rf"lower(trim(regexp_replace(substring_index({city}, ',', 1), r'\s+', ' ')))"


def display_name(key: str) -> str:
    """Capitalise each word of a history key. NCR (National Capital Region) is uppercased as an abbreviation."""
    words = f"transform(split({key}, ' '), word -> concat(upper(left(word, 1)), substr(word, 2)))"
    return f"IF({key} = 'ncr', 'NCR', array_join({words}, ' '))"
