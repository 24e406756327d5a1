"""Strict JSON object parsing and wire-format field names.

Spark's parsers stop after the first value and return partial results for malformed input. To accept exactly
one complete object, the input is wrapped in an envelope whose trailing sentinel field is parsed only if the
input ends where expected. The input could still inject extra envelope fields, so it must also parse as the
only element of an array. No trailing content is valid in both contexts.
"""

from collections.abc import Iterable

from airshed.schemas import Schema

# Overrides for columns whose wire name is not the camelCase column name.
_WIRE_NAMES = {
    "observed_at": "timestamp",
    "reported_time": "timestamp",
    "source_name": "source",
    "health_score": "cityHealthScore",
}

_READ_OPTIONS = """map(
    'columnNameOfCorruptRecord', 'flawed', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""

_WRITE_OPTIONS = r"""map(
    'ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSX')"""

# The `schema_of_variant` prefixes accepted for each numeric column type.
_NUMBER_KINDS = {"int": "BIGINT", "double": "BIGINT|DOUBLE|DECIMAL"}


def wire_name(column: str) -> str:
    """Return the message field name for a column."""
    first, *rest = column.split("_")
    return _WIRE_NAMES.get(column, first + "".join(word.capitalize() for word in rest))


def wire_struct(columns: Iterable[str], **extra_fields: str) -> str:
    """Build a struct of columns using their wire names, followed by `extra_fields`."""
    fields = {wire_name(column): column for column in columns} | extra_fields
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def to_payload(columns: Iterable[str], **extra_fields: str) -> str:
    """Serialise columns to a JSON object with wire names, explicit nulls and ISO-8601 timestamps."""
    return f"to_json({wire_struct(columns, **extra_fields)}, {_WRITE_OPTIONS})"


def struct_type(schema: Schema) -> str:
    """Return the DDL type string of a `wire_struct`."""
    return (
        "struct<"
        + ", ".join(
            f"{wire_name(column)}: {data_type}" for column, data_type in schema.items()
        )
        + ">"
    )


def parse_record(text: str, schema: Schema) -> str:
    """Parse JSON for the functions below. A field of the wrong type becomes null and marks the record as corrupt."""
    # An object cannot end before its only closing brace, so flat records can skip the array check.
    # Slice by bytes, since counting characters would take longer than the search itself.
    all_but_last = f"string(substr(binary({text}), 1, octet_length({text}) - 1))"
    is_flat = f"startswith({text}, '{{') AND endswith({text}, '}}') AND NOT contains({all_but_last}, '}}')"
    is_single_value = f"{is_flat} OR json_array_length(concat('[', {text}, ']')) = 1"
    envelope = f"""concat('{{"object":', IF({is_single_value}, {text}, NULL), ',"closed":true}}')"""
    return f"from_json({envelope}, 'object {struct_type(schema)}, closed boolean, flawed string', {_READ_OPTIONS})"


def with_lenient_arrays(record: str, schema: Schema) -> str:
    """Null out array elements of the wrong type instead of the whole array. Only corrupt records are reparsed."""
    envelope_type = f"struct<object: {struct_type(schema)}, closed: boolean>"
    lenient = (
        f"try_variant_get(try_parse_json({record}.flawed), '$', '{envelope_type}')"
    )
    reparsed = f"struct({lenient}.object AS object, {lenient}.closed AS closed, {record}.flawed AS flawed)"
    return f"IF({record}.flawed IS NULL, {record}, {reparsed})"


def is_json_object(record: str) -> str:
    """Check that the input was one complete JSON object. Only corrupt records need an extra syntax check."""
    has_valid_syntax = (
        f"({record}.flawed IS NULL OR json_object_keys({record}.flawed) IS NOT NULL)"
    )
    return f"({record}.object IS NOT NULL AND {record}.closed IS NOT NULL AND {has_valid_syntax})"


def record_field(record: str, column: str) -> str:
    return f"{record}.object.{wire_name(column)}"


def has_valid_numbers(record: str, numeric_fields: Iterable[tuple[str, str]]) -> str:
    """Check that each path is missing, null or a JSON number of its expected type. Only corrupt records are reparsed."""

    def is_valid_number(path: str, data_type: str) -> str:
        json_type = f"schema_of_variant(try_variant_get(tree, '$.object.{path}'))"
        can_cast = (
            f"try_variant_get(tree, '$.object.{path}', '{data_type}') IS NOT NULL"
        )
        return f"(coalesce({json_type}, 'VOID') = 'VOID' OR {json_type} RLIKE '^({_NUMBER_KINDS[data_type]})' AND {can_cast})"

    checks = " AND ".join(
        is_valid_number(path, data_type) for path, data_type in numeric_fields
    )
    return f"({record}.flawed IS NULL OR forall(array(try_parse_json({record}.flawed)), tree -> {checks}))"
