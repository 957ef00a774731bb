"""Parse schemaless JSON on the JVM using Spark's variant type.

A *document* is a column of type ``map<string, variant>`` with one entry per top-level field of a JSON object.
It distinguishes missing fields from explicit nulls. Read its values with ``value_text`` and ``value_type``.

The variant type reformats numbers (5.0 becomes 5, 1e7 becomes 1.0E7), but the archive must preserve them verbatim.
If the input may contain such a number, its numbers are encoded as strings prefixed with a Unicode
noncharacter and restored to their original form on output.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from dealsift.functions.text import case_when, null_if_empty

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_MARKER = "\ufdd0"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NO_PLAIN_INTEGER = (
    r"[0-9](?:[0-9]{18}|(?:\.[0-9]++|[eE][+-]?[0-9]++|(?<=-0))\s*+[,\]}])"
)
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})(?=\s*+[,\]}}])'
_MARKED_NUMBER = rf'\A{_NUMBER_MARKER}({_NUMBER})\z|"{_NUMBER_MARKER}({_NUMBER})"'


def parse_array_with_sentinel(text: Column) -> Column:
    """Parse a JSON array for ``get_validated_elements``. Each element is a separate variant, so any array size works.

    Spark ignores trailing content after the first JSON value, so this parses ``[text, [sentinel]]`` instead. The
    sentinel, a hash of the text, is the second element only if the text is exactly one value.
    """
    return from_json(
        _mark_numbers(_wrap_with_sentinel(text)),
        "array<array<variant>>",
        _STANDARD_JSON,
    )


def get_validated_elements(parsed: Column, text: Column) -> Column:
    """Return the parsed elements if ``text`` is exactly one complete, standard JSON array, otherwise null."""
    return when(
        get(get(parsed, 1), 0).cast("string") == _sentinel_hash(text), parsed[0]
    )


def is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete, standard JSON value of any type."""
    return try_variant_get(
        try_parse_json(_wrap_with_sentinel(text)), "$[1][0]", "string"
    ).eqNullSafe(_sentinel_hash(text))


def as_document(value: Column) -> Column:
    """Convert a variant to a document, or return null if it is not a JSON object."""
    return try_variant_get(value, "$", "map<string,variant>")


def parse_document(text: Column) -> Column:
    """Parse a JSON object string into a document."""
    return as_document(try_parse_json(_mark_numbers(text)))


def document_from_columns(column_names: Sequence[str]) -> Column:
    """Build a document from the given string columns. Null values become explicit JSON nulls."""
    return as_document(to_variant_object(struct(*column_names)))


def value_text(value: Column) -> Column:
    """Convert a variant to text: unquoted for strings, null for JSON null, otherwise compact JSON with sorted keys."""
    text = value.cast("string")
    return when(
        text.contains(_NUMBER_MARKER), regexp_replace(text, _MARKED_NUMBER, "$1$2")
    ).otherwise(text)


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    text = value.cast("string")
    return (schema_of_variant(value) == "STRING") & ~(
        text.startswith(_NUMBER_MARKER) & text.rlike(rf"\A.{_NUMBER}\z")
    )


def value_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, array, object or 'null'."""
    variant_schema = schema_of_variant(value)
    cases = [
        (is_string(value), "string"),
        (variant_schema == "VOID", "null"),
        (variant_schema == "BOOLEAN", "boolean"),
        (variant_schema.startswith("ARRAY"), "array"),
        (variant_schema.startswith("OBJECT"), "object"),
    ]
    return case_when(cases, "number")


def field_texts(document_col: str, field_names: Sequence[str]) -> list[Column]:
    """Extract each named field as a string column, with null for missing or null fields."""
    return [value_text(col(document_col)[name]).alias(name) for name in field_names]


def document_url(document: Column) -> Column:
    """Return the document's ``article_url`` if it is a non-empty string, otherwise null."""
    url = document["article_url"]
    return null_if_empty(when(is_string(url), url.cast("string")))


def json_member(name: Column, text: Column, needs_quotes: Column) -> Column:
    """Serialize a field as a JSON ``"name":value`` pair, given its ``value_text``."""
    value = when(needs_quotes, _quote_json_string(text)).otherwise(
        coalesce(text, lit("null"))
    )
    return concat(_quote_json_string(name), lit(":"), value)


def _mark_numbers(text: Column) -> Column:
    marked = regexp_replace(text, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    return when(text.rlike(_NO_PLAIN_INTEGER), marked).otherwise(text)


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(',["'), _sentinel_hash(text), lit('"]]'))


def _sentinel_hash(text: Column) -> Column:
    return F.hex(xxhash64(text))


def _quote_json_string(text: Column) -> Column:
    quoted = concat(lit('"'), text, lit('"'))
    return when(text.rlike(r'["\\\x00-\x1f]'), to_json(text.cast("variant"))).otherwise(
        quoted
    )
