"""Column expressions that turn a raw message value into people.

All of these are built-in Spark expressions, so they stay inside the JVM; `from_json`
runs once per record (see `people_array`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotline.schemas import ENVELOPE_SHAPE, ENVELOPE_USED

# Parser options.  The person API's output is read leniently: single quotes are allowed
# and text after one complete object is ignored (both are Spark's JSON defaults), a leaf
# of the wrong JSON type becomes NULL without spoiling its siblings, and text that is
# not a JSON object yields no envelope at all.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true"}


def decode_payload(value: Column | str) -> Column:
    """The message value as text: bytes read as UTF-8, bad bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string") if isinstance(value, str) else value.cast("string"))


def parse_envelope(text: Column, schema: StructType = ENVELOPE_USED, corrupt_record: str | None = None) -> Column:
    """Parse envelope text against a declared schema (no inference).

    `corrupt_record` names the schema's column for text that doesn't fit in full.
    """
    return F.from_json(text, schema, JSON_OPTIONS | ({"columnNameOfCorruptRecord": corrupt_record} if corrupt_record else {}))


def people_array_text(text: Column, schema: StructType = ENVELOPE_USED) -> Column:
    """The `results` array of envelope text."""
    return parse_envelope(text, schema)["results"]


def people_array(value: Column | str, schema: StructType = ENVELOPE_USED) -> Column:
    """The `results` array of a raw message value, as one expression.

    Keeping decode, parse and field access in one expression lets the explode that
    follows reuse a single `from_json`; splitting it over two projections makes the
    optimizer copy the parse into an inferred not-empty filter.
    """
    return parse_envelope(decode_payload(value), schema)["results"]


def envelope_shape_text(text: Column) -> Column:
    """The envelope with `results` as raw JSON text, plus the parser's corrupt-record flag.

    With `results` read as text no leaf can be mistyped, so the flag is set only when
    the text is not one JSON object (truncated, HTML, an array or a scalar).
    """
    return parse_envelope(text, ENVELOPE_SHAPE, "_corrupt_record")


def envelope_shape(value: Column | str) -> Column:
    """`envelope_shape_text` of a raw message value."""
    return envelope_shape_text(decode_payload(value))


def first_person(results: Column) -> Column:
    """The first element of a results array; NULL when the array is NULL or empty."""
    return F.get(results, 0)


# A JSON string token, or any scalar token up to the next delimiter.
_TOKEN = r'("(?:[^"\\]|\\.)*"|[^,{}\[\]]+)'


def leaf_token(parent: Column, key: str) -> tuple[Column, Column]:
    """(value text as get_json_object gives it, the raw JSON token after the key or '')."""
    value = F.get_json_object(parent, f"$.{key}")
    token = F.regexp_extract(parent, f'"{key}":{_TOKEN}', 1)
    return value, token


def integer_leaf(parent: Column, key: str) -> Column:
    """An integer out of an object's JSON text; NULL for a value of another JSON type."""
    _, token = leaf_token(parent, key)
    return F.when(token.rlike("^-?[0-9]+$"), token.try_cast("int"))
