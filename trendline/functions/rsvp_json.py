"""Strict, typed access to RSVP documents held as JSON text.

Every line is parsed once into a VARIANT.  The helpers below read single
fields from it with the types the feed promises, and return NULL where a
field is absent or of another JSON type; callers choose the defaults.

Strictness rules:

* A line is valid only if it is exactly one JSON value, optionally padded
  with white space.  ``try_parse_json`` accepts text after the first value,
  so the line is parsed as the first element of a two-element array whose
  second element is an end marker: trailing text either breaks the array or
  changes its length or marker.
* Keys are case-sensitive; a repeated key keeps its last value (see
  ``trendline.session.JSON_CONF``).
* Numbers, booleans and strings are never converted into one another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End marker appended after each document; its first character is a NUL,
# which can only appear in valid JSON text as an escape sequence.
END_MARKER = "\u0000end-of-document"
_END_JSON = '"\\u0000end-of-document"'

# Characters that make a line blank when they are all it holds.
BLANK_CHARS = " \t\r\n"

# A decimal number written without a fractional part, or with zeros only.
_WHOLE_DECIMAL = r"^-?[0-9]+(\.0*)?$"


def parse_wrapped(value: Column) -> Column:
    """The line and the end marker as one VARIANT array; SQL NULL if that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("\n," + _END_JSON + "]")))


def document_of(wrapped: Column) -> Column:
    """VARIANT of the document in a wrapped line, or SQL NULL if the line is not strict JSON.

    Valid JSON ``null`` gives a VARIANT null, not SQL NULL.
    """
    complete = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_blank(value: Column) -> Column:
    """Empty, or only spaces, tabs, carriage returns and line feeds."""
    return F.length(F.btrim(value, F.lit(BLANK_CHARS))) == 0


def json_type(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(doc: Column) -> Column:
    """True if the document is a JSON object (NULL for malformed lines)."""
    # Casting to a struct succeeds for objects only and reads no field values.
    probe = F.try_variant_get(doc, "$", "struct<k:variant>")
    return F.when(doc.isNotNull(), probe.isNotNull())


def text_at(v: Column, path: str) -> Column:
    """The JSON string at ``path``, exactly as written; NULL for any other type."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer_at(v: Column, path: str) -> Column:
    """The JSON integer at ``path`` as BIGINT; NULL for fractions, text and others."""
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def whole_int32_at(v: Column, path: str) -> Column:
    """A JSON number at ``path`` with a whole value in signed 32-bit range, as INT.

    ``2`` and ``2.0`` give 2; ``2.5``, ``"2"``, ``true``, ``null`` and
    ``2147483648`` give NULL.
    """
    kind = json_type(v, path)
    as_int = F.try_variant_get(v, path, "int")
    whole = (
        (kind == "BIGINT")
        | (kind.startswith("DECIMAL")
           & F.try_variant_get(v, path, "string").rlike(_WHOLE_DECIMAL))
        | ((kind == "DOUBLE")
           & (F.try_variant_get(v, path, "double") == as_int.cast("double")))
    )
    return F.when(whole, as_int)


def topic_elements(doc: Column) -> Column:
    """``group.group_topics`` as ARRAY<VARIANT>; NULL if absent or not an array."""
    return F.try_variant_get(doc, "$.group.group_topics", "array<variant>")


def topic_name(element: Column) -> Column:
    """``topic_name`` of one topic element if it is a JSON string, else NULL."""
    return text_at(element, "$.topic_name")
