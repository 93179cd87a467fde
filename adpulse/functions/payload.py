"""Strict decoding of the JSON payload of a tracking record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.fields import EVENT_FIELDS, is_blank

# A payload is parsed inside an array, before an element that marks its end.
_END = "_end"
_ELEMENTS = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in [*EVENT_FIELDS, _END]]))

# Strict JSON: no single quotes, NaN, leading zeros, comments or raw control
# characters; a record that fails to parse gives null.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# JSON white space, allowed around the object.
_JSON_SPACE = " \t\n\r"

EMPTY = "empty"
MALFORMED = "malformed"
UNSAFE_LINE = "unsafe_line"


def _end_mark(value: Column) -> Column:
    return F.xxhash64(value).cast("string")


def parse_payload(value: Column) -> Column:
    """The payload's elements: the object itself and the end mark, if it is one strict JSON object.

    The parser stops after the first JSON value it finds, so a payload alone
    could have anything behind its first object.  In an array all of it is
    read: two objects give a third element, and other text is an error.
    """
    marked = F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"'), _end_mark(value), F.lit('"}]'))
    return F.from_json(marked, _ELEMENTS, STRICT_JSON)


def reject_reason(value: Column, elements: Column) -> Column:
    """'empty', 'malformed' or null for a payload and its parsed elements."""
    # The shape test tells a literal null from an object, and catches a leading byte-order mark.
    body = F.btrim(value, F.lit(_JSON_SPACE))
    braces = body.startswith("{") & body.endswith("}")
    whole = (F.size(elements) == 2) & (F.get(elements, F.lit(1))[_END] == _end_mark(value))
    return (
        F.when(is_blank(value), F.lit(EMPTY))
        .when(~braces | ~F.coalesce(whole, F.lit(False)), F.lit(MALFORMED))
    )
