"""The ';'-delimited archive line: 12 event fields plus the source tag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.fields import EVENT_FIELDS

DELIMITER = ";"
NULL_TEXT = "\\N"
FIELDS_PER_LINE = len(EVENT_FIELDS) + 1


def encode_line(cols: list[Column], source: Column) -> Column:
    """Join the fields and the tag with ';', writing null as \\N, no quoting."""
    return F.concat_ws(DELIMITER, *[F.coalesce(c, F.lit(NULL_TEXT)) for c in cols], source)


def line_safe(cols: list[Column]) -> Column:
    """False when any field holds ';', a line feed or a carriage return.

    The fields are joined with NUL (nulls skipped) and searched once.
    """
    return ~F.concat_ws("\u0000", *cols).rlike("[;\n\r]")


def strip_trailer(value: Column) -> Column:
    """Drop a trailing tab-and-space pair left by older archive writers."""
    return F.when(value.endswith("\t "), value.substr(F.lit(1), F.length(value) - 2)).otherwise(value)


def split_line(value: Column) -> Column:
    """Pieces of a line split on every ';' (empty pieces kept)."""
    return F.split(value, DELIMITER, -1)


def piece(pieces: Column, i: int) -> Column:
    """The i-th piece (0-based) with \\N read as null."""
    p = F.get(pieces, i)
    return F.when(p != F.lit(NULL_TEXT), p)
