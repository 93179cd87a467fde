"""From raw topic records to decoded and clean event records.

``decoded`` parses every payload exactly once.  The parse sits inside an
``inline`` generator so that Catalyst cannot copy ``from_json`` into the
filters that later queries place on the decoded fields (a pushed-down filter
would otherwise re-parse each payload).

The decoding steps do not deduplicate: redelivered copies of a position are
identical rows and decode identically, so callers project the few columns
they need and then collapse copies with ``once``, which keeps the dedup
shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.fields import (
    DEFAULT_SOURCE_TAG,
    EVENT_FIELDS,
    POSITION,
    blank_to_null,
)
from adpulse.functions.lines import encode_line, line_safe
from adpulse.functions.payload import UNSAFE_LINE, parse_payload, reject_reason

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def decoded(envelopes: DataFrame) -> DataFrame:
    """Envelope columns, the 12 fields as decoded (untrimmed) and reject_reason.

    Rejected rows carry null fields.  The reason is computed in a second
    generator for the same reason as the parse: each check runs once per row.
    """
    cols = [c for c in ENVELOPE_COLUMNS if c in envelopes.columns]
    elements = F.struct(parse_payload(F.col("value")).alias("_elements"))
    parsed = envelopes.select(*cols, F.inline(F.array(elements)))
    event = F.get("_elements", F.lit(0))
    labelled = F.struct(
        *[event[f].alias(f) for f in EVENT_FIELDS],
        reject_reason(F.col("value"), F.col("_elements")).alias("reject_reason"),
    )
    out = parsed.select(*cols, F.inline(F.array(labelled)))
    rejected = F.col("reject_reason").isNotNull()
    return out.select(
        *cols,
        *[F.when(~rejected, F.col(f)).alias(f) for f in EVENT_FIELDS],
        "reject_reason",
    )


def clean(envelopes: DataFrame) -> DataFrame:
    """Accepted records with blank fields turned to null (values otherwise untrimmed)."""
    d = decoded(envelopes).where(F.col("reject_reason").isNull())
    cols = [c for c in ENVELOPE_COLUMNS if c in envelopes.columns]
    return d.select(*cols, *[blank_to_null(F.col(f)).alias(f) for f in EVENT_FIELDS])


def with_line(records: DataFrame, source: str = DEFAULT_SOURCE_TAG) -> DataFrame:
    """Add the archive line ``line`` and its ``line_safe`` flag to clean records."""
    fields = [F.col(f) for f in EVENT_FIELDS]
    return records.withColumn("line", encode_line(fields, F.lit(source))).withColumn(
        "line_safe", line_safe(fields)
    )


def behaviour(records: DataFrame, code: str) -> DataFrame:
    """Records whose behaviour code equals ``code`` exactly (no trimming, no casting)."""
    return records.where(F.col("rt") == F.lit(code))


def once(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per distinct projected row.

    Valid whenever the projection holds the record position and only values
    derived from the record, since copies of a position are identical.  Filters
    on any projected column can still be pushed below it.
    """
    return df.distinct()


def classified(envelopes: DataFrame, source: str = DEFAULT_SOURCE_TAG) -> DataFrame:
    """Every record with clean fields, its archive line, and why it would be quarantined.

    ``quarantine_reason`` is the decode reason ('empty', 'malformed'), else
    'unsafe_line' for a clean record whose line a delimiter would corrupt,
    else null.  One parse serves the archive, the counters and the rejects.
    """
    d = decoded(envelopes)
    cols = [c for c in ENVELOPE_COLUMNS if c in envelopes.columns]
    blanked = d.select(*cols, *[blank_to_null(F.col(f)).alias(f) for f in EVENT_FIELDS], "reject_reason")
    lined = with_line(blanked, source)
    return lined.withColumn(
        "quarantine_reason",
        F.coalesce(
            F.col("reject_reason"),
            F.when(F.col("reject_reason").isNull() & ~F.col("line_safe"), F.lit(UNSAFE_LINE)),
        ),
    )


def line_or_payload() -> list[Column]:
    """``line`` of classified records that are archived and ``value`` of those set aside, else nulls.

    Each record needs only one of them, so staged tables hold no payload that the archive line repeats.
    """
    aside = F.col("quarantine_reason").isNotNull()
    return [F.when(~aside, F.col("line")).alias("line"), F.when(aside, F.col("value")).alias("value")]


def quarantine(envelopes: DataFrame) -> DataFrame:
    """Records set aside: undecodable payloads and clean records with unsafe lines."""
    c = classified(envelopes)
    return c.where(F.col("quarantine_reason").isNotNull()).select(
        *POSITION, "timestamp", "value", F.col("quarantine_reason").alias("reject_reason")
    )
