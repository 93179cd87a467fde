"""The event record: field names, blank handling and canonical forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve payload fields of a tracking event, in archive-line order:
# report time, campaign, channel, behaviour code, client IP, publisher event
# id, then the device identifiers OpenUDID, Android id, IMEI MD5, AAID, IDFA
# and MAC MD5 (there is no m3).
EVENT_FIELDS = ["reportTime", "k", "p", "rt", "ns", "ni", "m0", "m1", "m2", "m4", "m5", "m6"]

# Device identifier fields and the id_type each one carries in the identity links.
DEVICE_ID_TYPES = {
    "m0": "openudid",
    "m1": "android_id",
    "m2": "imei_md5",
    "m4": "aaid",
    "m5": "idfa",
    "m6": "mac_md5",
}

# Order in which a record's identifiers are preferred as its single device key.
DEVICE_KEY_PRIORITY = ["m5", "m4", "m1", "m0", "m2", "m6"]

# Identifier values that never identify a device: the all-zero advertising id
# shared by opted-out devices, and the text "null".
NON_IDENTIFIERS = ["00000000-0000-0000-0000-000000000000", "null"]

# Behaviour codes that are counted.
EXPOSURE = "1"
CLICK = "2"

# Tag written as the 13th field of every archive line.
DEFAULT_SOURCE_TAG = "feed"

# Record position inside the topic; one record per position.
POSITION = ["topic", "partition", "offset"]

# Every code point at or below U+0020 counts as blank (the Java String.trim rule).
LOW_CHARS = "".join(chr(i) for i in range(0x21))
_HAS_VISIBLE = r"[^\x00-\x20]"


def is_blank(c: Column) -> Column:
    """True when ``c`` is null or holds no character above U+0020."""
    return c.isNull() | ~c.rlike(_HAS_VISIBLE)


def blank_to_null(c: Column) -> Column:
    """Null for null/empty/whitespace-only text; any other value kept untrimmed."""
    return F.when(c.rlike(_HAS_VISIBLE), c)


def strip_low(c: Column) -> Column:
    """Trim characters at or below U+0020 from both ends."""
    return F.btrim(c, F.lit(LOW_CHARS))


def normalize_code(c: Column) -> Column:
    """Campaign or channel code as compared across records: stripped, lower-cased."""
    return F.lower(strip_low(c))


def canonical_id(c: Column) -> Column:
    """Canonical device identifier; null when empty, 'null' or the all-zero id."""
    v = F.lower(strip_low(c))
    return F.when((v != "") & ~v.isin(NON_IDENTIFIERS), v)


def device_key(cols: dict[str, Column]) -> Column:
    """First non-null canonical identifier in DEVICE_KEY_PRIORITY order."""
    return F.coalesce(*[cols[f] for f in DEVICE_KEY_PRIORITY])
