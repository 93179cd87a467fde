"""Payload shapes through decoding, blank handling, tagging and line encoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.operators import records
from tests.helpers import envelopes_df, ts

# Payloads made up for the test: padded, non-ASCII, numeric, repeated,
# unknown and unsafe fields, and broken JSON of every kind.
GOLDEN = [
    ('{"rt":"1 ","p":"kanal-ö","ni":"e-77","m5":"F00D"}',
     "\\N;\\N;kanal-ö;1 ;\\N;e-77;\\N;\\N;\\N;\\N;F00D;\\N;feed", None, None),
    ('{"reportTime":"2024/01/01","m0":"u 1","k":"Sommer","ns":"2001:db8::1","rt":"2"}',
     "2024/01/01;Sommer;\\N;2;2001:db8::1;\\N;u 1;\\N;\\N;\\N;\\N;\\N;feed", None, "2"),
    ('{"k":"c1","rt":"1"}', "\\N;c1;\\N;1;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, "1"),
    ('{"k":7,"rt":2}', "\\N;7;\\N;2;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, "2"),
    ('{"k":"","p":" \\t\\n","rt":null}', "\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, None),
    ("{}", "\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, None),
    ('{"rt":"01"}', "\\N;\\N;\\N;01;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, None),
    ('{"rt":"1","m3":"x"}', "\\N;\\N;\\N;1;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, "1"),
    ('{"rt":"1","rt":"2"}', "\\N;\\N;\\N;2;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, "2"),
    ('{"k":"a;b","p":"2","rt":"1"}', None, "unsafe_line", "1"),
    ('{"k":"a\\nb","rt":"2"}', None, "unsafe_line", "2"),
    ('{"rt":"1","k":', None, "malformed", None),
    ("{'rt':'1'}", None, "malformed", None),
    ('[{"rt":"1"}]', None, "malformed", None),
    ("null", None, "malformed", None),
    ("", None, "empty", None),
    (None, None, "empty", None),
    ("  \t ", None, "empty", None),
    ('\ufeff{"rt":"1"}', None, "malformed", None),
    ('{"rt":"1"} trailing', None, "malformed", None),
    ('{"rt":"1"}{"rt":"2"}', None, "malformed", None),
    ('{"rt":"1"},{"rt":"2"}', None, "malformed", None),
    ('{"rt":"1"}}', None, "malformed", None),
    ('{"rt":"1"} x}', None, "malformed", None),
    ('{"rt":"1"}],[{"rt":"2"}', None, "malformed", None),
    (' \r\n{"rt":"1"}\n', "\\N;\\N;\\N;1;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, "1"),
    ('{"RT":"1"}', "\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, None),
    ('{"rt":"NULL","k":"\u3000"}', "\\N;\u3000;\\N;NULL;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed", None, None),
]


@pytest.fixture(scope="module")
def classified(spark):
    env = envelopes_df(
        spark, [("t", 0, i, ts("2024-01-01 00:00:00"), 1, None, v) for i, (v, *_rest) in enumerate(GOLDEN)]
    )
    out = records.classified(env).select("offset", "line", "quarantine_reason", "rt", "reject_reason").collect()
    return {r["offset"]: r for r in out}


@pytest.mark.parametrize("i", range(len(GOLDEN)))
def test_golden_message(classified, i):
    value, line, reason, counted = GOLDEN[i]
    row = classified[i]
    assert row["quarantine_reason"] == reason
    if line is not None:
        assert row["line"] == line
    if row["reject_reason"] is None:
        kind = row["rt"] if row["rt"] in ("1", "2") else None
        assert kind == counted
    else:
        assert row["rt"] is None and counted is None


def test_blank_to_null_is_idempotent(spark):
    from adpulse.functions.fields import blank_to_null

    df = spark.createDataFrame([(" a ",), ("\t\n",), ("",), (None,), ("\u3000",), ("NULL",)], "v string")
    once = df.select(blank_to_null(F.col("v")).alias("v"))
    twice = once.select(blank_to_null(F.col("v")).alias("v"))
    assert [r.v for r in once.collect()] == [" a ", None, None, None, "\u3000", "NULL"]
    assert once.collect() == twice.collect()
