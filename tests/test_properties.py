"""Laws: line encoding round-trips, every record is either kept or quarantined, batching does not matter."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions.fields import EVENT_FIELDS
from adpulse.functions.lines import encode_line
from adpulse.operators import archive, counts, records
from adpulse.plans import tables

SAFE_TEXT = st.text(
    alphabet=st.characters(blacklist_characters=";\n\r", blacklist_categories=("Cs",)), max_size=12
).filter(lambda s: s != "\\N")
FIELD = st.one_of(st.none(), SAFE_TEXT)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[FIELD] * len(EVENT_FIELDS)), min_size=1, max_size=8))
def test_safe_lines_decode_to_their_fields(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"`{f}` string" for f in EVENT_FIELDS))
    lines = df.select(F.lit("2024-01-01").alias("dt"), encode_line([F.col(f) for f in EVENT_FIELDS], F.lit("feed")).alias("value"))
    back = archive.decode_lines(lines).select(*EVENT_FIELDS, "source", "field_count").collect()
    assert Counter(tuple(r)[:12] for r in back) == Counter(rows)
    assert {r.source for r in back} == {"feed"} and {r.field_count for r in back} == {13}


def test_kept_plus_quarantined_equals_all_records(spark, odd):
    env = tables.envelopes(spark, odd)
    c = records.classified(env).select("topic", "partition", "offset", "quarantine_reason").distinct()
    total = env.select("topic", "partition", "offset").distinct().count()
    kept = c.where(F.col("quarantine_reason").isNull()).count()
    quarantined = c.where(F.col("quarantine_reason").isNotNull()).count()
    assert kept + quarantined == total


def test_totals_do_not_depend_on_how_input_is_split(spark, odd):
    env = tables.envelopes(spark, odd)
    whole = sorted(counts.daily_totals(counts.counted_rows(env)).collect())
    a, b = env.randomSplit([0.5, 0.5], seed=1)
    parts = counts.counted_rows(a).unionByName(counts.counted_rows(b)).distinct()
    assert sorted(counts.daily_totals(parts).collect()) == whole
    shuffled = env.repartition(7).sortWithinPartitions(F.rand(5))
    assert sorted(counts.daily_totals(counts.counted_rows(shuffled)).collect()) == whole
