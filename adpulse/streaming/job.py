"""The tracking job as Structured Streaming queries.

Four queries, each with its own checkpoint, chained through one decoded
table so that every payload is parsed exactly once:

* **records**: reads the topic, drops redelivered copies, decodes and
  classifies each record, and appends narrow decoded rows (position, time,
  day, behaviour, archive line, reject reason) to a parquet table through the
  file sink, which commits each micro-batch exactly once;

and three queries that stream from that table:

* **archive**: safe clean lines appended as text under ``dt=`` folders by the
  file sink;
* **rejects**: undecodable and unsafe records with their reason and raw
  payload, also a file sink;
* **totals**: one streaming aggregation keyed by day (and by topic partition
  for read positions) in update mode.  Each micro-batch upserts the changed
  days' absolute totals into the job totals and both report tables, so a
  replayed batch rewrites the same rows.

Read positions are committed to the ledger when all three have finished what
lies before them.

Redelivered copies of a position are dropped whenever they arrive: every
position seen stays in the state store on disk.  A record stamped days late
counts under its own day.  The aggregation state is one row per day and one
per topic partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event
from time import monotonic

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.fields import CLICK, DEFAULT_SOURCE_TAG, EXPOSURE, POSITION
from adpulse.functions.timefmt import day_text
from adpulse.operators import records
from adpulse.operators.reports import ReportTable, click_table, exposure_table
from adpulse.sources import ledger as ledgers

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("archived", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("exposure_amounts", T.LongType()),
        T.StructField("click_amounts", T.LongType()),
        T.StructField("dt", T.StringType()),
    ]
)


@dataclass(frozen=True)
class JobPaths:
    """Locations of everything the tracking job writes."""

    root: str
    #: Names a run with checkpoints of its own, such as one that starts again from ledger positions.
    run: str = ""

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def totals(self) -> str:
        return f"{self.root}/daily_totals"

    @property
    def ledger(self) -> str:
        return f"{self.root}/offset_ledger"

    @property
    def exposure(self) -> ReportTable:
        return exposure_table(f"{self.root}/exposure_daily")

    @property
    def click(self) -> ReportTable:
        return click_table(f"{self.root}/click_daily")

    @property
    def records(self) -> str:
        return f"{self.root}/records{self.run}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints{self.run}/{query}"

    @property
    def ends(self) -> str:
        """The end of what the totals hold of each topic partition, a row for each."""
        return f"{self.root}/_ends{self.run}"

    @property
    def base(self) -> str:
        """The totals stored before this run."""
        return f"{self.root}/_base{self.run}"


@dataclass(frozen=True)
class JobSettings:
    module: str = "adtrack"
    group_id: str = "adtrack-report"
    source: str = DEFAULT_SOURCE_TAG
    trigger_seconds: int = 59
    #: For a new run that starts from ledger positions: its counts add to the stored totals, which otherwise
    #: are replaced by those of a run over the whole topic.
    add_to_stored: bool = False


def deduplicated(envelopes: DataFrame) -> DataFrame:
    """Each position once, however late a copy of it is delivered."""
    return envelopes.dropDuplicates(POSITION)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, beyond what memory holds.

    A query takes its settings when it starts, so the session's own are put back.
    """
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("dt", T.StringType()),
        T.StructField("rt", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("quarantine_reason", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def decoded_records(envelopes: DataFrame, settings: JobSettings) -> DataFrame:
    """Deduplicated, decoded and classified records, narrowed to what the sinks need.

    The raw payload is kept only for quarantined records.
    """
    c = records.classified(deduplicated(envelopes), settings.source)
    return c.select(
        *POSITION,
        "timestamp",
        day_text(F.col("timestamp")).alias("dt"),
        "rt",
        "reject_reason",
        "quarantine_reason",
        *records.line_or_payload(),
    )


def _trigger(writer, settings: JobSettings, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")


def totals_rows(classified: DataFrame) -> DataFrame:
    """Per day job totals and per topic partition end offsets, as one keyed aggregation."""
    clean = F.col("reject_reason").isNull()
    day_key = F.struct(F.lit("day").alias("kind"), F.col("dt"), F.lit(None).cast("string").alias("topic"),
                       F.lit(None).cast("int").alias("partition"))
    part_key = F.struct(F.lit("part").alias("kind"), F.lit(None).cast("string").alias("dt"), F.col("topic"),
                        F.col("partition"))
    keyed = classified.select(
        F.explode(F.array(day_key, part_key)).alias("g"),
        "offset",
        "timestamp",
        (F.col("quarantine_reason").isNull()).alias("is_archived"),
        F.col("quarantine_reason").isNotNull().alias("is_rejected"),
        (clean & (F.col("rt") == EXPOSURE)).alias("is_exposure"),
        (clean & (F.col("rt") == CLICK)).alias("is_click"),
    )
    return keyed.groupBy("g.kind", "g.dt", "g.topic", "g.partition").agg(
        F.count_if("is_archived").alias("archived"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_exposure").alias("exposure_amounts"),
        F.count_if("is_click").alias("click_amounts"),
        F.min(F.when(F.col("is_exposure"), F.col("timestamp"))).alias("exposure_first"),
        F.max(F.when(F.col("is_exposure"), F.col("timestamp"))).alias("exposure_last"),
        F.min(F.when(F.col("is_click"), F.col("timestamp"))).alias("click_first"),
        F.max(F.when(F.col("is_click"), F.col("timestamp"))).alias("click_last"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def _snapshot(read: Callable[[], DataFrame], spark: SparkSession) -> DataFrame | None:
    """A small table as it is now, or None before its first write; later writes don't change it."""
    try:
        table = read()
        return spark.createDataFrame(table.collect(), table.schema)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def keep_base(spark: SparkSession, paths: JobPaths) -> None:
    """Store the totals that this run adds to, once: a restart of the run finds them."""
    totals, exposures, clicks = (
        _snapshot(read, spark) for read in (lambda: read_totals(spark, paths), lambda: paths.exposure.read(spark),
                                             lambda: paths.click.read(spark))
    )
    totals = totals or spark.createDataFrame([], TOTALS_SCHEMA)
    exposures = exposures or spark.createDataFrame([], paths.exposure.schema)
    clicks = clicks or spark.createDataFrame([], paths.click.schema)
    e = exposures.select(F.col("exposure_dt").alias("dt"), "exposure_amounts",
                         F.col("create_time").alias("exposure_first"), F.col("update_time").alias("exposure_last"))
    c = clicks.select(F.col("click_dt").alias("dt"), "click_amounts",
                      F.col("create_time").alias("click_first"), F.col("update_time").alias("click_last"))
    stored = totals.select("dt", "archived", "rejected").join(e, "dt", "full_outer").join(c, "dt", "full_outer")
    stored.write.mode("ignore").parquet(paths.base)


def with_base(days: DataFrame, base: DataFrame) -> DataFrame:
    """Each day's totals and times with those of ``base`` added."""
    sums = ["archived", "rejected", "exposure_amounts", "click_amounts"]
    both = days.alias("d").join(base.alias("b"), "dt", "left")
    return both.select(
        "dt",
        *((F.col(f"d.{c}") + F.coalesce(f"b.{c}", F.lit(0))).alias(c) for c in sums),
        *(F.least(f"d.{c}", f"b.{c}").alias(c) for c in ("exposure_first", "click_first")),
        *(F.greatest(f"d.{c}", f"b.{c}").alias(c) for c in ("exposure_last", "click_last")),
    )


def apply_totals(spark: SparkSession, changed: DataFrame, paths: JobPaths, settings: JobSettings) -> None:
    """Upsert changed days into the totals and report tables, then note how far the topic was counted."""
    changed = changed.persist()
    try:
        days = changed.where(F.col("kind") == "day")
        if settings.add_to_stored:
            days = with_base(days, spark.read.parquet(paths.base))
        days.select("archived", "rejected", "exposure_amounts", "click_amounts", "dt").write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(paths.totals)
        exp = days.where(F.col("exposure_amounts") > 0).select(
            F.col("dt").alias("exposure_dt"), "exposure_amounts",
            F.col("exposure_first").alias("create_time"), F.col("exposure_last").alias("update_time"),
        )
        paths.exposure.upsert(exp)
        clk = days.where(F.col("click_amounts") > 0).select(
            F.col("dt").alias("click_dt"), "click_amounts",
            F.col("click_first").alias("create_time"), F.col("click_last").alias("update_time"),
        )
        paths.click.upsert(clk)
        ends = changed.where(F.col("kind") == "part").select("end_offset", "topic", "partition")
        ends.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "partition").parquet(paths.ends)
    finally:
        changed.unpersist()


def commit_positions(spark: SparkSession, ends: DataFrame, ledger_path: str, module: str, group_id: str) -> None:
    """Append one commit per partition whose position moves forward (never backwards)."""
    try:
        old = ledgers.group_positions(ledgers.read_ledger(spark, ledger_path), module, group_id)
    except Exception as e:  # the ledger does not exist before the first commit
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        old = spark.createDataFrame([], "topic string, partition int, position long")
    moved = ends.join(old, ["topic", "partition"], "left").where(
        F.col("position").isNull() | (F.col("end_offset") > F.col("position"))
    )
    moved.select(
        F.lit(module).alias("module"), F.lit(group_id).alias("group_id"), "topic", "partition",
        F.col("end_offset").alias("until_offset"), F.current_timestamp().alias("committed_at"),
    ).write.mode("append").parquet(ledger_path)


def reached(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """(topic, partition, end_offset) up to which the totals have counted.

    A row that a batch is just replacing may be missing; its position is then committed the next time.
    """
    reader = spark.read.schema("end_offset long, topic string, partition int").option("ignoreMissingFiles", "true")
    return reader.parquet(paths.ends).select("topic", "partition", "end_offset")


def commit_finished(
    spark: SparkSession, sinks: list[StreamingQuery], paths: JobPaths, settings: JobSettings = JobSettings()
) -> None:
    """Commit the read positions that the archive, rejects and totals have all passed.

    Takes the positions that the totals have reached, waits until every query
    in ``sinks`` has processed what it had until then, and commits.  A query
    that failed raises its error here, and nothing is committed.
    """
    ends = _snapshot(lambda: reached(spark, paths), spark)
    for q in sinks:
        if q.isActive:
            q.processAllAvailable()
        if q.exception() is not None:
            raise q.exception()
    if ends is not None:
        commit_positions(spark, ends, paths.ledger, settings.module, settings.group_id)


def start_records(
    spark: SparkSession, envelopes: DataFrame, paths: JobPaths, settings: JobSettings, available_now: bool
) -> StreamingQuery:
    """The records query: topic stream to the decoded records table.

    The table is partitioned by day, so days that every sink has passed can
    be expired by folder.
    """
    writer = _trigger(
        decoded_records(envelopes, settings)
        .writeStream.format("parquet")
        .partitionBy("dt")
        .option("path", paths.records)
        .option("checkpointLocation", paths.checkpoint("records")),
        settings,
        available_now,
    )
    with state_on_disk(spark):
        return writer.start()


def start_sinks(
    spark: SparkSession, paths: JobPaths, settings: JobSettings, available_now: bool
) -> list[StreamingQuery]:
    """The archive, rejects and totals queries, streaming from the decoded records table."""
    if settings.add_to_stored:
        keep_base(spark, paths)
    recs = spark.readStream.schema(RECORD_SCHEMA).parquet(paths.records)
    archive_q = _trigger(
        recs.where(F.col("quarantine_reason").isNull())
        .select(F.col("line").alias("value"), "dt")
        .writeStream.format("text")
        .partitionBy("dt")
        .option("path", paths.archive)
        .option("checkpointLocation", paths.checkpoint("archive")),
        settings,
        available_now,
    ).start()
    rejects_q = _trigger(
        recs.where(F.col("quarantine_reason").isNotNull())
        .select(*POSITION, "timestamp", "value", F.col("quarantine_reason").alias("reject_reason"), "dt")
        .writeStream.format("parquet")
        .partitionBy("dt")
        .option("path", paths.rejects)
        .option("checkpointLocation", paths.checkpoint("rejects")),
        settings,
        available_now,
    ).start()
    totals_q = _trigger(
        totals_rows(recs)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, _batch_id: apply_totals(spark, df, paths, settings))
        .option("checkpointLocation", paths.checkpoint("totals")),
        settings,
        available_now,
    ).start()
    return [archive_q, rejects_q, totals_q]


def start(
    spark: SparkSession,
    envelopes: DataFrame,
    paths: JobPaths,
    settings: JobSettings = JobSettings(),
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the records query and the three sink queries over a stream of envelopes.

    The sink queries read the records table once it exists, so the records
    query runs its first micro-batch before they start.  Call
    ``commit_finished`` with the sink queries, the last three, to commit read
    positions; ``run_until`` does so by itself.
    """
    records_q = start_records(spark, envelopes, paths, settings, available_now)
    while records_q.isActive and records_q.lastProgress is None:
        records_q.awaitTermination(0.5)
    if records_q.exception() is not None:
        raise records_q.exception()
    return [records_q, *start_sinks(spark, paths, settings, available_now)]


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_to_end(spark: SparkSession, envelopes: DataFrame, paths: JobPaths, settings: JobSettings = JobSettings()) -> None:
    """Process everything available now and stop (resuming from the checkpoints if any).

    The records query finishes first, then the sinks drain the decoded table,
    and the read positions are committed last.
    """
    _await([start_records(spark, envelopes, paths, settings, available_now=True)])
    sinks = start_sinks(spark, paths, settings, available_now=True)
    _await(sinks)
    commit_finished(spark, sinks, paths, settings)


def run_until(
    stop: Event, spark: SparkSession, envelopes: DataFrame, paths: JobPaths, settings: JobSettings = JobSettings()
) -> None:
    """Run the job once every ``trigger_seconds`` until ``stop`` is set.

    Each run processes what has arrived and then commits the read positions, so consumers see them move while
    the job goes on, and a run that fails raises its error and leaves them where they were.
    """
    while not stop.is_set():
        begun = monotonic()
        run_to_end(spark, envelopes, paths, settings)
        stop.wait(max(0.0, begun + settings.trigger_seconds - monotonic()))


def read_totals(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """(dt, archived, rejected, exposure_amounts, click_amounts) as the job keeps them."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(paths.totals).select(
        "dt", "archived", "rejected", "exposure_amounts", "click_amounts"
    )
