"""Conversations as a prefix tree of turns: shared opening turns are stored and trained on once.

Turns follow each other depth first in one stream of tokens.  A branch is a
run of turns that belongs to one conversation: those of its turns that no
conversation before it has.  Position ids go on from the turns above a branch.
A branch attends to itself and to what stands above it, which is one interval
of the stream for each branch on the way, so each conversation sees exactly
its own history.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.workspace import run_dir

OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: What may look like a mark: with one more backslash it is text.
_MARKED = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
#: Conversations that begin alike meet under one key, whose rows go to so many tasks.
_SPREAD = 16
_SPANS = "array<struct<from:long,to:long>>"
#: Conversations or branches that Python holds at once.
_ROWS = 256


def escape(text: str) -> str:
    return _MARKED.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _histories(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, turns, path, leaf): the turns (role, text) in order, a digest of the history up to each, and the last digest."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    whole = rows.groupBy(F.col(key).alias("conv")).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column(1)
            roles, texts = (turns.flatten().field(c) for c in ("role", "text"))
            ends = np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False))
            path, digest, new = [], b"", {0, *ends.tolist()}
            for i, (r, t) in enumerate(zip(roles, texts, strict=True)):
                above = b"" if i in new else digest
                own = r.as_py().encode()
                digest = blake2b(b"%d %d " % (len(above), len(own)) + above + own + t.as_py().encode(), digest_size=16).digest()
                path.append(digest)
            bounds = pa.array([0, *ends], pa.int32())
            paths = pa.ListArray.from_arrays(bounds, pa.array(path, pa.binary()))
            said = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([roles, texts], ["role", "text"]))
            leaves = pa.array([path[e - 1] for e in ends], pa.binary())
            yield pa.record_batch([batch.column(0), said, paths, leaves], names=["conv", "turns", "path", "leaf"])

    kind = rows.schema[key].dataType.simpleString()
    return whole.mapInArrow(run, f"conv {kind}, turns array<struct<role:string,text:string>>, path array<binary>, leaf binary")


def _looked_up(rows: DataFrame, table: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` with what ``table`` has for their ``key``; the rows of one key are dealt by the column ``by``."""
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    return rows.withColumn("_part", F.pmod(F.hash(by), F.lit(_SPREAD))).join(copies, [key, "_part"]).drop("_part")


def _ways(convs: DataFrame) -> DataFrame:
    """(leaf, keeper, n, above): each distinct history of ``n`` turns, a conversation that has it, and the branches above its own.

    Of all histories through a turn, the one of the smallest leaf owns it.
    The histories through a later turn are fewer, so the owners on the way down
    only grow, and each owns one run of turns.  ``above`` has (upto, branch):
    the number of turns at the end of each such run.
    """
    leaves = convs.groupBy("leaf").agg(F.min(F.struct("conv")).alias("keeper"), F.first(F.size("path")).alias("n"))
    turns = convs.select("leaf", F.posexplode("path").alias("depth", "node"))
    owners = turns.groupBy("node").agg(F.min("leaf").alias("branch"), F.max("leaf").alias("last")).where("branch != last")
    runs = (
        _looked_up(turns, owners.select("node", "branch"), "node", "leaf").where("branch != leaf")
        .groupBy("leaf", "branch").agg((F.max("depth") + 1).alias("upto"))
        .groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("upto", "branch"))).alias("above"))
    )
    none = F.array().cast("array<struct<upto:int,branch:binary>>")
    return leaves.join(runs, "leaf", "left").withColumn("above", F.coalesce("above", none))


def _tokenized(branches: DataFrame, tokenizer: str) -> DataFrame:
    """(branch, first, tokens, ends, learned) of (branch, first, turns).

    ``ends`` tells where each turn ends among the tokens, and ``learned`` where an assistant's texts stand.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_file(tokenizer)
        library.encode_special_tokens = True
        openings: dict[str, list[int]] = {}

        def ids(text: str) -> list[int]:
            return library.encode(text, add_special_tokens=False).ids

        tail = ids(CLOSE)
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            out = []
            for turns in batch.column(2):
                parts, ends, learned, n = [], [], [], 0
                for turn in turns:
                    role = turn["role"].as_py()
                    if role not in openings:
                        openings[role] = ids(f"{OPEN}{escape(role)}{BODY}")
                    head, body = openings[role], ids(escape(turn["text"].as_py()))
                    if role == "assistant":
                        learned.append({"from": n + len(head), "to": n + len(head) + len(body)})
                    parts += [head, body, tail]
                    n += len(head) + len(body) + len(tail)
                    ends.append(n)
                out.append((np.concatenate(parts).astype(np.int32), ends, learned))
            tokens, ends, learned = zip(*out, strict=True)
            span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int64())),
                 pa.array(learned, span)],
                names=["branch", "first", "tokens", "ends", "learned"],
            )

    return branches.mapInArrow(run, f"branch binary, first int, tokens array<int>, ends array<long>, learned {_SPANS}")


def _offsets(branches: DataFrame) -> DataFrame:
    """(branch, at): where each of (branch, above, n) begins in the depth-first stream.

    A branch comes right after the one above it, before those that leave that
    one earlier.  The branches are split into ranges of this order, whose totals
    are summed up first, so no task sees the whole stream.
    """
    # From each branch on the way, the later ones leave deeper down, so their keys must be smaller.
    steps = F.transform("above", lambda s: F.concat(F.hex(s["branch"]), F.lpad(F.hex(F.lit(2**31 - 1) - s["upto"]), 8, "0")))
    way = F.concat(F.array_join(steps, ""), F.hex("branch"))
    ranged = branches.select("branch", "n", way.alias("way")).repartitionByRange("way").withColumn("range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("range").agg(F.sum("n").alias("n"))
    before = totals.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    own = F.sum("n").over(Window.partitionBy("range").orderBy("way")) - F.col("n")
    return ranged.withColumn("own", own).join(before, "range").select("branch", (F.col("own") + F.col("before")).alias("at"))


def build_tree(
    rows: DataFrame, tokenizer: str, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """(branches, conversations) of a table with a row per turn.

    ``branches`` has (at, position, tokens, learned, attends): the place of
    each branch in the stream, its first position id, its token ids, the parts
    of them that an assistant said, and the intervals of the stream that it
    attends to, itself last.  ``conversations`` has (conv, attends): the
    intervals that make up each conversation.  Each interval begins where a
    branch does.

    Turns are ordered by number, role and text, so repeated turn numbers have
    a fixed order; repeated rows are turns of their own; a null role or text
    is empty; rows without a key are one conversation.  Other columns are ignored.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "conversations")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    convs = stored(_histories(rows, key, turn, role, text), "histories")
    ways = stored(_ways(convs), "ways")
    first = F.coalesce(F.try_element_at("above", F.lit(-1))["upto"], F.lit(0))
    own = ways.where(first < F.col("n")).select(F.col("leaf").alias("branch"), first.alias("first"), F.col("keeper.conv").alias("_keeper"))
    kept = convs.join(own, F.col("conv").eqNullSafe(F.col("_keeper")))
    left = F.slice("turns", F.col("first") + 1, F.size("turns"))
    branches = stored(_tokenized(kept.select("branch", "first", left.alias("turns")), tokenizer), "branches")

    sizes = branches.select("branch", F.element_at("ends", -1).alias("n"))
    above = ways.select(F.col("leaf").alias("branch"), "above")
    places = _offsets(sizes.join(above, "branch")).join(branches.select("branch", "first", "ends"), "branch")
    # What a history sees of a branch ends with the last turn that it has there.
    whole = F.concat("above", F.when(first < F.col("n"), F.array(F.struct(F.col("n").alias("upto"), F.col("leaf").alias("branch")))).otherwise(F.array()))
    steps = ways.select("leaf", F.explode(whole).alias("step")).select("leaf", "step.upto", "step.branch")
    end = F.col("at") + F.element_at("ends", F.col("upto") - F.col("first"))
    seen = _looked_up(steps, places, "branch", "leaf").select("leaf", "upto", F.col("at").alias("from"), end.alias("to"))
    spans = F.array_sort(F.collect_list(F.struct("upto", "from", "to")))
    attends = stored(
        seen.groupBy("leaf").agg(F.transform(spans, lambda s: F.struct(s["from"].alias("from"), s["to"].alias("to"))).alias("attends")), "attends"
    )
    up = F.aggregate("attends", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    placed = branches.join(attends.withColumnRenamed("leaf", "branch"), "branch")
    return placed.select(
        F.element_at("attends", -1)["from"].alias("at"), (up - F.size("tokens")).alias("position"), "tokens", "learned", "attends"
    ), _looked_up(convs.select("conv", "leaf"), attends, "leaf", "conv").select("conv", "attends")


def read_back(branches: DataFrame, conversations: DataFrame, tokenizer: str) -> DataFrame:
    """(conv, turns, learned, formatted_chars): conversations as the tokens that they attend to tell them.

    A turn is (role, text); ``learned`` has the texts under the loss mask in order.
    """
    spans = conversations.select("conv", F.posexplode("attends").alias("step", "span"))
    width = F.col("span.to") - F.col("span.from")
    parts = spans.join(branches.select("at", "tokens", "learned"), F.col("span.from") == F.col("at")).select(
        "conv", "step", F.slice("tokens", F.lit(1), width.cast("int")).alias("tokens"),
        F.filter("learned", lambda s: s["to"] <= width).alias("learned"),
    )
    whole = parts.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("step", "tokens", "learned"))).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_file(tokenizer)

        def told(ids: np.ndarray) -> str:
            return library.decode(ids.tolist(), skip_special_tokens=False)

        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            turns, learned, chars = [], [], []
            for parts in batch.column(1):
                tokens = [p["tokens"].values.to_numpy() for p in parts]
                text = told(np.concatenate(tokens))
                said = [t.removesuffix(CLOSE).split(BODY, 1) for t in text.split(OPEN)[1:]]
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in said])
                learned.append([
                    unescape(told(ids[s["from"] : s["to"]])) for ids, p in zip(tokens, parts, strict=True) for s in p["learned"].as_py()
                ])
                chars.append(len(text))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.record_batch(
                [batch.column(0), pa.array(turns, kind), pa.array(learned, pa.list_(pa.string())), pa.array(chars, pa.int64())],
                names=["conv", "turns", "learned", "formatted_chars"],
            )

    kind = conversations.schema["conv"].dataType.simpleString()
    return whole.mapInArrow(
        run, f"conv {kind}, turns array<struct<role:string,text:string>>, learned array<string>, formatted_chars long"
    )
