"""Licence phrases and notices in texts, found by votes for alignments with templates.

Every run of k words of a text that also stands in a template votes for the
diagonal (place in the text minus place in the template) on which the two
would match.  A phrase stands where all its runs vote for one diagonal.  For
the longer notices neighbouring diagonals are merged, so that a few added or
missing words don't break a match, and the share of the notice that was found
is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.words import ALPHANUMERIC, in_slices, mix, words_of

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of common licence notices, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}
#: Words of a run in phrases and in notices.
PHRASE_RUN, NOTICE_RUN = 2, 4


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    total = np.full(max(len(words) - size + 1, 0), size, dtype=np.uint64)
    for i in range(size):
        total = mix(total + words[i : len(words) - size + 1 + i])
    return total.view(np.int64)


def _templates(spark: SparkSession) -> DataFrame:
    """(run, template, place, label, runs, phrase): a row for each run of words of each template."""
    rows = []
    for texts, size in ((PHRASES, PHRASE_RUN), (NOTICES, NOTICE_RUN)):
        for text, label in texts.items():
            runs = _runs(words_of(pa.array([text]), ALPHANUMERIC).hashes, size).tolist()
            rows += [(r, text, i, label, len(runs), texts is PHRASES) for i, r in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, template string, place long, label string, runs long, phrase boolean")


def _text_runs(docs: DataFrame, key: str, text: str, known: np.ndarray) -> DataFrame:
    """(row, key, n_words, at, run): a row per text without a run, and one for each of its ``known`` runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 2):
            words = words_of(part.column(2), ALPHANUMERIC)
            rows, places, found = [np.arange(part.num_rows)], [], []
            for size in (PHRASE_RUN, NOTICE_RUN):
                runs = _runs(words.hashes, size)
                at = np.flatnonzero(np.isin(runs, known))
                row = np.searchsorted(words.bounds, at, side="right") - 1
                own = at + size <= words.bounds[row + 1]  # not across two texts
                rows.append(row[own])
                places += (at - words.bounds[row])[own].tolist()
                found += runs[at[own]].tolist()
            every, blank = pa.array(np.concatenate(rows)), [None] * part.num_rows
            yield pa.record_batch(
                [part.column(0).take(every), part.column(1).take(every),
                 pa.array(np.diff(words.bounds)).take(every), pa.array(blank + places, pa.int64()),
                 pa.array(blank + found, pa.int64())],
                names=["row", "key", "n_words", "at", "run"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), text)
    return rows.mapInArrow(run, f"row long, key {kind}, n_words long, at long, run long")


def _spans(votes: DataFrame, gap: int, percent: int) -> DataFrame:
    """(row, label, phrase, start, share): verified matches."""
    place = ["row", "template", "label", "runs", "phrase"]
    lines = votes.groupBy(*place, (F.col("at") - F.col("place")).alias("start")).agg(
        F.collect_set("place").alias("places")
    )
    phrases = lines.where(F.col("phrase") & (F.size("places") == F.col("runs")))
    order = Window.partitionBy("row", "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > gap, F.lit(True))
    merged = (
        lines.where("not phrase").withColumn("new", apart.cast("int"))
        .withColumn("span", F.sum("new").over(order))
        .groupBy(*place, "span")
        .agg(F.min("start").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
        .withColumn("share", F.col("found") / F.col("runs"))
        .where(100 * F.col("found") >= percent * F.col("runs"))
    )
    columns = ["row", "label", "phrase", "start", "share"]
    return phrases.withColumn("share", F.lit(1.0)).select(columns).unionByName(merged.select(columns))


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", gap: int = 5, percent: int = 60
) -> DataFrame:
    """(key, n_words, n_base, first_word, last_word, base_labels, labels, score) for each row of ``docs``.

    ``n_base`` counts the places of phrases, which begin at the words
    ``first_word`` to ``last_word``, counted from 0.  ``labels`` also has those
    of notices of which ``percent`` hundredths of the runs were found on
    diagonals that follow each other within ``gap`` words.  ``score`` is the
    largest share found of a phrase or notice.  A null or empty text has no
    words, matches and labels; repeated rows count each.
    """
    templates = _templates(docs.sparkSession)
    known = np.array([r.run for r in templates.select("run").distinct().collect()], dtype=np.int64)
    runs = _text_runs(docs, key, text, known).checkpoint()
    votes = runs.where("run is not null").select("row", "at", "run").join(templates, "run")
    phrase = F.col("phrase")
    found = _spans(votes, gap, percent).groupBy("row").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    return runs.where("run is null").join(found, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
