"""The toxicity score on made-up texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adpulse.llm.toxicity import score_toxicity

# Words made up for this test; those of the second list mark a text as toxic.
PLAIN = ["river", "garden", "window", "letter", "summer", "planet", "music", "bridge", "the", "and", "you", "of", "a"]
RUDE = ["grobble", "snarfing", "Grobblers", "sn4rfed", "grobbled"]


def made_up_rows(n: int) -> list[tuple]:
    dice = random.Random(8)
    rows = []
    for i in range(n):
        words = dice.choices(PLAIN, k=dice.randint(20, 120)) + [f"w{dice.randint(0, 10**6)}" for _ in range(10)]
        toxic = i % 4 == 0
        words += dice.choices(RUDE, k=5) if toxic else []
        dice.shuffle(words)
        rows.append((i, " ".join(words), int(toxic), "extra"))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = spark.createDataFrame(made_up_rows(400), "doc_id long, text string, toxic int, score string")
    scores = score_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic"), usable=F.col("doc_id") < 300)
    held_out = scores.join(rows.drop("score"), "doc_id").where("doc_id >= 300")
    right = held_out.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 97


def test_odd_rows_get_a_score_each(spark):
    labelled = spark.createDataFrame(made_up_rows(200), "doc_id long, text string, toxic int, extra string")
    odd = [(None, "river"), (-1, None), (-2, ""), (-3, "grobble " * 200_000), (-4, "!!"), (-4, "!!")]
    docs = labelled.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    scores = score_toxicity(docs, labelled.select("doc_id", "toxic")).collect()
    assert len(scores) == 206 and all(0 <= r.score <= 1 for r in scores)
    by_key = {r.doc_id: r.score for r in scores}
    assert by_key[-3] > 0.5 > by_key[-1] == by_key[-2]


def test_without_both_labels_every_score_is_even(spark):
    docs = spark.createDataFrame([(1, "river"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, labels).collect()] == [0.5, 0.5]
    assert score_toxicity(docs.limit(0), labels).collect() == []
