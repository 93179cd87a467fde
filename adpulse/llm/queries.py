"""The operators of this package applied to the tables of a folder.

``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html), ``conversations`` (conv_id, turn, role, text) and
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding) are
parquet tables of these names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.centroids import cluster
from adpulse.llm.chat_tree import build_tree, read_back
from adpulse.llm.jaccard_join import near_duplicates
from adpulse.llm.license_scan import scan_licenses
from adpulse.llm.line_dedup import drop_repeated_lines
from adpulse.llm.packing import pack
from adpulse.llm.page_text import extract_text
from adpulse.llm.phrase_index import contamination
from adpulse.llm.quality_model import score_quality
from adpulse.llm.quality_rules import judge_quality
from adpulse.llm.token_alignment import align_tokens
from adpulse.llm.token_counts import count_tokens
from adpulse.llm.toxicity import score_toxicity


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of 5-word shingles and its group of near duplicates (Jaccard 0.75 or more)."""
    return near_duplicates(table(spark, tables_dir, "documents"), size=5, percent=75)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's rule counts, and whether fixed rules and the isolation forest keep it."""
    return judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in 13-word passages of benchmark items, and in which items."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of documents in training sequences of 2048 tokens, each with a checksum of its token ids."""
    pieces = pack(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), length=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of licence phrases in each document, and the labels of phrases and notices."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, each with only those lines that no earlier line of the corpus repeats."""
    return drop_repeated_lines(table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it has more than 1024 tokens."""
    counts = count_tokens(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's learned quality; a third of the documents is held out of the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), usable=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Each conversation as read back from the tree of all conversations: checksums of its turns and of what is learned."""
    path = tokenizer("byte_bpe_50k.json")
    found = read_back(*build_tree(rows, path), path)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return found.select(
        F.col("conv").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    found = extract_text(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens under a byte-level tokenizer link to those under a sentence-piece tokenizer."""
    docs = table(spark, tables_dir, "documents")
    return align_tokens(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster among 40, its squared distance to the centroid, and the sums of these distances."""
    return cluster(table(spark, tables_dir, "embeddings"), k=40, rounds=5, width=64, seed=2)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's learned toxicity; a fifth of the documents is held out of the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), usable=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
