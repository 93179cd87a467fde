"""Links between the tokens of two tokenizers, compared with a plain walk over both."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from adpulse.llm.token_alignment import align_tokens, tokenizer_pair

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Texts made up for this test: copies, odd blanks, other scripts, special strings, bytes that a side changes.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "  two  blanks \n next\tline ", "naïve façade, übermäßig",
    "語の文字 🙂 é", "<|endoftext|> </s> <0x41> [INST]", "a▁b", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "x" + " " * 12000 + "y",
    "don't we'll 12345 $$$ http://example.org/a?b=c", "\u0000 zero", "unbelievably antidisestablishmentarianism",
]


def plain(texts: list[str | None]) -> list[tuple]:
    a_side = Tokenizer.from_file(FILES[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    pair, groups, links, counts = tokenizer_pair(*FILES), [], [], Counter()
    for text in texts:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if b"".join(pair.bytes_b[i] for i in b) != (f" {text}".encode() if text else b""):
            a = b = []
        cuts = {*ends(pair.bytes_a, a)} & {*ends(pair.bytes_b, b)}
        own: dict[int, tuple[list, list]] = {c: ([], []) for c in sorted(cuts)}
        for side, (ids, known) in enumerate(((a, pair.bytes_a), (b, pair.bytes_b))):
            for i, end in zip(ids, ends(known, ids), strict=True):
                own[min(c for c in own if c >= end)][side].append(i)
        groups.append((len(a), len(b), list(own.values())))
        links.append([(i, j) for x, y in own.values() for i in x for j in y])
        counts.update(set(links[-1]))
    top = Counter()
    for (i, _), n in counts.items():
        top[i] = max(top[i], n)
    out = []
    for (n_a, n_b, own), pairs in zip(groups, links, strict=True):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        out.append((n_a, n_b, len(own), len(pairs), sum(counts[p] == top[p[0]] for p in pairs),
                    sum(counts[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest() if own else ""))
    return out


def ends(known: list[bytes], ids: list[int]) -> list[int]:
    out, at = [], 0
    for i in ids:
        at += len(known[i])
        out.append(at)
    return out


def test_links_and_counts_equal_a_plain_walk(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in align_tokens(docs, *FILES).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain(TEXTS)
    assert found[2] == found[9] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_tokens(spark, rows):
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *FILES).collect()
    assert [tuple(r) for r in found] == [(None, 0, 0, 0, 0, 0, 0, "")] * len(rows)
