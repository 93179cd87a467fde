"""Operators on documents against plain Python versions, on small rows with odd ones among them.

The texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from adpulse.llm import queries
from adpulse.llm.bpe import word_tokens
from adpulse.llm.edit_distance import close_pairs, edit_distance
from adpulse.llm.jaccard_join import _apart, near_duplicates, signatures
from adpulse.llm.license_scan import scan_licenses
from adpulse.llm.line_dedup import drop_repeated_lines, repeated_lines
from adpulse.llm.linking import linked_groups, merged_buckets
from adpulse.llm.packing import best_cuts, pack
from adpulse.llm.phrase_index import contamination
from adpulse.llm.quality_model import score_quality
from adpulse.llm.quality_rules import judge_quality
from adpulse.llm.slotfilter import may_hold, slot_filter
from adpulse.llm.token_counts import TokenCounter, count_tokens
from adpulse.workspace import checkpoint_root

# Columns beside key and text have names that operators use inside.
SCHEMA = "doc_id long, text string, line string, n long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    base = [prose(rng, rng.choice([3, 8, 60, 200])) for _ in range(25)]
    near = [" ".join(w if rng.random() > 0.02 else "zz" for w in t.split()) for t in base for _ in range(2)]
    return [*base, *near, base[3], base[3].upper(), None, "", " \n\t ", "one", "x " * 3000, "Größe, “déjà” 日本 x\0y"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], None, 1)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def components(texts: list[str | None], least: int = 75) -> dict[int, int]:
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= least * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    got = {r.doc_id: r.component_id for r in near_duplicates(docs.where("doc_id is not null")).collect()}
    assert got == components(texts)
    assert near_duplicates(nothing).count() == 0


def test_similar_sets_share_some_of_few_signatures():
    rng = np.random.default_rng(3)
    for n in [5, 12, 40, 130, 500, 2000] * 5:
        both, own = rng.integers(0, 1 << 63, (2, n)).astype(np.uint64)
        first = np.unique(np.concatenate([both, own[n // 3 : n // 3 + n // 7]]))
        other = np.unique(np.concatenate([both, own[: n // 7]]))
        assert 100 * len(both) >= 75 * len(np.union1d(first, other))
        x, y = list(signatures(first, 75)), list(signatures(other, 75))
        assert any(len(np.intersect1d(v, w)) >= max(need, least) for v, need in x for w, least in y)
        assert all(len(v) <= 0.4 * n + 20 for v, _ in x if n >= 500)


def pairs_by_bucket(rows) -> Counter:
    members: dict[int, set[int]] = {}
    for bucket, i in rows:
        members.setdefault(bucket, set()).add(i)
    return Counter(pair for ids in members.values() for pair in combinations(sorted(ids), 2))


def test_a_group_that_meets_in_many_buckets_is_paired_few_times(spark):
    rows = [(b, i) for b in range(30) for i in range(40) if i != b] + [(50, 1), (50, 99), (51, 99), (51, 100)]
    got = pairs_by_bucket(merged_buckets(spark.createDataFrame(rows, "bucket long, id long")).collect())
    before = pairs_by_bucket(rows)
    assert set(before) <= set(got)
    assert sum(got.values()) < sum(before.values()) / 8


def test_sets_with_many_elements_of_their_own_are_not_paired(spark):
    shared = list(range(50))
    sets = [(1, shared + list(range(100, 150))), (2, shared + list(range(200, 250))), (3, shared), (4, shared + [300])]
    apart = dict(_apart(spark.createDataFrame(sets, "digest long, elements array<long>"), 75).collect())
    assert apart[1] + apart[2] > 0 and apart[1] + apart[3] > 0
    assert apart[3] + apart[4] <= 0


def compared(spark, buckets) -> list[tuple[int, int]]:
    """The pairs that are compared of the rows (bucket, id, rank, apart, size) if all look alike and none links."""
    kind, pairs = np.dtype([("n", "<i4")]), []
    rows = spark.createDataFrame(buckets, "bucket long, id long, rank long, apart long, size long")
    about = spark.createDataFrame([(i, bytes(4)) for i in sorted({b[1] for b in buckets})], "id long, about binary")

    def confirm(found):
        pairs.extend(tuple(r) for r in found.collect())
        return found.where("false")

    assert linked_groups(rows, about, kind, lambda x, y: x["n"] == y["n"], confirm).count() == 0
    return sorted(pairs)


def test_members_are_compared_with_their_leader_only_once(spark):
    buckets = [(1, 1, 9, 0, 0), (1, 2, 1, 0, 0), (1, 3, 1, 0, 0), (2, 4, 9, 0, 0), (2, 5, 1, 0, 0)]
    assert compared(spark, buckets) == [(1, 2), (1, 3), (2, 3), (4, 5)]


def test_a_set_with_too_many_elements_of_its_own_is_not_paired_with_one_without(spark):
    # Of 100 elements 20 are own ones: with 100 others there are 80 in common at most, with 80 others 80.
    apart, size = 175 * 20 - 25 * 100, 75 * 100
    buckets = [(1, 1, 9, -2500, size), (1, 2, 1, apart, size), (1, 3, 1, -2500, size), (1, 4, 1, -2000, 75 * 80)]
    assert compared(spark, buckets) == [(1, 3), (1, 4), (2, 4), (3, 4)]


def test_one_line_of_each_kind_stays(spark):
    long = prose(random.Random(1), 40)
    rows = [(1, f"Same line here!\n{long}\nown words of one", 0), (2, f"same  LINE here\n{long} x\nshort", 0),
            (3, "same line here", 0), (4, None, 0), (5, "", 0), (None, "same line here", 0)]
    kept = {r.doc_id: (r.text, r.dropped_lines) for r in
            drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, at int")).collect()}
    assert kept == {1: (rows[0][1], 0), 2: ("short", 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), None: ("same line here", 0)}


def test_few_repeated_lines_are_taken_out_without_a_shuffle_of_texts(spark):
    own = [prose(random.Random(i), 12) for i in range(5)]
    rows = [(i, f"same line\n{line}") for i, line in enumerate(own)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "SortMergeJoin" not in got._jdf.queryExecution().sparkPlan().toString()
    assert {r.doc_id: r.text for r in got.collect()} == {**dict(enumerate(own)), 0: rows[0][1]}


def test_the_keys_of_lines_are_not_kept_on_disk(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    docs = spark.createDataFrame([(1, "same line\nx"), (2, "same line")], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(2, 0, 1, 0)]
    new = [pq.read_schema(path).names for path in set(root.rglob("*.parquet")) - before]
    assert new and not any("keys" in columns for columns in new)


def test_edited_lines_of_all_lengths_are_found(spark):
    rng, rows = random.Random(8), []
    for n in [3, 5, 8, 10, 20, 50] * 20:
        line = prose(rng, n)
        room = len(line) // 10
        words = line.split()
        i = min(range(n), key=lambda i: (len(words[i]) > room, rng.random()))
        words[i] = "z" * min(len(words[i]), room) + words[i][room:]
        rows += [(len(rows), line), (len(rows) + 1, " ".join(words))]
    rows = [r for r in rows if len(rows[r[0] & ~1][1]) >= 10]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.dropped_lines} == {i for i, _ in rows if i % 2}


def test_texts_a_few_edits_apart():
    assert [edit_distance(x, y) for x, y in [("", "abc"), ("kitten", "sitting"), ("flaw", "lawn"), ("same", "same")]] == [3, 3, 2, 0]
    rng = random.Random(5)
    line = prose(rng, 4000)  # so long that a table of all distances would take minutes
    places = sorted(rng.sample(range(len(line)), len(line) // 10))
    edited = "".join("#" if i in set(places[:50]) else c for i, c in enumerate(line))
    pairs = [(line, edited), (line, edited[: len(line) * 8 // 10]), (line, prose(rng, 4000)), ("ab", "ac")]
    rows = pa.record_batch([range(4), range(4), *map(list, zip(*pairs, strict=True))], names=["a", "b", "x", "y"])
    assert [i for part in close_pairs(iter([rows]), 90) for i in part.column(0).to_pylist()] == [0]


def test_lines_of_few_words_repeat_too(spark):
    # Ideographs in made-up order, without marks or blanks.
    unspaced = "".join(chr(0x4E00 + random.Random(i).randrange(3000)) for i in range(60))
    rows = [(1, f"Read more\n{unspaced}\n--"), (2, f"read more!\n{unspaced}\n--"), (3, f"own\n{unspaced[:30]}x{unspaced[31:]}")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "--", 3: "own"}


def test_rule_counts_and_verdicts(docs, texts, nothing, spark):
    labels = spark.createDataFrame([(i, 1) for i in range(25)] + [(0, None)], "doc_id long, quality int")
    for r in judge_quality(docs.where("doc_id is not null"), labels).collect():
        t = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen = Counter(zip(w, w[1:], w[2:]))
        inside = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert r.base_failed == (len(w) < 50 or 2 * len(inside) > len(w))
        assert not (r.base_failed and r.kept)
    assert judge_quality(nothing, labels).count() == 0
    assert judge_quality(docs, labels.limit(0)).where("kept = base_failed").count() == 0


def test_contamination_matches_a_search(docs, texts, nothing, spark):
    items = [("a", " ".join(texts[4].split()[:20])), ("b", texts[5]), ("c", "One"), ("d", None), ("b", texts[5])]
    table = spark.createDataFrame(items, "item_id string, text string")
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    runs = {(i, tuple(w[k : k + 13])) for i, t in items if t for w in [t.lower().split()]
            for k in range(max(1, len(w) - 12))}
    for r in contamination(docs.where("doc_id is not null"), table).collect():
        w, hit, found = words[r.doc_id], set(), set()
        for item, run in runs:
            for k in range(len(w) - len(run) + 1):
                if tuple(w[k : k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    found.add(item)
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
    assert contamination(nothing, table).count() == 0
    assert contamination(docs, table.limit(0)).where("contaminated").count() == 0


def test_near_passages_may_lack_their_rarest_words(spark):
    words = prose(random.Random(6), 13).split()
    common = " ".join(words[:3] + words[4:9] + words[10:])
    rows = [(1, " ".join(words)), (2, " ".join([*words[:3], "other", *words[4:]])), (3, common), (4, common),
            (5, " ".join([*words[:3], "other", *words[4:9], "other", *words[10:]])), (6, " ".join(words[:8]))]
    items = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    got = contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.doc_id: (r.n_hit, r.n_near) for r in got} == {1: (13, 0), 2: (0, 1), 3: (0, 1), 4: (0, 1), 5: (0, 1), 6: (0, 0)}


def test_licence_phrases_and_notices(spark, nothing):
    notice = ("Permission is hereby granted free of charge to any kind person obtaining a copy of this software and "
              "associated documentation files to deal in the software without restriction")
    rows = [(1, "The MIT-License; mit license. CC BY"), (2, notice), (3, "mit"), (4, "license cc"), (5, None)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 1, 5, "cc-by,mit")
    assert (got[2].n_base, got[2].base_labels, got[2].labels) == (0, "", "mit")
    assert all(got[i].n_base == 0 and got[i].labels == "" and got[i].first_word is None for i in (3, 4, 5))
    assert scan_licenses(nothing).count() == 0


def test_pieces_rebuild_all_token_ids(docs, texts, nothing):
    path = queries.tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    used, sequences = {}, {}
    for r in pack(docs.where("doc_id > 0"), path, length=256).collect():
        used.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, rows in used.items():
        rows.sort(key=lambda r: r.start)
        ids = b"".join(bytes(r.tokens) for r in rows)
        want = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert ids == b"".join(x.to_bytes(4, "little") for x in want)
    assert len(used) == len(texts) - 1
    for rows in sequences.values():
        ends = [0]
        for offset, length in sorted(rows):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert pack(nothing, path).count() == 0


def test_cuts_are_the_cheapest():
    import numpy as np

    rng = np.random.default_rng(2)
    for _ in range(30):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 6, 12))])
        penalty = rng.integers(0, 5, 13)

        def cost(cuts, places=places, penalty=penalty):
            return sum(10 - (b - a) + penalty[np.searchsorted(places, b)] for a, b in zip(cuts, cuts[1:]))

        best = [0.0] + [np.inf] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + 10 - (places[j] - places[i]) + penalty[j] for i in range(j) if places[j] - places[i] <= 10)
        assert cost(best_cuts(places, penalty, 10)) == best[12]


def test_token_counts_equal_the_library(docs, texts, nothing):
    path = queries.tokenizer("byte_bpe_50k.json")
    rng = random.Random(3)
    parts = ["'", "'s", "'re", "'l", "ve", " ", "  ", "\n", "a", "ß", "12", "!", "<|endoftext|>", "日本", "\0", " "]
    odd = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    want = [len(x) for x in Tokenizer.from_file(path).encode_batch(odd, add_special_tokens=False)]
    assert TokenCounter(path).count(odd).tolist() == want
    got = count_tokens(docs, path).where("doc_id = 3").first()
    assert got.n_bytes == len(texts[3].encode())
    assert count_tokens(nothing, path).count() == 0


def test_quality_is_learned_for_held_out_texts(spark, data_root):
    r = queries.document_quality(spark, os.path.join(data_root, "sf0.01")).join(
        queries.table(spark, os.path.join(data_root, "sf0.01"), "labels"), "doc_id"
    ).where("held_out and quality is not null").collect()
    assert sum(x.predicted == x.quality for x in r) >= 0.95 * len(r)


def test_quality_without_labels_is_even(docs, spark, nothing):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(nothing, none).count() == 0


def test_the_id_filter_tells_ids_apart_that_differ_only_in_high_bits(spark):
    ids = np.arange(200, dtype=np.int64) << 26
    table = slot_filter(spark.createDataFrame([(int(ids[7]),), (None,)], "key long"), "key")
    assert ids[may_hold(table.value, ids)].tolist() == [ids[7]]


def test_words_before_a_stop_have_the_library_s_tokens():
    path = queries.tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for word in ("İ?", "Aİ.", "word.", "Größe!", "слово,", "i̇?"):
        assert np.frombuffer(word_tokens(path).ids(word), dtype="<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_repeated_rows_clashing_columns_and_no_rows_at_all(spark):
    docs = spark.createDataFrame([(1, "same line\nx", 5), (2, "Same  line!", 6), (2, "Same  line!", 6)], "doc_id long, text string, doc long")
    assert sorted(tuple(r) for r in drop_repeated_lines(docs).collect()) == [(1, "same line\nx", 5, 0), (2, "", 6, 1), (2, "", 6, 1)]
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


@pytest.mark.parametrize("find", [near_duplicates, repeated_lines])
def test_steps_leave_no_shuffle_files_behind(spark, find):
    texts = [(i, f"one two three four five six seven eight nine ten number {i // 2}") for i in range(40)]
    before = shuffle_files(spark)
    found = find(spark.createDataFrame(texts, "doc_id long, text string"))
    end = time.monotonic() + 10  # files are deleted in the background
    while (left := shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.1)
    assert not left and found.count()
