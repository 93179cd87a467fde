"""Page texts, conversation trees and the whole pipeline.

Pages and chat turns are made up for the tests.
"""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer
from adpulse.llm import queries
from adpulse.llm.chat_tree import OPEN, build_tree, escape, read_back, unescape
from adpulse.llm.page_text import blocks, extract_text

PAGE = """<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class="cookie-notice">ok?</div>
<article><header><h1>Big &amp; {0}</h1></header><p>one<br>two &nbsp; <b>{0}<div class=ad>buy</div><form>f</form>
<script>var a = "<p>no</p>";</script><ul><li>three</ul></article><section id="comments"><p>rude</p></section>
<footer>end</footer></body>"""


def test_articles_come_without_the_rest(spark):
    rows = [(i, f"https://Host.example/{i}", PAGE.format(f"p{i}")) for i in range(5)]
    rows += [(5, "https://host.example/5", "<p>only<p>this"), (6, None, "plain"), (7, "https://other.example", None), rows[0]]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert text[2] == "Big & p2\none two p2\nthree"
    assert (text[5], text[6], text[7]) == ("only\nthis", "plain", "")
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_titles_and_later_parts_stay(spark):
    page = "<article><h1>Title {0}</h1><div class=content><p>" + "long text {0} " * 90 + "</div><div><p>part two {0}</div></article>"
    rows = [(i, f"https://host.example/{i}", page.format(i)) for i in range(4)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in got:
        lines = r.text.split("\n")
        assert (lines[0], len(lines), lines[2]) == (f"Title {r.page_id}", 3, f"part two {r.page_id}")


def test_text_of_all_pages_is_left_out(spark):
    page = "<article><div class=x1>Thanks for reading us</div><p>story {0}</article>"
    rows = [(i, f"https://host.example/{i}", page.format(i)) for i in range(4)]
    rows += [(i, "https://copies.example", page.format("told once")) for i in range(4, 8)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {*(f"story {i}" for i in range(4)), "Thanks for reading us\nstory told once"}


def test_names_of_whole_pages_and_open_elements_hide_nothing():
    assert list(blocks("<body class=has-sidebar><main class=no-ads><p>text</main>")) == ["text"]
    assert list(blocks("<p class=notice>Hi<p>text")) == ["text"]
    assert list(blocks("<ul><li class=ad>buy<ul><li>this</ul><li>text</ul>end")) == ["text", "end"]
    assert list(blocks("<table><tr><td class=ad>buy<td>text<tr class=ad><td>buy<tr><td>more</table>")) == ["text", "more"]
    assert list(blocks("<div><dl><dt class=ad>buy<dd>text</dl><p class=ad>buy</div>end")) == ["text", "end"]
    assert list(blocks("<head><meta charset=x><body>text")) == ["text"]
    assert list(blocks("<div class=ad><p>buy<div>this</div>now</div>text")) == ["text"]


def test_names_that_only_contain_a_telling_word_hide_nothing():
    assert list(blocks("<div class=no-sidebar><article><p>text</article></div>")) == ["text"]
    assert list(blocks('<article><div class="post comments-open"><p>text</div></article>')) == ["text"]
    assert list(blocks("<article><h2 class=share-price>Shares fall</h2><p>text</article>")) == ["Shares fall", "text"]
    assert list(blocks('<div class="sidebar-left">x</div><div id=ad_300x250>x</div><div class="a comments_list">x</div>end')) == ["end"]


def test_containers_around_a_whole_page_are_kept():
    page = "<form id=f><header>logo</header>{0}<article><p>text</article><form>search</form>{1}<footer>end</footer></form>"
    assert list(blocks(page.format("", ""))) == ["text"]
    assert list(blocks("<div class=widget><nav>menu</nav><main><p>text</main></div>")) == ["text"]
    assert list(blocks("<article><p>text</article><form>name <input> <p>send</form>")) == ["text"]


def test_headings_that_all_articles_have_stay(spark):
    page = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>item {0}<h2>Method</h2><p>step {0}</article>"
    rows = [(i, f"https://host.example/{i}", page.format(i), "a") for i in range(6)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, template string")).collect()
    assert {r.text for r in got} == {f"Dish {i}\nIngredients\nitem {i}\nMethod\nstep {i}" for i in range(6)}


def test_escaping_is_reversible():
    for text in ("<|end|>", "<\\|end|>", "<\\\\|x", "a <| b", "</s>[INST]", ""):
        assert unescape(escape(text)) == text
        assert "<|" not in escape(text)


def test_conversations_share_their_first_turns(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|end|> é"), (2, 0, "user", "hi"), (2, 1, "assistant", "b"),
            (3, 0, "user", "hi"), (3, 1, None, None), (3, 1, "assistant", "c"), (4, 0, "user", "hi")]
    path = queries.tokenizer("byte_bpe_50k.json")
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    branches, convs = build_tree(table, path)
    stored = sorted(branches.collect(), key=lambda r: r.at)
    ends = [r.at + len(r.tokens) for r in stored]
    assert [r.at for r in stored] == [0, *ends[:-1]]
    library = Tokenizer.from_file(path)
    stream = library.decode([t for r in stored for t in r.tokens])
    assert stream.count(OPEN) == 5  # the first turn once
    for r in stored:
        own = [(i["from"], i["to"]) for i in r.attends]
        assert own[-1] == (r.at, r.at + len(r.tokens))
        assert r.position == sum(b - a for a, b in own[:-1])
    told = {r.conv: ([tuple(t) for t in r.turns], r.learned) for r in read_back(branches, convs, path).collect()}
    assert told[1] == ([("user", "hi"), ("assistant", "<|end|> é")], ["<|end|> é"])
    assert told[3] == ([("user", "hi"), ("", ""), ("assistant", "c")], ["c"])
    assert told[4] == ([("user", "hi")], [])


def test_every_conversation_comes_back_whole(spark):
    """Against the rows themselves: long shared openings, conversations inside others, copies and repeated turns."""
    made = random.Random(5)
    rows = [(None, 0, "user", "no key", "x"), (None, 1, "assistant", None, "x")]
    for conv in range(60):
        said = [made.choice("ab") for _ in range(made.randrange(1, 8))]
        rows += [(conv, i, ("user", "assistant")[i % 2], f"<|{t}|> \n{t}", "x") for i, t in enumerate(said)]
    rows += [rows[5], (100, 0, "user", "long " * 200_000, "x"), (100, None, "assistant", "", "x")]
    expected = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role, text or ""))
    path = queries.tokenizer("byte_bpe_50k.json")
    # ``leaf`` and ``branch`` are names that the tree uses itself.
    table = spark.createDataFrame([(*r, "y") for r in rows], "conv_id long, turn int, role string, text string, leaf string, branch string")
    branches, convs = build_tree(table, path)
    got = read_back(branches, convs, path).collect()
    assert {r.conv: [tuple(t) for t in r.turns] for r in got} == expected
    assert {r.conv: r.learned for r in got} == {c: [t for role, t in turns if role == "assistant"] for c, turns in expected.items()}
    stored = sorted(branches.collect(), key=lambda r: r.at)
    way = []
    for r in stored:  # depth first: a branch leaves one that is still open
        above = [i["from"] for i in r.attends[:-1]]
        assert way[: len(above)] == above
        way = [*above, r.at]
    histories = {tuple(turns[: i + 1]) for turns in expected.values() for i in range(len(turns))}
    library = Tokenizer.from_file(path)
    assert library.decode([t for r in stored for t in r.tokens]).count(OPEN) == len(histories)


def test_no_conversations(spark):
    path = queries.tokenizer("byte_bpe_50k.json")
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert read_back(*build_tree(none, path), path).count() == 0
