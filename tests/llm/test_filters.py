"""Licence scan, repetition rules, page text and quality classifier."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cellforge.llm import licenses, main_text, neighbours, repetition

DOCS = "doc_id long, text string, kept string, score string, license string, n_chars long"


def longest_repeats(words: list[str]) -> list[int]:
    found = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            found[i] = max(found[i], n)
    return [n if n >= 5 else 0 for n in found]


def test_repeat_lengths_match_brute_force():
    for seed in range(60):
        pick = random.Random(seed)
        texts = [[str(pick.randrange(pick.choice([1, 2, 5]))) for _ in range(pick.randrange(30))] for _ in range(3)]
        texts = [words + words[: pick.randrange(len(words) + 1)] for words in texts]
        codes = np.array([int(word) for words in texts for word in words], np.int64)
        offsets = np.cumsum([0] + [len(words) for words in texts])
        assert repetition.repeat_lengths(codes, offsets).tolist() == [n for words in texts for n in longest_repeats(words)]


def test_repetition_rules_on_odd_rows(spark):
    good = " ".join(f"word{k}" for k in range(40))
    rows = [(1, good, "x", "y", "z", 0), (2, None, None, None, None, None), (3, "", "x", None, None, 1), (4, "Day " * 50, "", "", "", 2),
            (5, f"{good}\n{good}", None, None, None, None), (1, good, "x", "y", "z", 0), (None, good + " #*$", None, None, None, None)]
    found = repetition.apply_repetition_rules(spark.createDataFrame(rows, DOCS), keep_text=True).collect()
    assert sorted((row["doc_id"] or 0, row["kept"]) for row in found) == [(0, True), (1, True), (1, True), (2, False), (3, False), (4, False), (5, False)]
    by_id = {row["doc_id"]: row for row in found}
    assert (by_id[5]["n_words"], by_id[5]["n_dup_lines"], by_id[5]["n_repeat_words"], by_id[5]["longest_repeat"]) == (80, 1, 80, 40)
    assert by_id[None]["n_symbols"] == 3 and by_id[None]["text"].endswith("#*$") and by_id[1]["score"] == "y"
    assert repetition.apply_repetition_rules(spark.createDataFrame([], DOCS)).count() == 0


def test_one_long_repeat_is_enough_to_reject_a_text(spark):
    words = [f"word{k}" for k in range(1000)]
    texts = [words, words + words[:90], words + words[:40], [*words, *["x" * 300] * 5, *words[500:505], *["x" * 300] * 5], words * 2]
    rows = [(k, " ".join(text), *[None] * 4) for k, text in enumerate(texts)]
    found = repetition.apply_repetition_rules(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    assert [(row["base_failed"], row["kept"]) for row in found] == [(False, True), (False, False), (False, True), (False, False), (True, False)]


def test_licenses_are_found_in_place(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    before = "Élan vital the under of. "
    rows = [(1, f"{before}{notice} More text the end.", *[None] * 4), (2, None, *[None] * 4), (3, "", *[None] * 4), (4, before * 2000, *[None] * 4),
            (5, f"{notice} {notice}", *[None] * 4), (6, "Released under the licence of nobody in particular", *[None] * 4)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, DOCS)).orderBy("doc_id", "start").collect()
    assert [(row["doc_id"], row["license"], row["start"]) for row in found] == [(1, "Apache-2.0", len(before)), (5, "Apache-2.0", 0), (5, "Apache-2.0", len(notice) + 1)]
    assert found[0]["passage"] == notice.removesuffix(".") and found[0]["coverage"] == 1.0


GNU = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
       "Foundation; either version {} of the License, or (at your option) any later version. It comes without any warranty.")


@pytest.mark.parametrize(("text", "want"), [
    ("Licensed under the BSD License.", []), ("Licensed under the terms of this license.", []), ("Released under the GPL license.", []),
    ("Licensed under the BSD License. Licensed under the MIT License.", [("MIT", 32)]), ("Licensed under the terms of the MIT license.", [("MIT", 0)]),
    (GNU.format("program", "General Public License", "2"), [("GPL-2.0", 0)]), (GNU.format("program", "General Public License", "3"), [("GPL-3.0", 0)]),
    (GNU.format("library", "Lesser General Public License", "2.1"), [("LGPL-2.1", 0)]), (GNU.format("library", "Library General Public License", "2"), [("LGPL-2.0", 0)]),
    (GNU.format("program", "Affero General Public License", "3"), [("AGPL-3.0", 0)]), (GNU.format("program", "Nobody General Public License", "3"), []),
    ("Licensed under CC BY 3.0.", [("CC-BY-3.0", 0)]), ("Licensed under CC BY-NC-SA 4.0. 3 more", [("CC-BY-NC-SA-4.0", 0)]), ("Licensed under CC BY 9.0", []),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", [("CC-BY-SA-3.0", 0)]),
    ("Licensed under the Apache License, Version 1.1.", []), ("Licensed under the GPLv2", [("GPL-2.0", 0)]), ("Licensed under the 3-Clause BSD License", [("BSD-3-Clause", 0)])])
def test_licenses_are_told_apart_by_name_and_version(spark, text, want):
    found = licenses.scan_licenses(spark.createDataFrame([(1, text, *[None] * 4)], DOCS)).orderBy("start").collect()
    assert [(row["license"], row["start"]) for row in found] == want


def test_every_wording_is_found_as_its_own_licence(spark):
    texts = [wording.replace("*", "") for _, wording in licenses.NOTICES]
    found = licenses.scan_licenses(spark.createDataFrame([(k, text, *[None] * 4) for k, text in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    assert [row["license"] for row in found] == [name for name, _ in licenses.NOTICES]


@pytest.mark.parametrize("values", [[], [3], [3, 1, 2, 5, 4], [2, 2, 2], list(range(9, 0, -1))])
def test_longest_increasing(values):
    chosen = [values[k] for k in licenses.longest_increasing(values)]
    best = max((sum(1 for _ in s) for s in subsets(values) if all(a < b for a, b in zip(s, s[1:]))), default=0)
    assert chosen == sorted(set(chosen)) and len(chosen) == best


def subsets(values):
    return [[v for k, v in enumerate(values) if mask >> k & 1] for mask in range(1 << len(values))]


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>"</script></head><body><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies so that this page works as well as it can for you.</div>%s
<div class="comments"><p>I liked reading this article a lot, and wrote this long comment on it.</p></div><footer>&copy; all of us</footer></body></html>"""
BODY = "<h1>A&amp;B</h1><p>Running text that goes on\n for   a while, and then <b>goes on</b> some more.<p>Short.</p><p>A last paragraph, again with more running text than a menu.</p>"


@pytest.mark.parametrize("holder", ["<article>%s</article>", '<div id="content">%s</div>', "<main><section>%s</section></main>"])
def test_main_text_leaves_out_all_else(holder):
    want = "A&B\nRunning text that goes on for a while, and then goes on some more.\nShort.\nA last paragraph, again with more running text than a menu."
    assert main_text.main_text(PAGE % (holder % BODY)) == want


@pytest.mark.parametrize("holder", ["<article>%s</article>", '<div id="content">%s</div>', "<main><section>%s</section></main>"])
def test_main_text_leaves_out_links_and_adverts_within_an_article(holder):
    # Made up for the test: a menu, an advert and a list of links that no class names.
    prose = "<p>Running text that goes on for a while, with <a href=x>a link</a> in it, and then goes on some more.</p>"
    menu = "<ul><li><a href=a>Home</a></li><li><a href=b>News of the day</a></li><li><a href=c>About</a></li></ul>"
    body = f"<h1><a href=x>Title</a></h1>{menu}{prose}<p>Short.</p><div><a href=y>Buy one now</a></div>{prose}<ul><li>One</li><li>Two</li></ul>{prose}<p>End.</p><h3>More</h3>{menu}<div>Buy two</div>"
    text = "Running text that goes on for a while, with a link in it, and then goes on some more."
    assert main_text.main_text(PAGE % (holder % body)).split("\n") == ["Title", text, "Short.", text, "One", "Two", text, "End."]


@pytest.mark.parametrize("between", ["<div>Photo: A. Body</div>", "<p><a href=x>See also: news of the day</a></p><p><a href=y>More news</a></p>", "<div><a href=x>Buy one now</a></div>"])
def test_main_text_goes_on_after_something_else(between):
    # Made up for the test: captions, links and adverts ahead of short closing paragraphs.
    prose = "<p>Running text that goes on for a while, and then goes on some more, as articles do when they are long.</p>"
    lines = main_text.main_text(PAGE % f"<article><h1>Title</h1>{prose * 3}{between}<p>In short.</p><p>The end.</p></article>").split("\n")
    assert lines[0] == "Title" and lines[-2:] == ["In short.", "The end."] and len(lines) == 6


def test_deeply_nested_elements():
    # The outermost lines may fall outside the region that the ratios choose.
    assert main_text.main_text("<div>x " * 50_000 + "</div></b>" * 50_000).count("x") > 49_990


def test_main_text_keeps_short_lines_beside_a_very_long_one():
    lines = ["Title", "x" * 30, "long words " * 3000 + "end", *["Yes.", "No."] * 9, "A closing line of usual length, in a block of its own."]
    for name in ("p", "div"):
        assert main_text.main_text(PAGE % f"<article>{''.join(f'<{name}>{line}</{name}>' for line in lines)}</article>").split("\n") == lines


def test_main_text_of_odd_pages(spark):
    rows = [(1, None, "old", 5), (2, "", None, None), (3, "<p>cut off <b>he", None, None), (3, "<p>cut off <b>he", None, None), (4, "<script>only", None, None)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string, n_chars long")).orderBy("page_id").collect()
    assert [(row["text"], row["n_chars"]) for row in found] == [("", 0), ("", 0), ("cut off he", 10), ("cut off he", 10), ("", 0)]


def test_classifier_on_unseen_documents(spark):
    pick = random.Random(5)
    plain = [" ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(60)]
    # Made up for the test: shouting, and words with marks.
    bad = [text.upper().replace(" ", "!! ") if k % 4 < 2 else text.replace(" ", "### ") for k, text in enumerate(plain)]
    rows = [(k, text, None, None, None, None) for k, text in enumerate([*plain, *bad, None, ""])]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(0, 120, 2)] + [(7, None), (None, 1)], "doc_id long, quality int")
    scores = {row["doc_id"]: row for row in neighbours.score_quality(docs, neighbours.train_neighbours(docs, labels, "quality", neighbours=5)).collect()}
    assert all(scores[k]["predicted"] == int(k < 60) for k in range(120)) and 0 <= scores[120]["score"] == scores[121]["score"] <= 1
    untrained = neighbours.train_neighbours(docs, labels.limit(0), "quality")
    assert {row["score"] for row in neighbours.score_quality(docs, untrained).collect()} == {0.5}
    assert re.match("doc_id", ",".join(neighbours.score_quality(docs.limit(0), untrained).columns))


def test_classifier_tells_texts_apart_by_their_words(spark):
    # Made up for the test: prose and advertising in the same spelling and punctuation.
    pick = random.Random(8)
    words = [["river", "stone", "often", "under", "quiet", "maple", "stood", "while", "grown", "early"], ["cheap", "deals", "offer", "today", "click", "money", "bonus", "order", "prize", "lucky"]]
    texts = [" ".join(pick.choices(words[k % 2], k=40)) + "." for k in range(120)]
    docs = spark.createDataFrame([(k, text, None, None, None, None) for k, text in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(60)], "doc_id long, quality int")
    found = neighbours.score_quality(docs, neighbours.train_neighbours(docs, labels, "quality", neighbours=5)).collect()
    assert all(row["predicted"] == 1 - row["doc_id"] % 2 for row in found)
    capitals = neighbours.term_counts(pa.array(["ÉÖЖ", "éöж"]))
    assert (capitals[0, :neighbours.N_STYLE] != capitals[1, :neighbours.N_STYLE]).any()
