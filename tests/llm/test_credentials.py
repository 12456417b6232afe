"""Secret scan. All credentials in this file are made up for the test."""

from __future__ import annotations

import os
import random
import string

import pytest

from cellforge.llm import credentials

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
KEY, HEX = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2


def cheapest_cut(value: str, words: dict[str, int], longest: int) -> float:
    """The least cost over all cuts, from each position to the end."""
    cost = [0.0] * (len(value) + 1)
    for at in reversed(range(len(value))):
        cost[at] = min(more + cost[end] for end, more in credentials.segments(value, at, words, longest))
    return cost[0]


def test_guess_cost_is_that_of_the_cheapest_cut():
    words, pick = credentials.ranked_words(RANKS), random.Random(3)
    parts = ["summer", "2019", "aaaa", "qwerty", "x", "7", "$", "É", "Dragon", "12-05-1999", "abab", "p4ss"]
    for _ in range(150):
        value = "".join(pick.choices(parts, k=pick.randrange(5))) + "".join(pick.choices(string.printable, k=pick.randrange(4)))
        cost = credentials.guess_cost(value, words)
        assert cost == pytest.approx(cheapest_cut(value, words, 64)) and credentials.guess_cost(value, words, 5.0) == pytest.approx(min(cost, 5.0))


@pytest.mark.parametrize(("value", "hard"), [("changeme", False), ("wonderful", False), ("P@ssw0rd", False), ("2019-04-05", False), ("qwertyuiop", False), ("abcabcabcabc", False),
                                             ("z" * 100_000, False), ("Tr0ub4dor&3", True), ("x7$Kp!9vQz", True), ("fjw8301kqpz", True)])
def test_values_that_are_hard_to_guess(value, hard):
    found = credentials.find_secrets(f'db pwd: "{value}" and more', credentials.ranked_words(RANKS), 10.0)
    assert found == ([(9, 3, 9 + len(value))] if hard else [])


@pytest.mark.parametrize(("text", "want"), [
    ("token=ab secret : 'abcdef'", [("assign", 9, 25)]), ("secret=token:abcdefgh", []), ("PASSWORD = x.y-z/+", [("assign", 0, 18)]), ("api-key=abcdef", []),
    ("ſecret=abcdef toKen=abcdef", []), (f"É {KEY} {HEX}", [("access", 2, 22), ("hex", 23, 55)]), (KEY[:-1] + " " + HEX[:23], []),
    (f"token = \"{HEX}\"", [("assign", 0, 41), ("hex", 9, 41)]), ("https://me:gK3!xw9Zq2@host/x", [("guess", 11, 21)]), ("password is hunter", []),
    ("password=" + "v1" * 50_000, [("assign", 0, 100_009)])])
def test_patterns_and_context(text, want):
    found = credentials.find_secrets(text, credentials.ranked_words(RANKS), 10.0)
    assert [(credentials.KINDS[kind], start, end) for start, kind, end in found] == want


def test_scan_of_odd_rows(spark):
    rows = [(1, None, "old", 1), (2, "", None, None), (3, f"see {KEY}", None, None), (3, f"see {KEY}", None, None), (None, "É passwd=sesame1", None, None), (5, "no such thing " * 50_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string, kind long")
    found = credentials.scan_secrets(docs, RANKS)
    assert found.columns == ["doc_id", "kind", "secrets"] and credentials.scan_secrets(docs.limit(0), RANKS).count() == 0
    assert sorted((row["doc_id"] or 0, [tuple(one) for one in row["secrets"]]) for row in found.collect()) == [
        (0, [("assign", 2, 16)]), (1, []), (2, []), (3, [("access", 4, 24)]), (3, [("access", 4, 24)]), (5, [])]
