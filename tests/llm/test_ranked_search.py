"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cellforge.llm import ranked_search

DOCS = "doc_id long, text string, score string, rank string, item_id string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    counts = [Counter(terms(text)) for _, text in docs]
    lengths = [count.total() for count in counts]
    n, total = sum(length > 0 for length in lengths), sum(lengths)
    holding = Counter(term for count in counts for term in count)
    found = []
    for item, text in queries:
        scored = []
        for (key, _), count, length in zip(docs, counts, lengths):
            score = 0
            for term in terms(text):
                if count[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                    score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 12 * (75 + 25 * length * n // total)))
            if score:
                scored.append((-score, key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_search_matches_all_scores(spark):
    pick = random.Random(7)
    words = [f"w{k}" for k in range(60)] + ["Été", "été", "x-1", "_", "A"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(pick.choices(words, weights, k=pick.choice([0, 3, 30, 200])))) for k in range(900)]
    docs += [(2000 + k, docs[5][1]) for k in range(40)] + [(3000, None), (3001, "w1 " * 20_000), (3002, "--")]
    queries = [(k, " ".join(pick.choices(words, k=12))) for k in range(15)] + [(50, None), (51, "nowhere"), (52, docs[5][1]), (53, "w1 w1 W1"), (-1, "")]
    table = spark.createDataFrame([(*doc, None, None, None) for doc in docs], DOCS).repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id int, text string")
    found = ranked_search.search(table, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and sorted(map(tuple, found.collect())) == plain_search(docs, queries, 20)


def test_search_of_nothing(spark):
    docs, asked = spark.createDataFrame([(1, "a", None, None, None), (None, "a b", None, None, None), (2, "c", None, None, None)], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [row["doc_id"] for row in ranked_search.search(docs, asked).orderBy("rank").collect()] == [1, None]
    assert ranked_search.search(docs.limit(0), asked).count() == 0 == ranked_search.search(docs, asked.limit(0)).count()


def test_queries_are_read_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 3)
    docs, queries = [(k, f"a{k} b c{k % 3}") for k in range(9)], [(1, "a1 b"), (2, "c"), (3, "c1"), (4, "b")]
    found = ranked_search.search(spark.createDataFrame([(*doc, None, None, None) for doc in docs], DOCS), spark.createDataFrame(queries, "item_id long, text string"), top=2)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 2)


def test_block_bounds_reject_blocks_before_they_are_decoded():
    n = 4 * ranked_search.BLOCK
    scorer, decoded = ranked_search.Scorer(n, 10 * n), []
    blocks = np.array([(0, 0, 1, 9, 10)] + [(1, k, 1 + (k + 1) * ranked_search.BLOCK, 1, 10) for k in range(4)], ranked_search.BLOCKS)
    row = {"keys": np.arange(n).astype("<i8"), "lengths": np.full(n, 10, "<i8"), "blocks": blocks,
           "places": np.append(3, np.tile(np.arange(ranked_search.BLOCK), 4)).astype(np.uint8), "counts": np.append(9, np.ones(n)).astype("<u4")}
    shard = ranked_search.Shard(row, scorer)
    read = shard.postings
    shard.postings = lambda term, wanted=None: decoded.append((term, wanted)) or read(term, wanted)
    found, _ = ranked_search.candidates(shard, [(0, 1000, 900_000_000), (1, 1, 500_000)], 800_000_000)
    assert found.tolist() == [3] and decoded[0] == (0, None) and decoded[1][1].tolist() == [0]
    assert isinstance(ranked_search.terms_of(pa.array(["a"]))[0], pa.Array)
