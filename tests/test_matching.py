import random

import pytest
from pyspark.sql import functions as F

from cellforge.operators import matching as matching_operator
from cellforge.operators.matching import greedy_match
from cellforge.plans import matching as P
from cellforge.session import cut_lineage
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (P.tfidf_weights, P.TFIDF_WEIGHTS_SQL),
    (P.cosine_scores, P.COSINE_SCORES_SQL),
    (P.match_top_k, P.MATCH_TOP_K_SQL),
    (P.match_documents, P.MATCH_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, where):
    table_dir = request.getfixturevalue(where)
    assert_same_rows(job(spark, table_dir), duck_for(table_dir), sql)


def sequential_greedy(scores):
    """Reference walk: all pairs by rounded score desc, then left, then right."""
    order = sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0][0], kv[0][1]))
    used_l, used_r, out = set(), set(), {}
    for (l, r), s in order:
        if l not in used_l and r not in used_r:
            used_l.add(l), used_r.add(r)
            out[l] = r
    return out


@pytest.fixture(params=[0, 2000], ids=["in rounds", "in one task"])
def both_ways(request, monkeypatch):
    monkeypatch.setattr(matching_operator, "MOST_DOCS", request.param)


def _greedy(spark, matrix):
    n, m = len(matrix), len(matrix[0])
    scored = spark.createDataFrame(
        [(0, i, j, float(matrix[i][j])) for i in range(n) for j in range(m) if matrix[i][j] > 0],
        "g long, l long, r long, score double")
    lefts = spark.createDataFrame([(0, i) for i in range(n)], "g long, l long")
    rights = spark.createDataFrame([(0, j) for j in range(m)], "g long, r long")
    return {row.l: row.r for row in greedy_match(scored, lefts, rights, ["g"], "l", "r").collect()}


@pytest.mark.usefixtures("both_ways")
def test_greedy_not_optimal(spark):
    assert _greedy(spark, [[0.9, 0.8], [0.7, 0.1]]) == {0: 0, 1: 1}


@pytest.mark.usefixtures("both_ways")
def test_ties_pair_by_position(spark):
    assert _greedy(spark, [[0.5] * 4 for _ in range(4)]) == {i: i for i in range(4)}
    assert _greedy(spark, [[0.0] * 3 for _ in range(3)]) == {i: i for i in range(3)}


@pytest.mark.usefixtures("both_ways")
@pytest.mark.parametrize("seed", range(6))
def test_equals_sequential_greedy(spark, seed):
    rnd = random.Random(seed)
    n, m = rnd.randint(1, 9), rnd.randint(1, 9)
    levels = [0.0, 0.1, 0.25, 0.25, 0.5, 0.9, 1.0]          # many ties and zeros
    matrix = [[rnd.choice(levels) for _ in range(m)] for _ in range(n)]
    full = {(i, j): matrix[i][j] for i in range(n) for j in range(m)}
    assert _greedy(spark, matrix) == sequential_greedy(full)


@pytest.mark.usefixtures("both_ways")
def test_many_copies_match_in_few_rounds(spark, monkeypatch):
    # Made-up texts: 300 copies of two texts per side in mixed order, and texts that share some of their terms.
    texts = {"left": ["red apple", "apple red", "green pear"] * 100 + ["blue plum"], "right": ["green pear", "red apple", "apple, red"] * 100 + ["blue fig"]}
    docs = spark.createDataFrame([(1, side, i, t) for side in texts for i, t in enumerate(texts[side])],
                                 "batch_id long, side string, position long, text string")
    saved = []
    monkeypatch.setattr(matching_operator, "cut_lineage", lambda df: saved.append(1) or cut_lineage(df))
    got = {r.left_position: r.right_position for r in P.match(docs).collect()}
    scores = {(r.left_position, r.right_position): r.score for r in P.all_pair_scores(docs, P.batch_weights(docs)).collect()}
    assert got == sequential_greedy(scores)
    assert len(saved) < 12


@pytest.mark.usefixtures("both_ways")
def test_different_documents_that_all_tie_match_in_few_rounds(spark, monkeypatch):
    n = 500
    ids = spark.range(n).select(F.lit(0).alias("g"), F.col("id").alias("l"))
    other = spark.range(n).select(F.lit(0).alias("g"), (F.col("id") * 7 % n).alias("r"))
    # Even ids tie with even ones and odd ids with odd ones, at another score.
    scored = ids.join(other, "g").where("l % 2 = r % 2").withColumn("score", F.expr("IF(l % 2 = 0, 0.5, 0.25)"))
    saved = []
    monkeypatch.setattr(matching_operator, "cut_lineage", lambda df: saved.append(1) or cut_lineage(df))
    assert {row.l: row.r for row in greedy_match(scored, ids, other, ["g"], "l", "r").collect()} == {i: i for i in range(n)}
    assert len(saved) < 12


@pytest.mark.usefixtures("both_ways")
@pytest.mark.parametrize("seed", range(4))
def test_copies_and_ties_equal_the_sequential_walk(spark, seed):
    rnd = random.Random(seed)
    kinds = {side: [rnd.randrange(6) for _ in range(14)] for side in "lr"}
    score = {(a, b): rnd.choice([0.0, 0.3, 0.3, 0.3, 0.6]) for a in range(6) for b in range(6)}
    first = {side: [kinds[side].index(kind) for kind in kinds[side]] for side in "lr"}
    docs = {side: spark.createDataFrame([(0, i, like) for i, like in enumerate(first[side])], f"g long, {side} long, like long") for side in "lr"}
    pairs = [(0, i, j, score[kinds["l"][i], kinds["r"][j]]) for i in sorted(set(first["l"])) for j in sorted(set(first["r"]))]
    scored = spark.createDataFrame([p for p in pairs if p[3] > 0] or [(0, 0, 0, 0.0)], "g long, l long, r long, score double")
    full = {(i, j): score[a, b] for i, a in enumerate(kinds["l"]) for j, b in enumerate(kinds["r"])}
    got = {row.l: row.r for row in greedy_match(scored, docs["l"], docs["r"], ["g"], "l", "r").collect()}
    assert got == sequential_greedy(full)


def test_hashed_matching_within_bounds(spark, sf01):
    exact = {(r.batch_id, r.left_position): (r.right_position, r.score)
             for r in P.match_documents(spark, sf01).collect()}
    hashed = {(r.batch_id, r.left_position): (r.right_position, r.score)
              for r in P.hashed_match_documents(spark, sf01).collect()}
    assert exact.keys() == hashed.keys()
    for batch in {b for b, _ in exact}:
        keys = [k for k in exact if k[0] == batch]
        if len(keys) >= 20:
            total_exact = sum(exact[k][1] for k in keys)
            total_hashed = sum(hashed[k][1] for k in keys)
            assert total_hashed >= 0.99 * total_exact
            same = sum(exact[k][0] == hashed[k][0] for k in keys)
            assert same >= 0.98 * len(keys)


def test_weights_have_unit_length(spark, sf01):
    w = P.tfidf_weights(spark, sf01)
    norms = w.groupBy("batch_id", "side", "position").agg(F.sum(F.col("weight") ** 2).alias("n"))
    assert norms.where(F.abs(F.col("n") - 1.0) > 1e-9).count() == 0


def test_quality_by_batch_sums_up_the_matches(spark, sf001):
    from cellforge.plans import matching

    rows = {r["batch_id"]: r for r in matching.match_quality_by_batch(spark, sf001).collect()}
    scores = {}
    for r in matching.match_documents(spark, sf001).collect():
        scores.setdefault(r["batch_id"], []).append(r["score"])
    assert set(scores) <= set(rows)
    for batch, row in rows.items():
        found = scores.get(batch, [])
        assert row["pairs"] == len(found) and row["zero_pairs"] == found.count(0.0)
        assert not found or (row["min_score"] == min(found) and abs(row["mean_score"] - sum(found) / len(found)) < 1e-9)


@pytest.mark.parametrize("job", [P.match_documents, P.hashed_match_documents, P.match_quality_by_batch])
def test_pairs_of_small_batches_need_no_rounds(spark, sf001, monkeypatch, job):
    monkeypatch.setattr(matching_operator, "_best_choices", lambda *args: pytest.fail("pairs are shuffled in rounds"))
    assert job(spark, sf001).count() > 0


def test_small_and_large_groups_together(spark, monkeypatch):
    monkeypatch.setattr(matching_operator, "MOST_DOCS", 3)
    # Made-up texts; the second batch is too large for one task, the third has one side only.
    sizes = {1: (3, 2), 2: (5, 4), 3: (2, 0)}
    docs = spark.createDataFrame([(batch, side, i, f"word{i % 3} word{i * batch % 4}") for batch, n in sizes.items()
                                  for side, count in zip(("left", "right"), n) for i in range(count)],
                                 "batch_id long, side string, position long, text string")
    scores = {}
    for r in P.all_pair_scores(docs, P.batch_weights(docs)).collect():
        scores.setdefault(r.batch_id, {})[r.left_position, r.right_position] = r.score
    got = {}
    for r in P.match(docs).collect():
        got.setdefault(r.batch_id, {})[r.left_position] = r.right_position
    assert got == {batch: sequential_greedy(pairs) for batch, pairs in scores.items()} and got.keys() == {1, 2}
