"""Documents are compared in blocks; their pairs are not shuffled to be scored."""

from cellforge.plans import matching
from tests.test_annotation_cost import plan_of


def test_all_pairs_need_no_join(spark, sf001):
    assert "Join" not in plan_of(matching.cosine_scores(spark, sf001)).split("FlatMapGroupsInPandas")[0]
    assert "FlatMapGroupsInPandas" in plan_of(matching.cosine_scores(spark, sf001))


def test_blocks_give_all_pairs(spark):
    # Made-up weights: four documents a side, the last of each without a term.
    rows = [(1, side, p, f"t{p % 2}", 1.0) for side in ("left", "right") for p in range(3)]
    rows += [(1, side, 3, None, 0.0) for side in ("left", "right")]
    weights = spark.createDataFrame(rows, "batch_id long, side string, position long, term string, weight double")
    want = {(a, b): float(a < 3 and b < 3 and a % 2 == b % 2) for a in range(4) for b in range(4)}
    for size in (1, 2, 500):
        got = [((r[1], r[2]), r[3]) for r in matching.positive_scores(weights, block_size=size, zeros=True).collect()]
        assert len(got) == 16 and dict(got) == want
        shared = matching.positive_scores(weights, block_size=size).collect()
        assert sorted((r[1], r[2]) for r in shared) == sorted(pair for pair, score in want.items() if score)
    best = matching.positive_scores(weights, best=1).collect()
    assert sorted((r[1], r[2]) for r in best) == [(0, 0), (1, 1), (2, 0)]
