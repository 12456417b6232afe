"""The stages from raw documents to packed sequences, on small tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

#: Columns that the operators inside the stages add too.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, score double, copies int, row string, size string, length long"
STAGES = dict(pipeline.STAGES)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents, some of them unfit, and labels for half of them."""
    pick = random.Random(11)
    words = ["river", "stone", "often", "under", "quiet", "maple", "stood", "while", "grown", "early", "north", "light", "water", "green", "field"]
    good = [" ".join(pick.choice(words) + pick.choice(["", "s", "ed", ","]) for _ in range(150)) + "." for _ in range(60)]
    # Made up for the test: shouted advertising.
    bad = [" ".join(pick.choice(["CHEAP!!", "DEALS!!", "CLICK##", "NOW$$", "PRIZE!!"]) + str(pick.randrange(1000)) for _ in range(80)) for _ in range(40)]
    texts = [*good, *bad, None, "", "too short", "again and " * 100, good[0]]
    rows = [(k, text, None if k % 9 == 0 else "en", [None, "a", "b"][k % 3], None, "x", None, 7, None, "y", 1) for k, text in enumerate(texts)]
    rows.append(rows[5])  # the same row twice
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(0, 100, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_good_documents_once_and_pack_them(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = []
    for name, stage in pipeline.STAGES[:4]:
        columns, docs = docs.columns, stage(spark, docs, tables)
        assert docs.columns == columns, name
        ids.append(sorted(row["doc_id"] for row in docs.collect()))
    rules, quality, near, mixed = ids
    assert rules == sorted([*range(100), 5, 104]) and quality == sorted([*range(60), 5, 104])
    assert near == sorted([*range(60), 5])
    assert set(mixed) <= set(near) and len(mixed) > 40
    packed = STAGES["packing"](spark, docs, tables).collect()
    assert {row["doc_id"] for row in packed} == set(mixed)


def test_run_returns_what_the_last_stage_makes(spark, tables):
    packed = pipeline.run(spark, tables)
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(packed.columns) and 0 < packed.count()


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_an_empty_table(spark, tables, name):
    assert STAGES[name](spark, spark.createDataFrame([], DOCS), tables).count() == 0
