import datetime as dt

import pytest

from cellforge.operators import cells as C
from cellforge.plans import cells as P
from cellforge.sources import cell_store
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (P.cell_snapshot, P.CELL_SNAPSHOT_SQL),
    (P.pivot_post_cells, P.PIVOT_POST_CELLS_SQL),
    (P.read_post_messages, P.READ_POST_MESSAGES_SQL),
    (P.posts_to_annotate, P.POSTS_TO_ANNOTATE_SQL),
    (P.row_qualifiers, P.ROW_QUALIFIERS_SQL),
    (P.count_rows, P.COUNT_ROWS_SQL),
    (P.first_rows, P.FIRST_ROWS_SQL),
    (P.backfill_category_cells, P.BACKFILL_CATEGORY_CELLS_SQL),
    (P.upsert_cells, P.UPSERT_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, where):
    table_dir = request.getfixturevalue(where)
    assert_same_rows(job(spark, table_dir), duck_for(table_dir), sql)


def _cells(spark, rows):
    return spark.createDataFrame(rows, cell_store.CELL_SCHEMA)


T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_newest_version_wins(spark):
    rows = [
        ("r1", "p", "message", T0, 1, "old"),
        ("r1", "p", "message", T0 + dt.timedelta(days=1), 0, "new"),
        ("r1", "p", "message", T0 + dt.timedelta(days=1), 0, "new"),   # exact repeat
        ("r1", "p", "lang", T0, 5, "en"),
        ("r1", "p", "lang", T0, 7, "EN"),                              # equal ts: higher seq
        ("r2", "p", "message", T0, 0, "hi"),
        ("r2", "p", "message", T0 + dt.timedelta(days=2), 0, None),    # newest null
        ("r3", "p", "author", T0, 0, "a"),                             # no message
    ]
    snap = {(r.row_key, r.qualifier): r.value for r in C.cell_snapshot(_cells(spark, rows)).collect()}
    assert snap[("r1", "message")] == "new"
    assert snap[("r1", "lang")] == "EN"
    assert snap[("r2", "message")] is None
    msgs = {r.row_key: r.message for r in C.read_post_messages(_cells(spark, rows)).collect()}
    assert msgs == {"r1": "new", "r2": None, "r3": None}
    assert {r.row_key for r in C.posts_to_annotate(_cells(spark, rows)).collect()} == {"r1"}


def test_snapshot_is_order_free_and_idempotent(spark):
    rows = [("k", "p", "q", T0 + dt.timedelta(seconds=i % 5), i, str(i)) for i in range(40)]
    a = C.cell_snapshot(_cells(spark, rows)).collect()
    b = C.cell_snapshot(_cells(spark, list(reversed(rows))).repartition(7)).collect()
    again = C.cell_snapshot(C.cell_snapshot(_cells(spark, rows))).collect()
    assert a == b == again
    assert a[0].value == "39"


def test_skip_processed(spark):
    rows = [
        ("a", "p", "message", T0, 0, "x"), ("a", "f", "is_processed", T0, 0, "1"),
        ("b", "p", "message", T0, 0, ""), ("b", "f", "is_processed", T0, 0, "0"),
        ("c", "p", "message", T0, 0, " "),
    ]
    keys = {r.row_key for r in C.posts_to_annotate(_cells(spark, rows), skip_processed=True).collect()}
    assert keys == {"b", "c"}


def test_upsert_replaces_only_written_cells(spark, tmp_dir):
    stored = _cells(spark, [("a", "p", "x", T0, 0, "1"), ("a", "p", "y", T0, 0, "2")])
    batch = _cells(spark, [("a", "p", "x", T0 + dt.timedelta(days=1), 0, "3"),
                           ("a", "p", "y", T0 - dt.timedelta(days=1), 0, "late")])
    once = C.merge_versions(stored, batch)
    twice = C.merge_versions(once, batch)
    got = {r.qualifier: r.value for r in twice.collect()}
    assert got == {"x": "3", "y": "2"}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_committed_versions(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    assert cell_store.read_latest(spark, path, cell_store.CELL_SCHEMA).count() == 0
    v0 = _cells(spark, [("a", "p", "x", T0, 0, "1")])
    v1 = _cells(spark, [("a", "p", "x", T0, 0, "2"), ("b", "p", "x", T0, 0, "3")])
    assert cell_store.commit(v0, path, 0)
    assert cell_store.commit(v1, path, 1)
    assert not cell_store.commit(v0, path, 1)          # replay of a committed version
    assert cell_store.read_latest(spark, path, cell_store.CELL_SCHEMA).count() == 2
    assert cell_store.read_all_committed(spark, path, cell_store.CELL_SCHEMA).count() == 3


def test_approx_counts_close_to_exact(spark, sf01):
    approx = {r.family: r for r in P.approx_row_key_count(spark, sf01).collect()}
    exact = {r.family: r for r in P.count_rows(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for fam, r in exact.items():
        assert abs(approx[fam].approx_row_keys - r.row_keys) <= 0.02 * r.row_keys
        assert abs(approx[fam].approx_cells - r.cells) <= 0.02 * r.cells


def test_tables_of_any_name_are_kept_apart(spark, tmp_dir):
    names = ["a/b", "_a", "__a", "a", "__HIVE_DEFAULT_PARTITION__", "x=1 %"]
    cells = spark.createDataFrame([(name, f"r{k}", "p", "q", dt.datetime(2025, 1, 1), k, "v") for k, name in enumerate(names)],
                                  "target_table string, row_key string, family string, qualifier string, ts timestamp, seq long, value string")
    cell_store.write_by_target_table(cells, f"{tmp_dir}/tables")
    found = cell_store.read_target_tables(spark, f"{tmp_dir}/tables")
    assert {(row["target_table"], row["row_key"]) for row in found.collect()} == {(name, f"r{k}") for k, name in enumerate(names)}
    assert [row["row_key"] for row in found.where("target_table = '__a'").collect()] == ["r2"]
