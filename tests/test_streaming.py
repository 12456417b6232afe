"""Streams over small files cut from the odd tables: results equal the batch jobs,
whatever the batch boundaries, and a restart resumes without loss or repeats."""

import os

import duckdb
import pytest
from cellforge.operators import cells as C
from cellforge.sources.tables import read_table
from cellforge.streaming import cells as SC


def _cut(table_path, out_dir, order_by, parts, repeat_first=False):
    """Write the table as ``parts`` files in ``order_by`` order (optionally repeating the first rows)."""
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    n = con.execute(f"SELECT count(*) FROM '{table_path}'").fetchone()[0]
    size = -(-n // parts)
    for k in range(parts):
        con.execute(f"""COPY (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS rn
                        FROM '{table_path}') WHERE rn > {k * size} AND rn <= {(k + 1) * size}
                        ORDER BY rn) TO '{out_dir}/part-{k}.parquet' (FORMAT parquet)""")
    if repeat_first:
        con.execute(f"""COPY (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS rn
                        FROM '{table_path}') WHERE rn <= 5) TO '{out_dir}/part-{parts}.parquet' (FORMAT parquet)""")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _stage(src, files):
    """Expose only the first ``files`` parts to the stream (made-up arrival order for the test)."""
    os.makedirs(src, exist_ok=True)
    for name in sorted(os.listdir(src + "-all"))[:files]:
        target = f"{src}/{name}"
        if not os.path.exists(target):
            os.link(f"{src}-all/{name}", target)


CELL_COLS = ["row_key", "family", "qualifier", "ts", "seq", "value"]


def test_snapshot_stream_survives_restart(spark, odd, tmp_dir):
    src = f"{tmp_dir}/src"
    _cut(f"{odd}/post_cells.parquet", src + "-all", "seq DESC", 3, repeat_first=True)
    work = f"{tmp_dir}/work"
    _stage(src, 2)
    SC.maintain_snapshot(spark, src, f"{work}/snap", f"{work}/ckpt", files_per_batch=1)
    _stage(src, 4)
    got = SC.maintain_snapshot(spark, src, f"{work}/snap", f"{work}/ckpt", files_per_batch=1)
    want = C.cell_snapshot(read_table(spark, odd, "post_cells"))
    assert _rows(got, CELL_COLS) == _rows(want, CELL_COLS)


def test_annotate_stream_writes_each_post_once(spark, odd, tmp_dir):
    src = f"{tmp_dir}/src"
    _cut(f"{odd}/post_cells.parquet", src + "-all", "seq", 2)
    work = f"{tmp_dir}/work"
    lex, gaz = read_table(spark, odd, "lexicon"), read_table(spark, odd, "gazetteer")
    for files in (1, 2):  # the second run resumes from the first one's checkpoint
        _stage(src, files)
        out = SC.annotate_arrivals(spark, src, lex, gaz, work, f"{work}/ckpt", files_per_batch=1)
    per_post = {r["row_key"]: r["count"] for r in out.groupBy("row_key").count().collect()}
    assert per_post and set(per_post.values()) == {16}
    cells = read_table(spark, odd, "post_cells")
    with_message = cells.where("family = 'p' AND qualifier = 'message' AND value IS NOT NULL").select("row_key").distinct()
    ever_flagged = cells.where("family = 'f' AND qualifier = 'is_processed' AND value = '1'").select("row_key").distinct()
    waiting = C.posts_to_annotate(cells, skip_processed=True).join(ever_flagged, "row_key", "left_anti")
    assert {r.row_key for r in waiting.collect()} <= set(per_post) <= {r.row_key for r in with_message.collect()}
