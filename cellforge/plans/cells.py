"""Jobs over the posts cell table: snapshots, pivots, counts, upserts and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import cells as C
from cellforge.session import scratch_path
from cellforge.sources import cell_store
from cellforge.sources.tables import read_table, table_path


def _cells(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "post_cells")


def write_cell_snapshot(cells: DataFrame, path: str) -> DataFrame:
    """Compact a cell table into its snapshot and commit it as the newest version at ``path``."""
    cell_store.commit_next(C.cell_snapshot(cells), path)
    return cell_store.read_latest(cells.sparkSession, path, cell_store.CELL_SCHEMA)


def cell_snapshot(spark: SparkSession, table_dir: str, output_path: str | None = None) -> DataFrame:
    """Current version of every cell of the posts table, written as a compacted cell table."""
    path = output_path or scratch_path(spark, "cell_snapshot")
    return write_cell_snapshot(_cells(spark, table_dir), path)


CELL_SNAPSHOT_SQL = """
SELECT row_key, family, qualifier,
       max({'ts': ts, 'seq': seq}).ts AS ts, max({'ts': ts, 'seq': seq}).seq AS seq,
       arg_max({'v': value}, (ts, seq)).v AS value
FROM post_cells GROUP BY row_key, family, qualifier
"""


def pivot_post_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per post: current message, lang, author, forum, created and is_processed."""
    return C.pivot_post_cells(_cells(spark, table_dir))


def _current_cell_sql(alias: str, family: str, qualifier: str) -> str:
    # The value is wrapped in a struct: a newest version whose value is null must win.
    return (f"arg_max({{'v': value}}, (ts, seq)) FILTER (WHERE family = '{family}' "
            f"AND qualifier = '{qualifier}').v AS {alias}")


PIVOT_POST_CELLS_SQL = "SELECT row_key, " + ", ".join(
    _current_cell_sql(name, fam, qual) for name, (fam, qual) in C.POST_COLUMNS.items()
) + " FROM post_cells GROUP BY row_key"


def read_post_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every post's row key with its current ``p:message``; the number of keys is the row count."""
    return C.read_post_messages(_cells(spark, table_dir))


READ_POST_MESSAGES_SQL = ("SELECT row_key, " + _current_cell_sql("message", "p", "message")
                          + " FROM post_cells GROUP BY row_key")


def posts_to_annotate(spark: SparkSession, table_dir: str, skip_processed: bool = False, annotation_table: str | None = None) -> DataFrame:
    """Posts with a current message (optionally only those that neither this table nor the one that annotation writes to flags as done)."""
    written = cell_store.read_cells(spark, annotation_table) if annotation_table else None
    return C.posts_to_annotate(_cells(spark, table_dir), skip_processed, written)


POSTS_TO_ANNOTATE_SQL = ("SELECT row_key, message FROM (SELECT row_key, "
                         + _current_cell_sql("message", "p", "message")
                         + " FROM post_cells GROUP BY row_key) WHERE message IS NOT NULL")


def row_qualifiers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sorted ``family:qualifier`` names held by each post row."""
    return C.row_qualifiers(_cells(spark, table_dir))


ROW_QUALIFIERS_SQL = """
SELECT row_key, list_sort(list_distinct(list(family || ':' || qualifier))) AS qualifiers
FROM post_cells GROUP BY row_key
"""


def count_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored rows, distinct cells and distinct row keys per family and overall."""
    return C.count_rows(_cells(spark, table_dir))


COUNT_ROWS_SQL = """
SELECT family, count(*)::BIGINT AS cell_rows,
       count(DISTINCT (row_key, family, qualifier))::BIGINT AS cells,
       count(DISTINCT row_key)::BIGINT AS row_keys
FROM post_cells GROUP BY family
UNION ALL
SELECT NULL, count(*)::BIGINT, count(DISTINCT (row_key, family, qualifier))::BIGINT,
       count(DISTINCT row_key)::BIGINT
FROM post_cells
"""


def approx_row_key_count(spark: SparkSession, table_dir: str, rsd: float = 0.005) -> DataFrame:
    """Sketch-based distinct row keys and cells per family and overall."""
    return C.approx_row_key_count(_cells(spark, table_dir), rsd)


def first_rows(spark: SparkSession, table_dir: str, n: int = 1) -> DataFrame:
    """Current cells of the first ``n`` row keys in key order."""
    return C.first_rows(_cells(spark, table_dir), n)


FIRST_ROWS_SQL = """
WITH keys AS (SELECT DISTINCT row_key FROM post_cells ORDER BY row_key LIMIT 1)
SELECT row_key, family, qualifier, arg_max({'v': value}, (ts, seq)).v AS value
FROM post_cells WHERE row_key IN (SELECT row_key FROM keys)
GROUP BY row_key, family, qualifier
"""


def backfill_category_cells(spark: SparkSession, table_dir: str, value: str = "lolva",
                            target_path: str | None = None) -> DataFrame:
    """Upsert one constant ``p:cats_json`` cell for every post row key into a target cell table.

    The cells are appended as new versions; readers take the newest version, so
    the target's other cells are untouched and a second run changes no current
    value. Returns the written cells.
    """
    cells = C.constant_cells(_cells(spark, table_dir), "p", "cats_json", value)
    target = target_path or scratch_path(spark, "backfill_target")
    cell_store.ensure_cell_table(spark, target)
    cell_store.append_cells(C.stamp_versions(cells), target)
    return cells


BACKFILL_CATEGORY_CELLS_SQL = """
SELECT DISTINCT row_key, 'p' AS family, 'cats_json' AS qualifier, 'lolva' AS value FROM post_cells
"""

# Default split point between the stored snapshot and the batch of new versions.
UPSERT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def upsert_cells(spark: SparkSession, table_dir: str, cutoff: dt.datetime = UPSERT_CUTOFF,
                 table_path: str | None = None) -> DataFrame:
    """Merge the versions at or after ``cutoff`` into the snapshot of the versions before it.

    The stored snapshot is committed as the table's next version and the merge as the
    one after, so the former stays readable until the merge has been written.
    """
    cells = _cells(spark, table_dir)
    ts_cut = F.lit(cutoff).cast("timestamp")
    path = table_path or scratch_path(spark, "upsert_cells")
    cell_store.commit_next(C.cell_snapshot(cells.where(F.col("ts") < ts_cut)), path)
    stored = cell_store.read_latest(spark, path, cell_store.CELL_SCHEMA)
    merged = C.merge_versions(stored, cells.where(F.col("ts") >= ts_cut))
    cell_store.commit_next(merged, path)
    return cell_store.read_latest(spark, path, cell_store.CELL_SCHEMA)


UPSERT_CELLS_SQL = CELL_SNAPSHOT_SQL

REVIEW_STATUSES = ("dStatus", "rStatus", "adStatus", "atStatus")


def annotation_review_queue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Annotated posts with a review status still open, with their forum, as the reviewers' work list.

    Annotation sets each status to 0; the newest review cell, if there is one, replaces it.
    """
    cells = _cells(spark, table_dir)
    reviews = spark.read.parquet(table_path(table_dir, "review_cells"))
    current = C.current_values(reviews, {name: ("f", name) for name in REVIEW_STATUSES})
    forums = C.current_values(cells, {"forum": ("p", "forum")})
    status = [F.when(F.coalesce(name, F.lit("0")) == "0", F.lit(name)) for name in REVIEW_STATUSES]
    open_ = (C.posts_to_annotate(cells, False).select("row_key").join(current, "row_key", "left")
             .select("row_key", F.array_compact(F.array(*status)).alias("open_statuses")).where(F.size("open_statuses") > 0)
             .join(forums, "row_key", "left"))
    sizes = open_.groupBy(F.col("forum").alias("of")).agg(F.count("*").alias("forum_posts"))
    return (open_.join(sizes, F.col("forum").eqNullSafe(F.col("of")))
            .select("forum", "row_key", "open_statuses", "forum_posts"))


ANNOTATION_REVIEW_QUEUE_SQL = f"""
WITH posts AS (
  SELECT row_key, {_current_cell_sql('message', 'p', 'message')}, {_current_cell_sql('forum', 'p', 'forum')}
  FROM post_cells GROUP BY row_key),
reviews AS (SELECT row_key, qualifier, arg_max(value, (ts, seq)) AS value FROM review_cells WHERE family = 'f' GROUP BY ALL),
open AS (
  SELECT p.forum, p.row_key, list(s.name ORDER BY s.at) AS open_statuses
  FROM posts p CROSS JOIN (SELECT unnest({list(REVIEW_STATUSES)}) AS name, unnest([1, 2, 3, 4]) AS at) s
  LEFT JOIN reviews r ON r.row_key = p.row_key AND r.qualifier = s.name
  WHERE p.message IS NOT NULL AND coalesce(r.value, '0') = '0' GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY forum) AS forum_posts FROM open
"""


def write_forum_tables(spark: SparkSession, table_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every post's current cells to the cell table of its forum and read all tables back.

    One job writes to all tables and creates those that are missing. Posts without a forum go to table ``posts``.
    """
    path = output_path or scratch_path(spark, "forum_tables")
    cells = _cells(spark, table_dir)
    forum = F.when(F.col("forum") != "", F.col("forum")).otherwise("posts")
    targets = C.current_values(cells, {"forum": ("p", "forum")}).select("row_key", forum.alias("target_table"))
    cell_store.write_by_target_table(C.cell_snapshot(cells).join(targets, "row_key"), path)
    return cell_store.read_target_tables(spark, path)


WRITE_FORUM_TABLES_SQL = f"""
WITH forums AS (SELECT row_key, {_current_cell_sql('forum', 'p', 'forum')} FROM post_cells GROUP BY row_key)
SELECT coalesce(nullif(forum, ''), 'posts') AS target_table, c.* FROM ({CELL_SNAPSHOT_SQL}) c JOIN forums USING (row_key)
"""
