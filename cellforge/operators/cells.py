"""Operators over wide-column cell tables.

A cell table holds one row per stored cell version:
``(row_key, family, qualifier, ts, seq, value)``. The current value of a cell is
its version with the greatest ``ts``, then the greatest ``seq``. Exact repeats
of a version are harmless because they carry the same value.

All reads that need current values aggregate with ``max_by`` keyed on
``(ts, seq)``. These aggregates combine partially on the map side, so a hot row
key (a pinned post with millions of versions) shrinks to one partial row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "seq", "value"]

# Columns of the posts table pivoted to one row per post: output name -> (family, qualifier).
POST_COLUMNS = {
    "message": ("p", "message"),
    "lang": ("p", "lang"),
    "author": ("p", "author"),
    "forum": ("p", "forum"),
    "created": ("p", "created"),
    "is_processed": ("f", "is_processed"),
}


def _version() -> Column:
    return F.struct("ts", "seq")


def cell_snapshot(cells: DataFrame) -> DataFrame:
    """Current version of every cell: one row per (row_key, family, qualifier).

    A newest version whose value is null leaves the cell null.
    """
    newest = F.max_by(F.struct("ts", "seq", "value"), _version()).alias("v")
    return (cells.groupBy(*CELL_KEY).agg(newest)
            .select(*CELL_KEY, "v.ts", "v.seq", "v.value"))


def current_values(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row key with the current value of chosen cells as columns.

    Computed in a single aggregation on ``row_key``: each output column takes the
    value of the newest version among the rows of its (family, qualifier), null
    when the row has no such cell. Every row key of ``cells`` appears.
    """
    aggs = []
    for name, (family, qualifier) in columns.items():
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max_by(F.col("value"), F.when(hit, _version())).alias(name))
    return cells.groupBy("row_key").agg(*aggs)


def only_cells(cells: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    """Rows of the named ``(family, qualifier)`` cells only.

    The ``IN`` tests on each column reach the Parquet scan as pushed filters,
    so row groups without any of the cells are skipped before anything is read.
    """
    families = sorted({f for f, _ in names})
    qualifiers = sorted({q for _, q in names})
    exact = F.lit(False)
    for family, qualifier in names:
        exact = exact | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return cells.where(F.col("family").isin(families) & F.col("qualifier").isin(qualifiers) & exact)


def pivot_post_cells(cells: DataFrame) -> DataFrame:
    """One row per post with its current message, language, author, forum, creation time and flag."""
    return current_values(cells, POST_COLUMNS)


def read_post_messages(cells: DataFrame) -> DataFrame:
    """Every row key with its current ``p:message`` (null when absent or newest is null)."""
    return current_values(cells, {"message": POST_COLUMNS["message"]})


def current_messages(cells: DataFrame, extra: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Posts whose current ``p:message`` is not null, with that message (and optional extra cells)."""
    wanted = {"message": POST_COLUMNS["message"], **(extra or {})}
    # A post without a message cell is never kept, so other cells need not be read.
    return current_values(only_cells(cells, list(wanted.values())), wanted).where(F.col("message").isNotNull())


def posts_to_annotate(cells: DataFrame, skip_processed: bool = False, written: DataFrame | None = None) -> DataFrame:
    """Posts with a current message, optionally only those not flagged ``f:is_processed = '1'``.

    The flag is read either way; by default every post with a message is kept,
    so a re-run annotates everything again. ``written`` has the cells of a table that annotation
    writes its flags to; a flag in either table counts.
    """
    wanted = {"message": POST_COLUMNS["message"], "is_processed": POST_COLUMNS["is_processed"]}
    # A post without a message cell is never kept, so other cells need not be read.
    posts = current_values(only_cells(cells, list(wanted.values())), wanted)
    posts = posts.where(F.col("message").isNotNull())
    if skip_processed:
        posts = posts.where(F.col("is_processed").isNull() | (F.col("is_processed") != "1"))
        if written is not None:
            flag = POST_COLUMNS["is_processed"]
            done = current_values(only_cells(written, [flag]), {"flag": flag}).where(F.col("flag") == "1")
            posts = posts.join(done, "row_key", "left_anti")
    return posts.select("row_key", "message")


def row_qualifiers(cells: DataFrame) -> DataFrame:
    """The distinct ``family:qualifier`` names each row holds, sorted by code point."""
    name = F.concat(F.col("family"), F.lit(":"), F.col("qualifier"))
    return (cells.groupBy("row_key")
            .agg(F.array_sort(F.collect_set(name)).alias("qualifiers")))


def count_rows(cells: DataFrame) -> DataFrame:
    """Stored rows, distinct cells and distinct row keys per family, plus an overall row (family null)."""
    per_cell = (cells.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("n")))
    per_family = (per_cell.groupBy("family", "row_key")
                  .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("c")))
    families = (per_family.groupBy("family")
                .agg(F.sum("n").alias("cell_rows"), F.sum("c").alias("cells"),
                     F.count(F.lit(1)).alias("row_keys")))
    overall = (per_family.groupBy("row_key")
               .agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
               .agg(F.sum("n").alias("cell_rows"), F.sum("c").alias("cells"),
                    F.count(F.lit(1)).alias("row_keys"))
               .select(F.lit(None).cast("string").alias("family"), "*"))
    return families.unionByName(overall)


def approx_row_key_count(cells: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct row keys and cells per family, plus an overall row.

    ``rsd`` is the relative standard deviation of each estimate; 0.005 keeps a
    2% error bound at four standard deviations. Sketches merge map-side, so no
    distinct set is ever shuffled.
    """
    cell_id = F.xxhash64("row_key", "family", "qualifier")
    return (cells.rollup("family")
            .agg(F.approx_count_distinct("row_key", rsd).alias("approx_row_keys"),
                 F.approx_count_distinct(cell_id, rsd).alias("approx_cells"))
            .select("family", F.col("approx_row_keys").cast("long"),
                    F.col("approx_cells").cast("long")))


def first_rows(cells: DataFrame, n: int = 1) -> DataFrame:
    """All current cells of the ``n`` smallest row keys, in key (UTF-8 byte) order.

    The key list is a top-``n`` (one bounded sort), so only those rows' versions
    reach the snapshot aggregate.
    """
    keys = cells.select("row_key").distinct().orderBy("row_key").limit(n)
    chosen = cells.join(keys, "row_key", "left_semi")
    return cell_snapshot(chosen).select("row_key", "family", "qualifier", "value")


def constant_cells(cells: DataFrame, family: str, qualifier: str, value: str) -> DataFrame:
    """One cell ``family:qualifier = value`` for every distinct row key of ``cells``."""
    return (cells.select("row_key").distinct()
            .select("row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                    F.lit(value).alias("value")))


def stamp_versions(cells: DataFrame, ts: Column | None = None, seq: int = 0) -> DataFrame:
    """Give written cells a version: the run's time (or ``ts``) and a sequence number."""
    ts = ts if ts is not None else F.current_timestamp()
    return cells.withColumn("ts", ts).withColumn("seq", F.lit(seq).cast("long")).select(*CELL_COLUMNS)


def merge_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: the snapshot of a stored snapshot plus a batch of new versions.

    Only cells present in the batch can change; a batch version older than the
    stored one loses, and applying the same batch twice changes nothing.
    """
    return cell_snapshot(stored.select(*CELL_COLUMNS).unionByName(batch.select(*CELL_COLUMNS)))
