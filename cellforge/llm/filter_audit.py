"""Audit how quality filters interact, for every order in which they can be applied.

Documents are counted by which filters they fail. Per part of the data these counts form a tensor with one axis of length
two (pass, fail) per filter. What a filter removes at a step of an order is a contraction of that tensor: filters before
it select "pass", the filter itself "fail", and later ones both. So all orders follow from one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]++"
PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
#: The filter that removes a text which a document with a smaller key has too.
COPIES = "E"
MEASURES = ("documents", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text alone: short (A), repeating its words (B), much in capitals (C), with marks of markup (D)."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents by ``part`` and ``cell``, whose binary digits say which filters they fail (A: the highest).

    A text's first document passes the filter on copies and all its others fail it. So each text's documents are reduced to
    their first before the shuffle, and texts with very many copies need no group of their own.
    """
    text = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    checks = text_failures(text)
    cell = sum((check.cast("int") * (2 << k) for k, check in enumerate(reversed(checks.values()))), F.lit(0))
    good = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), cell.alias("cell"), F.sha2(text, 256).alias("digest"))
    rows = rows.join(good, F.col("key") == F.col("of"), "left").drop("of")
    counts = [F.count("*").alias("documents"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")]
    # Rows that share key and text are one document stored twice, and pass together.
    rows = cut_lineage(rows.groupBy("digest", "key", "part", "cell").agg(*counts))
    order = F.struct(F.col("key").isNull(), "key")
    first = rows.groupBy("digest").agg(F.min_by(F.struct("part", "cell", *MEASURES), order).alias("first")).select("first.*")
    passing = first.unionByName(first.select("part", (F.col("cell") + 1).alias("cell"), *[(-F.col(name)).alias(name) for name in MEASURES]))
    every = rows.select("part", (F.col("cell") + 1).alias("cell"), *MEASURES).unionByName(passing)
    return every.groupBy("part", "cell").agg(*[F.sum(name).alias(name) for name in MEASURES])


def audit(tensors: np.ndarray, filters: str) -> Iterator[tuple[str, int, dict[str, np.ndarray]]]:
    """For each order and step of ``filters`` what the step's filter does in each part.

    ``tensors`` has an axis for parts, one of length two for each filter, and one for documents, good and toxic ones.
    """
    axes = "bcdefghijk"[: len(filters)]

    def chosen(**selectors: np.ndarray) -> np.ndarray:
        return np.einsum(f"a{axes}z,{','.join(axes)}->az", tensors, *(selectors.get(name, ALL) for name in filters))

    orders = list(permutations(filters))
    removed, kept = {}, {}
    for order in orders:
        for step, name in enumerate(order):
            before = frozenset(order[:step])
            if (before, name) not in removed:
                removed[before, name] = chosen(**dict.fromkeys(before, PASS), **{name: FAIL})
                kept[before | {name}] = chosen(**dict.fromkeys([*before, name], PASS))[:, 0]
    failing = {name: chosen(**{name: FAIL})[:, 0] for name in filters}
    total = {name: sum(removed[frozenset(order[: order.index(name)]), name][:, 0] for order in orders) for name in filters}
    for order in orders:
        for step, name in enumerate(order):
            before = frozenset(order[:step])
            here = removed[before, name]
            yield "".join(order), step + 1, {
                "kept": kept[before | {name}], "removed": here[:, 0], "redundant": failing[name] - here[:, 0],
                "unique_fails": removed[frozenset(filters) - {name}, name][:, 0], "good_lost": here[:, 1], "toxic_lost": here[:, 2], "shapley": total[name]}


def audit_filters(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """For each part, order of the five filters and step: how many documents the step's filter keeps, removes and shares with others.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``filter``, ``kept`` (after the step), ``removed`` (by it), ``redundant`` (failing
    the filter, but removed before), ``unique_fails`` (failing no other), ``good_lost`` and ``toxic_lost`` (removed documents
    labelled so) and ``shapley`` (removed by the filter, summed over all orders). Null texts and parts count as empty. Of equal
    texts the one with the smallest key passes; null keys come last. Labels with a repeated key count if any of them says so.
    An empty table has no parts. Other columns are not used.
    """
    filters = "ABCD" + COPIES
    counts = failure_counts(docs, labels, key=key, text=text, part=part)
    # A part has at most 32 cells.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("cell", *MEASURES)).alias("cells"))
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"{name} long" for name in columns)

    def contract(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                names, cells = batch.column("part").slice(start, 256), batch.column("cells").slice(start, 256)
                tensors = np.zeros((len(names), 1 << len(filters), len(MEASURES)), np.int64)
                flat = cells.flatten()
                row = np.repeat(np.arange(len(names)), cells.value_lengths().to_numpy())
                tensors[row, flat.field("cell").to_numpy()] = np.column_stack([flat.field(name).to_numpy() for name in MEASURES])
                for order, step, found in audit(tensors.reshape(len(names), *[2] * len(filters), len(MEASURES)), filters):
                    n = len(names)
                    yield pa.RecordBatch.from_arrays([names, pa.array([order] * n), pa.array([step] * n, pa.int32()), pa.array([order[step - 1]] * n),
                                                      *(pa.array(found[name]) for name in columns)], names=["part", "filter_order", "step", "filter", *columns])

    return parts.mapInArrow(contract, schema)
