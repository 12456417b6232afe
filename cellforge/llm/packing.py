"""Pack tokenised documents into sequences of fixed capacity by matching large items.

Only a document longer than the capacity is cut. Of the pieces above a third of the capacity at most two fit
a sequence: the largest is matched with the largest that still fits beside it. Smaller pieces then fill the
tightest gaps, largest first. The packing is worked out on the number of pieces of each length, which the
capacity bounds, and the pieces of a length take its places in any order.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from cellforge.llm.blocks import text_blocks
from cellforge.session import cut_lineage

#: How the vocabulary's texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{50000}")


@lru_cache(maxsize=2)
def byte_pair_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (a token in base 64 and its id on each line), loaded once per process.

    The JSON file of the same name beside it lists the added tokens, which texts can contain as a whole.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{os.path.splitext(ranks_file)[0]}.json", encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def vocabulary_tokenizer(ranks_file: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")


def encode_text(text: str, ranks_file: str) -> list[int]:
    """A text's token ids. Very long runs of white space overrun the faster encoder, so the slower one takes texts that hold any."""
    if LONG_SPACE.search(text):
        return vocabulary_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids
    return byte_pair_encoding(ranks_file).encode(text, allowed_special="all")


def token_pieces(docs: DataFrame, ranks_file: str, *, key: str = "doc_id", text: str = "text", capacity: int = 1024,
                 end_token: int = 2, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_token``, cut into pieces of at most ``capacity`` ids.

    Returns the key, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), and ``ids`` if asked for. All pieces but the first are full. A null or empty text is the end token
    alone.
    """
    fields = docs.select(f"`{key}`").schema
    for name, kind in {"piece": "integer", "start": "long", "length": "long", "ids_crc32": "long"}.items():
        fields = fields.add(name, kind)
    fields = fields.add("ids", ArrayType(IntegerType())) if keep_ids else fields

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, text):
            rows, numbers, starts, lengths, checks, kept = [], [], [], [], [], []
            for row, one in enumerate(texts.to_pylist()):
                ids = np.array([*encode_text(one, ranks_file), end_token], "<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    checks.append(zlib.crc32(ids[start:end].tobytes()))
                    if keep_ids:
                        kept.append(ids[start:end].astype(np.int32))
            columns = [batch.column(key).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (starts, lengths, checks))]
            columns += [pa.array(kept, pa.list_(pa.int32()))] if keep_ids else []
            yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(cut, fields)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fill sequences with pieces given as ``{length: number}``: a list of (lengths in one sequence, number of such sequences)."""
    left = {length: n for length, n in counts.items() if n}
    open_: dict[int, list[tuple[list[int], int]]] = {}
    gaps: list[int] = []

    def put(lengths: list[int], n: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in open_:
            bisect.insort(gaps, gap)
        open_.setdefault(gap, []).append((lengths, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        fits = bisect.bisect_right(large, capacity - length)
        partner = large[fits - 1] if fits else None
        if partner == length and left[length] == 1:
            partner = large[fits - 2] if fits > 1 else None
        if partner is None:
            n = left[length] if length > capacity - length or left[length] == 1 else left[length] // 2
            put([length], n)
        else:
            n = left[length] // 2 if partner == length else min(left[length], left[partner])
            put([length, partner], n)
            left[partner] -= n
        left[length] -= n
        large = [x for x in large if left[x]]
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n = left[length]
        while n:
            at = bisect.bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            each = min(gap // length, n)
            if at < len(gaps):
                lengths, there = open_[gap].pop()
                if not open_[gap]:
                    del open_[gap], gaps[at]
            else:
                lengths, there = [], n // each
            used = min(there, n // each)
            if there > used:
                put(lengths, there - used)
            put(lengths + [length] * each, used)
            n -= used * each
    return [group for groups in open_.values() for group in groups]


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece (a row with ``length``, 1 to ``capacity``) its ``sequence_id`` and its ``offset`` there.

    All other columns stay. Repeated rows are packed one by one; without rows the result is empty.
    """
    order = [F.col(f"`{name}`") for name in pieces.columns if name in ("doc_id", "piece")] or [F.lit(0)]
    pieces = cut_lineage(pieces.withColumn("_part", F.spark_partition_id()))
    per_part = pieces.groupBy("length", "_part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    counts = {row["length"]: row["n"] for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, taken, first = [], dict.fromkeys(counts, 0), 0
    for lengths, n in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + n, first - taken[length], offset))
            taken[length] += n
            offset += length
        first += n
    places = pieces.sparkSession.createDataFrame(places, "_length long, _from long, _to long, _shift long, offset long")
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    ranked = pieces.withColumn("_rank", rank).join(before, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    inside = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    # The capacity bounds the number of places: each length splits few groups of equal sequences.
    packed = ranked.join(F.broadcast(places), inside).withColumn("sequence_id", F.col("_rank") + F.col("_shift"))
    return packed.select(*[f"`{name}`" for name in pieces.columns if name != "_part"], "sequence_id", "offset")
