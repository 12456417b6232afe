"""Near-duplicate documents by SimHash fingerprints, found through keys of a perfect Golay code.

A fingerprint's 64 bits are cut into three segments. Up to three differing bits leave at most one in each of some two
segments. The (23, 12) Golay code maps every 23-bit word to one of 4096 codewords. Two segments that differ in
one bit agree on a codeword if one of them is decoded as it is and the other with each of its bits flipped in turn, which
gives few distinct codewords. Pairs of such codewords are the keys that fingerprints are joined on; the real distance is
then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.llm.blocks import text_blocks
from cellforge.llm.components import component_roots
from cellforge.session import cut_lineage

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
GENERATOR = 0b101011100011
#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_BITS = 3
#: Keys take so many bits: a pair of segments and two codewords.
KEY_BITS = 26
#: Own codewords of so many fingerprints are compared in one group.
HOT_KEY = 1 << 16
#: Pairs of fingerprints compared at once.
COMPARED = 1 << 21


def fingerprint(text: bytes, shingle: int) -> tuple[np.ndarray, int]:
    """The hashes of a text's word shingles, and their number."""
    words = text.lower().split()
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
        n = len(words) - shingle + 1
    else:
        grams, n = [b" ".join(words)], int(bool(words))
    return np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64, max(n, 1))[:n], n


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The key and the 64-bit SimHash ``fingerprint`` (long) of each text.

    A bit is set if it is set in more than half of the hashes of the text's word shingles. Null and empty texts
    have fingerprint 0; a text of fewer words than a shingle counts as one.
    """
    schema = docs.select(f"`{key}`").schema.add("fingerprint", "long")

    def add(batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, text):
            hashes, counts = zip(*(fingerprint(one, shingle) for one in texts.cast(pa.binary()).to_pylist()))
            counts, hashes = np.array(counts), np.concatenate(hashes)
            found = np.zeros(len(texts), np.uint64)
            if len(hashes):
                bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                set_ = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
                found[full] = np.packbits(2 * set_ > counts[full, None], axis=1, bitorder="little").view("<u8")[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found.view(np.int64))], names=schema.names)

    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(add, schema)


@lru_cache(maxsize=1)
def golay_decoder() -> np.ndarray:
    """The index of the codeword within three bits of each 23-bit word; the code is perfect, so there is one."""
    message, codewords = np.arange(4096, dtype=np.int32), np.zeros(4096, np.int32)
    for bit in range(12):
        codewords ^= np.where(message >> bit & 1, GENERATOR << bit, 0).astype(np.int32)
    decoder = np.empty(1 << 23, np.int16)
    for errors in range(4):
        for flipped in combinations(range(23), errors):
            decoder[codewords ^ sum(1 << bit for bit in flipped)] = message
    return decoder


def segment_codewords(values: np.ndarray, width: int) -> np.ndarray:
    """For each segment its own codeword, then those of its neighbours; -1 where one repeats."""
    decoder = golay_decoder()
    own = decoder[values]
    near = np.sort(decoder[values[:, None] ^ (1 << np.arange(width))], axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == own[:, None]] = -1
    # A segment has few distinct codewords near it: the others are sorted away.
    near = -np.sort(-near, axis=1)
    return np.column_stack([own, near[:, : max(1, int((near >= 0).sum(axis=1).max(initial=0)))]])


def _keys(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_prints = batch.column(0).to_numpy()
        for start in range(0, len(all_prints), 4096):
            prints = all_prints[start : start + 4096]
            words = [segment_codewords((prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1), width)
                     for at, width in SEGMENTS]
            for pair, (a, b) in enumerate(combinations(range(3), 2)):
                for i, j in product(range(words[a].shape[1]), range(words[b].shape[1])):
                    one, two = words[a][:, i].astype(np.int64), words[b][:, j].astype(np.int64)
                    real = (one >= 0) & (two >= 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((pair << 24 | one << 12 | two)[real]), pa.array(np.full(real.sum(), i + j > 0)), pa.array(prints[real])],
                        names=["key", "probe", "fingerprint"])


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest one that the given links reach: fewer than there are nodes."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(left):
        u, v = root[left], root[right]
        open_ = u != v
        left, right = left[open_], right[open_]
        # Each larger root joins a smaller one, so no circle arises.
        np.minimum.at(root, np.maximum(u, v)[open_], np.minimum(u, v)[open_])
        while not np.array_equal(root, root[root]):
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _near(batches) -> Iterator[pa.RecordBatch]:
    """Links that join near fingerprints which share a key, from rows sorted by key with the own codewords' rows first.

    Each fingerprint is passed on with the smallest one that it is joined to in this task, however many share a key.
    """
    found = [[], []]

    def keep(a: np.ndarray, b: np.ndarray) -> None:
        near = (np.bitwise_count(a ^ b) <= MAX_BITS) & (a != b)
        found[0].append(a[near])
        found[1].append(b[near])
        if sum(map(len, found[0])) > COMPARED:
            a, b = star_links(*map(np.concatenate, found))
            found[0][:], found[1][:] = [a], [b]

    def compare(key: np.ndarray, probe: np.ndarray, prints: np.ndarray) -> None:
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.append(starts, len(key)))
        own = np.add.reduceat(~probe, starts, dtype=np.int64)
        several = np.flatnonzero((own > 0) & (sizes > 1))
        left = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[several], own[several])] or [np.empty(0, np.int64)])
        width = np.repeat(sizes[several], own[several])
        first = np.repeat(starts[several], own[several])
        at = 0
        while at < len(left):
            upto = max(at + 1, int(np.searchsorted(np.cumsum(width[at:]), COMPARED, side="right")) + at)
            n = width[at:upto]
            right = np.repeat(first[at:upto], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            keep(prints[np.repeat(left[at:upto], n)], prints[right])
            at = upto

    rest = [np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)]
    for batch in batches:
        rows = [np.concatenate([old, batch.column(k).to_numpy(zero_copy_only=False)]) for k, old in enumerate(rest)]
        if not len(rows[0]):
            continue
        last = int(np.searchsorted(rows[0], rows[0][-1]))
        if last:
            compare(*(column[:last] for column in rows))
        rest = [column[last:] for column in rows]
    if len(rest[0]):
        compare(*rest)
    if found[0]:
        a, b = star_links(*map(np.concatenate, found))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the same fingerprints (distinct longs) as all pairs with up to three differing bits do.

    Where many fingerprints share their own codewords, these are dealt to several groups, each of which sees all the others.
    """
    keys = prints.mapInArrow(_keys, "key long, probe boolean, fingerprint long")
    hot = cut_lineage(keys.where("not probe").groupBy("key").agg(F.ceil(F.count("*") / HOT_KEY).alias("groups")).where("groups > 1"))
    if not hot.isEmpty():
        spread = keys.join(hot.withColumnRenamed("key", "hot"), F.col("key") == F.col("hot"), "left").withColumn("groups", F.coalesce("groups", F.lit(1)))
        spread = spread.withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        elsewhere = F.pmod(F.xxhash64("fingerprint"), F.col("groups")) != F.col("group")
        keys = spread.select((F.col("group") * (1 << KEY_BITS) + F.col("key")).alias("key"), (F.col("probe") | elsewhere).alias("probe"), "fingerprint")
    return keys.repartition("key").sortWithinPartitions("key", "probe").mapInArrow(_near, "a long, b long")


def near_duplicate_components(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The key, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each row.

    Documents are linked if their fingerprints differ in at most three bits; a component's id is the smallest key that
    links reach. Null and empty texts are linked with each other like any equal texts. Rows with a null key keep a
    component of the others' ids, or null if there is none. Repeated rows are returned as often. Other columns are not used.
    """
    rows = cut_lineage(fingerprints(docs, key=key, text=text, shingle=shingle))
    first = cut_lineage(rows.groupBy("fingerprint").agg(F.min(f"`{key}`").alias("first")))
    roots = component_roots(near_links(first.select("fingerprint")))
    owned = (first.join(roots, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    ids = owned.groupBy("root").agg(F.min("first").alias("component_id"))
    names = owned.join(ids, "root").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint").select(f"`{key}`", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
