"""Rank all documents for a set of queries with Block-Max MaxScore over a sharded inverted index.

The index holds, for each shard, the posting lists of the queries' terms in blocks of 256 neighbouring documents. Each block keeps the
highest term frequency and the shortest document in it, which bound what its postings can add to a score. For a
query, terms whose global bounds together cannot reach the lowest score in its heap are non-essential: only documents of the
others are candidates, and a candidate is dropped as soon as its score so far and the remaining bounds cannot reach the heap. Block
bounds of non-essential lists are tried first, so that most of their blocks are never decoded. The heaps of all shards are merged at the end.

Scores are whole numbers: a term's rarity times its saturated frequency, which counts for less in long documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.llm.blocks import split_words, text_blocks, with_bytes
from cellforge.session import scratch_path

#: Letters and digits, and all characters beyond ASCII, make terms; capitals A-Z count as small letters.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Documents in a block: a posting's place in its block takes one byte.
BLOCK = 256
#: At most so many characters of queries are answered in one pass over the documents.
QUERY_CHARS = 16 << 20
#: A shard's terms with what bounds their scores and how many documents hold them, its totals, and the lists themselves.
INDEX = {"terms": "array<int>", "most": "array<long>", "least": "array<long>", "found": "array<long>", "n_docs": "long", "n_terms": "long",
         "keys": "binary", "lengths": "binary", "blocks": "binary", "places": "binary", "counts": "binary"}
FOUND = "item string, query long, doc long, score long"
#: Stands for a null key, so that it comes last.
NO_KEY = np.iinfo(np.int64).max
#: A block of a posting list: its term's number, its place in the shard, its end among the postings, and what bounds its scores.
BLOCKS = np.dtype([("term", "<i4"), ("block", "<i4"), ("end", "<i8"), ("most", "<i8"), ("least", "<i8")])


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(with_bytes(texts, TERMS))


def build_index(docs: DataFrame, terms: pa.Array, *, key: str, text: str) -> DataFrame:
    """The posting lists of ``terms``, a row for each shard of a few thousand documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, text):
            words, ends = terms_of(texts)
            lengths = np.diff(ends)
            known = pc.index_in(words, value_set=shared.value)
            real = known.is_valid().to_numpy(zero_copy_only=False)
            term = known.drop_null().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(texts)), lengths)[real]
            postings, counts = np.unique(term * len(texts) + doc, return_counts=True)
            term, doc = np.divmod(postings, len(texts))
            starts = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (doc[1:] // BLOCK != doc[:-1] // BLOCK)][: len(term)])
            blocks = np.empty(len(starts), BLOCKS)
            blocks["term"], blocks["block"], blocks["end"] = term[starts], doc[starts] // BLOCK, np.append(starts[1:], len(term))
            if len(starts):
                blocks["most"], blocks["least"] = np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[doc], starts)
            heads = np.flatnonzero(np.diff(blocks["term"], prepend=-1))
            bounds = [np.maximum.reduceat(blocks["most"], heads), np.minimum.reduceat(blocks["least"], heads)] if len(heads) else [heads, heads]
            found = np.bincount(term, minlength=1)[blocks["term"][heads]] if len(heads) else heads
            lists = [pa.array([values]) for values in (blocks["term"][heads], *bounds, found)]
            held = [batch.column(key).cast(pa.int64()).fill_null(NO_KEY).to_numpy(), lengths, blocks, (doc % BLOCK).astype(np.uint8), counts.astype("<u4")]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([int((lengths > 0).sum())]), pa.array([len(words)]), *(pa.array([one.tobytes()], pa.binary()) for one in held)],
                                             names=[*INDEX])

    path = scratch_path(docs.sparkSession, "search-index")
    docs.select(f"`{key}`", f"`{text}`").mapInArrow(index, ", ".join(f"{name} {kind}" for name, kind in INDEX.items())).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class Scorer:
    """How much a term's occurrences add to a score, given the number of all documents and of all their terms."""

    n_docs: int
    n_terms: int

    def penalty(self, length: np.ndarray) -> np.ndarray:
        return 75 + 25 * length * self.n_docs // self.n_terms

    def rarity(self, holding: int) -> int:
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * holding + 1)))

    @staticmethod
    def saturated(count: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + 12 * penalty)


class Shard:
    """A shard's posting lists, decoded as they are asked for."""

    def __init__(self, row: dict, scorer: Scorer):
        self.keys, lengths = np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["lengths"], "<i8")
        self.penalty = scorer.penalty(lengths)
        self.blocks = np.frombuffer(row["blocks"], BLOCKS)
        self.starts = np.append(0, self.blocks["end"])
        self.bound = scorer.saturated(self.blocks["most"], scorer.penalty(self.blocks["least"]))
        self.places, self.counts = np.frombuffer(row["places"], np.uint8), np.frombuffer(row["counts"], "<u4")
        terms, first = np.unique(self.blocks["term"], return_index=True)
        self.lists = dict(zip(terms.tolist(), zip(first.tolist(), np.append(first[1:], len(self.blocks)).tolist())))
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block_bounds(self, term: int) -> np.ndarray:
        """The most that the term adds to a document of each block."""
        first, end = self.lists[term]
        bounds = np.zeros(len(self.keys) // BLOCK + 1, np.int64)
        bounds[self.blocks["block"][first:end]] = self.bound[first:end]
        return bounds

    def postings(self, term: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the term and what it adds to each, from all blocks or those ``wanted``."""
        if term in self.whole:
            return self.whole[term]
        first, end = self.lists[term]
        chosen = np.arange(first, end)
        if wanted is not None:
            chosen = chosen[np.isin(self.blocks["block"][first:end], wanted)]
        sizes = self.starts[chosen + 1] - self.starts[chosen]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - np.cumsum(sizes) + sizes, sizes)
        docs = np.repeat(self.blocks["block"][chosen].astype(np.int64) * BLOCK, sizes) + self.places[at]
        found = docs, Scorer.saturated(self.counts[at].astype(np.int64), self.penalty[docs])
        if wanted is None:
            self.whole[term] = found
        return found


def candidates(shard: Shard, terms: list[tuple[int, int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents of a shard that score at least ``least`` (above 0), and their scores.

    ``terms`` holds each term's number, its weight and its global bound.
    """
    terms = sorted((bound, weight, term) for term, weight, bound in terms if term in shard.lists)
    reach = np.cumsum([bound for bound, _, _ in terms])
    essential = int(np.searchsorted(reach, least))
    score = np.zeros(len(shard.keys), np.int64)
    for _, weight, term in terms[essential:]:
        docs, added = shard.postings(term)
        score[docs] += weight * added
    left = np.flatnonzero(score)
    for k in reversed(range(essential)):
        _, weight, term = terms[k]
        below = int(reach[k - 1]) if k else 0
        bounds = shard.block_bounds(term) * weight
        left = left[score[left] + bounds[left // BLOCK] + below >= least]
        if not len(left):
            break
        docs, added = shard.postings(term, np.unique(left // BLOCK))
        score[docs] += weight * added
        left = left[score[left] + below >= least]
    return left, score[left]


def search(docs: DataFrame, queries: DataFrame, *, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
           query_text: str = "text", top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query: its key, ``rank`` (from 1), the document's key and ``score``.

    Equal scores are ranked by ascending document key. A query's repeated terms count as often. Null and empty texts have no terms: such
    queries find nothing and such documents are not found. Repeated documents are ranked one by one, repeated queries answered once, and
    queries with equal keys but other texts each on their own. Document keys are whole numbers; a null key comes last and
    is returned as null. The queries are read in blocks of bounded size, each answered in one pass over the documents.
    """
    item, doc = queries.select(f"`{query_key}`").schema[0].dataType, docs.select(f"`{key}`").schema[0].dataType
    asked = queries.select(F.col(f"`{query_key}`").cast("string").alias("item"), F.coalesce(F.col(f"`{query_text}`"), F.lit("")).alias("text")).distinct()
    found = docs.sparkSession.createDataFrame([], f"{FOUND}, pass int")
    for number, block in enumerate(query_blocks(asked)):
        found = found.unionByName(answer(docs, block, key=key, text=text, top=top).withColumn("pass", F.lit(number)))
    best = Window.partitionBy("pass", "query").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").cast(item).alias(query_key), "rank", F.nullif("doc", F.lit(NO_KEY)).cast(doc).alias(key), "score")


def query_blocks(asked: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The queries (key and text) in lists of at most ``QUERY_CHARS`` characters, but for one longer query."""
    rows, chars = [], 0
    for item, text in asked.orderBy("item", "text").toLocalIterator():
        if rows and chars + len(text) > QUERY_CHARS:
            yield rows
            rows, chars = [], 0
        rows.append((item, text))
        chars += len(text)
    if rows:
        yield rows


def answer(docs: DataFrame, queries: list[tuple[str, str]], *, key: str, text: str, top: int) -> DataFrame:
    """Each shard's best documents for the queries: ``item``, ``query`` (its number), ``doc`` and ``score``."""
    words, ends = terms_of(pa.array([text for _, text in queries]))
    coded = words.dictionary_encode()
    index = build_index(docs, coded.dictionary, key=key, text=text)
    total = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    scorer = Scorer(int(total[0]), max(1, int(total[1])))
    # What the lists of a term can add at most: one row for each term of the queries.
    penalty = F.lit(75) + F.floor(F.lit(25) * F.col("l.least") * F.lit(scorer.n_docs) / F.lit(scorer.n_terms))
    bound = F.ceil(F.lit(1e9) * F.col("l.most") / (1000 * F.col("l.most") + 12 * (penalty - 1)))
    lists = index.select(F.explode(F.arrays_zip("terms", "most", "least", "found")).alias("l"))
    lists = lists.groupBy(F.col("l.terms").alias("term")).agg(F.sum("l.found").alias("found"), F.max(bound).alias("bound")).toArrow()
    rarity = {term: (scorer.rarity(found), bound) for term, found, bound in zip(*(lists[name].to_pylist() for name in ("term", "found", "bound")))}
    codes = coded.indices.to_numpy()
    plans = []
    for start, end in zip(ends[:-1], ends[1:]):
        counts = Counter(codes[start:end].tolist())
        weighted = [(term, n * rarity[term][0], n * rarity[term][0] * rarity[term][1]) for term, n in counts.items() if term in rarity]
        plans.append([one for one in weighted if one[1]])
    # Bounded by the size of a block of queries.
    shared = docs.sparkSession.sparkContext.broadcast((scorer, plans, pa.array([item for item, _ in queries], pa.string())))

    def rank(batches) -> Iterator[pa.RecordBatch]:
        scorer, plans, items = shared.value
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at in range(len(batch)):
                shard = Shard({name: memoryview(batch.column(name)[at].as_buffer()) for name in batch.schema.names}, scorer)
                for query, terms in enumerate(plans):
                    scores, keys = best.get(query, (np.empty(0, np.int64), np.empty(0, np.int64)))
                    found, score = candidates(shard, terms, max(1, int(scores[-1]) if len(scores) == top else 1))
                    if len(found):
                        scores, keys = np.append(scores, score), np.append(keys, shard.keys[found])
                        first = np.lexsort((keys, -scores))[:top]
                        best[query] = scores[first], keys[first]
        queries = np.repeat(list(best), [len(scores) for scores, _ in best.values()]).astype(np.int64)
        scores, keys = (np.concatenate([pair[k] for pair in best.values()]) if best else np.empty(0, np.int64) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([items.take(pa.array(queries)), *map(pa.array, (queries, keys, scores))], names=["item", "query", "doc", "score"])

    return index.select("keys", "lengths", "blocks", "places", "counts").mapInArrow(rank, FOUND)
