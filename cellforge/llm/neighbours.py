"""Quality scores by nearest-neighbour voting in a latent-semantic space.

The terms of a text are its words, by hash, and its style: pairs of neighbouring characters by kind (letters by case,
digits, white space, each punctuation mark) and words that repeat the one before. Weighted by rarity among all documents
and reduced to the strongest directions of a labelled sample, they describe what a text says and how. Every text is compared with all
labelled vectors in blocks, and its nearest ones vote by similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.llm.blocks import split_words, text_blocks, text_bytes


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.int64)  # lower case and all that is not ASCII
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    kinds[[*range(65, 91)]], kinds[[*range(48, 58)]], kinds[[*range(33)]] = 1, 2, 3
    kinds[marks] = np.arange(4, 4 + len(marks))
    return kinds


KINDS = _kinds()
N_KINDS = int(KINDS.max()) + 1
#: Character pairs, then repeated words and other words.
N_STYLE = N_KINDS * N_KINDS + 2
#: After them, words by hash.
N_TERMS = N_STYLE + 4096
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Texts whose terms are counted at once.
ROWS = 512
#: Whether two bytes are a capital letter beyond ASCII.
CAPITALS = np.zeros(1 << 16, bool)
CAPITALS[[int.from_bytes(chr(c).encode(), "big") for c in range(128, 2048) if chr(c).isupper()]] = True


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each term occurs in each text."""
    data, offsets = text_bytes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    kind = KINDS[data]
    lead = np.flatnonzero((data[:-1] >= 0xC2) & (data[:-1] < 0xE0))
    lead = lead[CAPITALS[data[lead].astype(np.int64) << 8 | data[lead + 1]]]
    kind[lead] = kind[lead + 1] = 1
    inside = row[1:] == row[:-1]
    pair = (row[1:] * N_TERMS + kind[:-1] * N_KINDS + kind[1:])[inside]
    words, ends = split_words(texts)
    coded, of = words.dictionary_encode(), np.repeat(np.arange(len(texts)), np.diff(ends))
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = np.array([zlib.crc32(word.lower().strip(MARKS).encode()) for word in coded.dictionary.to_pylist()], np.int64) % (N_TERMS - N_STYLE)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (of[1:] == of[:-1])
    counts = np.bincount(np.concatenate([pair, of * N_TERMS + N_STYLE - 1 - again, of * N_TERMS + N_STYLE + hashes[codes]]), minlength=len(texts) * N_TERMS)
    return counts.reshape(len(texts), N_TERMS)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts.slice(start, ROWS) for start in range(0, len(texts), ROWS))


def term_weights(docs: DataFrame, text: str) -> np.ndarray:
    """Each term's weight by its rarity: in how many of all documents it occurs."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        found = np.zeros(N_TERMS + 1, np.int64)
        for _, texts in text_blocks(batches, text, 2 << 20):
            for part in slices(texts):
                found[:-1] += np.count_nonzero(term_counts(part), axis=0)
                found[-1] += len(part)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], names=["term", "n"])

    found = np.zeros(N_TERMS + 1)
    for row in docs.select(f"`{text}`").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return (np.log((1 + found[-1]) / (1 + found[:-1])) + 1).astype(np.float32)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Term vectors in which style and words have equal parts."""
    terms = np.log1p(counts, dtype=np.float32) * weights
    for part in (terms[:, :N_STYLE], terms[:, N_STYLE:]):
        part /= np.maximum(np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-12)[:, None]
    return terms


def strongest_directions(terms: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """The first right singular vectors, by subspace iteration."""
    basis = np.random.default_rng(seed).standard_normal((terms.shape[1], dimensions + 16), np.float32)
    for _ in range(10):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    inside = terms @ basis
    return (basis @ np.linalg.eigh(inside.T @ inside)[1][:, ::-1][:, :dimensions]).astype(np.float32)


@dataclass
class NeighbourModel:
    """Term weights, directions of the latent space, and the labelled vectors in it with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit(weighted(counts, self.weights) @ self.directions)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, by similarity; of all if a text has no terms."""
        share = np.full(len(counts), self.labels.mean() if len(self.labels) else 0.5)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(counts) if k else 0, 1024):
            similar = self.embed(counts[start : start + 1024]) @ self.vectors.T
            nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0).astype(float) ** 8
            total = weight.sum(axis=1)
            voted = total > 0
            share[start : start + 1024][voted] = ((weight * self.labels[nearest]).sum(axis=1) / np.where(voted, total, 1))[voted]
        return share


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def train_neighbours(docs: DataFrame, labels: DataFrame, label: str, *, key: str = "doc_id", text: str = "text",
                     sample: int = 4096, dimensions: int = 48, neighbours: int = 15, seed: int = 42) -> NeighbourModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their key, with term weights from all of ``docs``.

    ``labels`` has the key and a label of 0 or 1; other labels and null keys are left out. With no labelled
    documents the model gives every text the score 0.5.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col(f"`{key}`").alias("_key"), F.col(label).cast("double").alias("_label"))
              .join(docs.select(F.col(f"`{key}`").alias("_key")), "_key", "left_semi")
              .orderBy(F.xxhash64(F.lit(seed), "_key"), "_key").limit(sample))
    rows = docs.join(F.broadcast(chosen), F.col(f"`{key}`") == F.col("_key")).select("_key", "_label", F.col(f"`{text}`").alias("text"))

    def count(batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            held = []
            for part in slices(texts):
                for row in np.minimum(term_counts(part), 2**31 - 1).astype("<i4"):
                    terms = np.flatnonzero(row)
                    held.append((terms.astype("<i4").tobytes(), row[terms].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("_key").cast(pa.string()), batch.column("_label"),
                                              *(pa.array(column, pa.binary()) for column in zip(*held))], names=["key", "label", "terms", "counts"])

    found = sorted(rows.mapInArrow(count, "key string, label double, terms binary, counts binary").collect())
    counts = np.zeros((len(found), N_TERMS), np.int32)
    for row, one in zip(counts, found):
        row[np.frombuffer(one["terms"], "<i4")] = np.frombuffer(one["counts"], "<i4")
    weights = term_weights(docs, text) if found else np.ones(N_TERMS, np.float32)
    terms = weighted(counts, weights)
    directions = strongest_directions(terms, dimensions, seed)
    return NeighbourModel(weights, directions, unit(terms @ directions), np.array([row["label"] for row in found]), neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel, *, text: str = "text", threshold: float = 0.7, keep_text: bool = False) -> DataFrame:
    """All columns of ``docs`` (the text if ``keep_text``), with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only the text is read for a score. Null and empty texts get the share of label 1 in the training sample. Columns
    already named ``score`` or ``predicted`` are replaced.
    """
    carried = [name for name in docs.columns if name not in ("score", "predicted") and (keep_text or name != text)]
    rows = docs.select(*[f"`{name}`" for name in dict.fromkeys([*carried, text])])
    schema = rows.select(*[f"`{name}`" for name in carried]).schema.add("score", "double").add("predicted", "integer")
    # Bounded: the sample's size times the latent space's dimensions.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, text, 2 << 20):
            found = np.concatenate([shared.value.scores(term_counts(part)) for part in slices(texts)])
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in carried), pa.array(found),
                                              pa.array((found >= threshold).astype(np.int32))], names=schema.names)

    return rows.mapInArrow(score, schema)
