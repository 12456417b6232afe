"""A hidden Markov language model over words, trained and applied in Spark jobs.

Frequent words are symbols of their own. Each other word belongs to a class, named by its last letters; the state
gives the class, and the word's share of its class's counts gives the word. So the model needs little memory on
each executor while every count in the corpus, however many words there are, enters a text's likelihood by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.llm.blocks import split_words, text_blocks, text_bytes, with_bytes
from cellforge.session import cut_lineage

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: The token that ends each text. No word holds a space.
END = " "
N_CLASSES = 1024
PARTS = "symbols binary, offsets binary, counted binary"
#: Longer texts are trained on in parts, so that many are handled at once. A part is read with so many tokens on either side that
#: its states are those of the whole text; these tokens are counted in the parts that they belong to.
TRAINED_TOKENS, CONTEXT = 512, 32
#: So many tokens of training texts make a task.
TASK_TOKENS = 1 << 24


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(with_bytes(texts, LOWER))


def word_classes(words: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(words)
    ends, short = offsets[1:], np.diff(offsets) < 2
    before = np.where(short, 0, data[np.maximum(ends - 2, 0)]) if len(data) else ends
    return (data[ends - 1].astype(np.int64) * 31 + before * 7) % N_CLASSES


@dataclass
class Vocabulary:
    """Symbols of the frequent words (``END`` among them), with their counts, and what the classes hold."""

    words: pa.Array
    counts: np.ndarray
    class_counts: np.ndarray
    class_words: np.ndarray
    end: int = field(init=False)

    def __post_init__(self):
        self.end = pc.index(self.words, END).as_py()
        self.tokens = int(self.counts.sum() + self.class_counts.sum())
        self.distinct = int((self.counts > 0).sum() + self.class_words.sum())
        self.size = len(self.words) + N_CLASSES

    def symbols(self, words: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' symbols with their end tokens, their n + 1 offsets, and which words are in classes."""
        known = pc.index_in(words, value_set=self.words)
        rare = known.is_null().to_numpy(zero_copy_only=False)
        found = pc.fill_null(known, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        found[rare] = len(self.words) + word_classes(words.filter(pa.array(rare)))
        return np.insert(found, ends[1:], self.end), ends + np.arange(len(ends)), rare


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``word``, ``class``, ``n``. ``END`` occurs once in each text."""
    def merged(parts: list[tuple[pa.Array, np.ndarray]]) -> tuple[pa.Array, np.ndarray]:
        words = pa.concat_arrays([part[0] for part in parts]).dictionary_encode()
        return words.dictionary, np.bincount(words.indices.to_numpy(), np.concatenate([part[1] for part in parts]))

    def count(batches) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[pa.Array, np.ndarray]] = []

        def row_batch() -> pa.RecordBatch:
            words, n = merged(parts)
            parts.clear()
            return pa.RecordBatch.from_arrays([words, pa.array(word_classes(words)), pa.array(n.astype(np.int64))], names=["word", "class", "n"])

        for _, texts in text_blocks(batches, text):
            words = words_of(texts)[0].dictionary_encode()
            parts += [(words.dictionary, np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))),
                      (pa.array([END]), np.array([len(texts)]))]
            if sum(len(part[0]) for part in parts) > 1_000_000:
                yield row_batch()
        if parts:
            yield row_batch()

    counts = docs.select(f"`{text}`").mapInArrow(count, "word string, class long, n long")
    return counts.groupBy("word", "class").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int, least_count: int = 5) -> tuple[Vocabulary, DataFrame]:
    """A vocabulary of at most ``most`` frequent words (and ``END``), and the counts of all others.

    Words seen fewer than ``least_count`` times stay in the classes, which so learn what new words look like.
    """
    level = F.floor(F.log2("n") * 16)
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    total, least = 0, 1 << 30
    for row in levels:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    frequent = (level >= least) & (F.col("n") >= least_count) | (F.col("word") == END)
    found = counts.where(frequent).select("word", "n").orderBy(F.desc("n"), "word").toArrow()
    words, n = found["word"].combine_chunks(), found["n"].to_numpy()
    if END not in words.to_pylist():
        words, n = pa.array([END], pa.string()), np.zeros(1, np.int64)
    others = counts.where(~frequent)
    class_counts, class_words = np.zeros(N_CLASSES, np.int64), np.zeros(N_CLASSES, np.int64)
    for row in others.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        class_counts[row["class"]], class_words[row["class"]] = row["n"], row["words"]
    return Vocabulary(words.cast(pa.string()), n, class_counts, class_words), others


@dataclass
class MarkovModel:
    """Chances of the first state, of the next state by state, and of each symbol (rows) by state (columns)."""

    first: np.ndarray
    next: np.ndarray
    symbols: np.ndarray

    def compact(self) -> MarkovModel:
        """The same model in single precision, for training."""
        return MarkovModel(*(one.astype(np.float32) for one in (self.first, self.next, self.symbols)))

    def forward(self, symbols: np.ndarray, offsets: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The natural logarithm of each sequence's likelihood, by the scaled forward recursion over all at once.

        ``keep`` gets each step's symbols, scaled state chances, scales, and scaled chances of the symbols, longest sequences first.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, open_ = offsets[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        found, state, every = np.zeros(len(lengths)), None, np.ones(len(self.first), self.first.dtype)
        for step, n in enumerate(open_):
            now = symbols[starts[:n] + step]
            chances = self.symbols.take(now, axis=0)
            state = chances * (self.first if state is None else state[:n] @ self.next)
            scale = state @ every
            inverse = (1 / scale)[:, None]
            state *= inverse
            found[:n] += np.log(scale)
            if keep is not None:
                chances *= inverse
                keep.append((now, state, scale, chances))
        result = np.empty(len(lengths))
        result[order] = found
        return result

    def expected(self, symbols: np.ndarray, offsets: np.ndarray, counted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """The Baum-Welch statistics: expected counts of first states, of state changes, and of symbols by state; and the log-likelihood.

        ``counted`` can give for each sequence the first token that counts and the end of those that do.
        """
        lengths = np.diff(offsets)
        first, end = np.stack([np.zeros_like(lengths), lengths]) if counted is None else counted
        order = np.argsort(-lengths, kind="stable")
        first, end = first[order], end[order]
        steps: list = []
        self.forward(symbols, offsets, steps)
        likelihood, changes, posterior, later, back = 0.0, np.zeros(self.next.shape), [], None, self.next.T.copy()
        for step, (now, state, scale, chances) in reversed([*enumerate(steps)]):
            beta = np.ones_like(state)
            if later is not None:
                beta[: len(later)] = later @ back
                changes += state[: len(later)].T @ (later if whole else later * counts[: len(later), None])
            counts = ((first[: len(now)] <= step) & (step < end[: len(now)])).astype(state.dtype)
            whole = counts.all()
            likelihood += float(np.log(scale) @ counts)
            state *= beta
            posterior.append(state if whole else state * counts[:, None])
            chances *= beta
            later = chances
        every = np.concatenate(posterior).T.astype(np.float64, order="C")
        seen = np.concatenate([now for now, *_ in reversed(steps)])
        by_state = [np.bincount(seen, one, minlength=len(self.symbols)) for one in every]
        return posterior[-1].sum(axis=0), changes * self.next, np.column_stack(by_state), likelihood


def fitted(first: np.ndarray, changes: np.ndarray, symbols: np.ndarray, overall: np.ndarray, prior: float = 200.0) -> MarkovModel:
    """The model of expected counts, each state's symbols smoothed towards their overall shares."""
    return MarkovModel((first + 1) / (first + 1).sum(), (changes + 1) / (changes + 1).sum(axis=1, keepdims=True),
                       (symbols + prior * overall[:, None]) / (symbols.sum(axis=0) + prior))


def further(old: MarkovModel, new: MarkovModel, step: float = 1.6) -> MarkovModel:
    """A model beyond the new one, seen from the old: it needs fewer passes to the same optimum."""
    first, next_, symbols = (a * (b / a) ** step for a, b in ((old.first, new.first), (old.next, new.next), (old.symbols, new.symbols)))
    return MarkovModel(first / first.sum(), next_ / next_.sum(axis=1, keepdims=True), symbols / symbols.sum(axis=0))


def trained_parts(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in parts of at most ``TRAINED_TOKENS`` with their context: symbols, offsets and what counts in each part."""
    parts = [(max(start, at - CONTEXT), at, min(at + TRAINED_TOKENS, end), min(at + TRAINED_TOKENS + CONTEXT, end))
             for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for at in range(start, end, TRAINED_TOKENS)]
    first, counted, counted_end, end = np.array(parts, np.int64).reshape(-1, 4).T
    cuts = np.concatenate([[0], np.cumsum(end - first)])
    tokens = np.arange(cuts[-1]) + np.repeat(first - cuts[:-1], end - first)
    return symbols[tokens], cuts, np.stack([counted, counted_end]) - first


def encoded_parts(docs: DataFrame, vocabulary: Vocabulary, text: str) -> DataFrame:
    """The parts of all texts, a row for each block of texts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches, text):
            symbols, offsets, counted = trained_parts(*shared.value.symbols(*words_of(texts))[:2])
            yield pa.RecordBatch.from_arrays([pa.array([one.tobytes()]) for one in (symbols.astype("<i4"), offsets.astype("<i4"), counted.astype("<i4"))], names=["symbols", "offsets", "counted"])

    return cut_lineage(docs.select(f"`{text}`").mapInArrow(encode, PARTS))


def read_parts(batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns):
            symbols, offsets, counted = (np.frombuffer(one.as_buffer(), "<i4") for one in row)
            yield symbols, offsets, counted.reshape(2, -1)


def sample_parts(encoded: DataFrame, share: float, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random choice of parts from anywhere in the texts, the same for the same texts; there may be none."""
    def choose(batches) -> Iterator[pa.RecordBatch]:
        for symbols, offsets, counted in read_parts(batches):
            chosen = np.random.default_rng([seed, len(symbols), int(symbols.sum())]).random(len(offsets) - 1) < share
            lengths = np.diff(offsets)
            held = symbols[np.repeat(chosen, lengths)], np.append(0, np.cumsum(lengths[chosen])).astype("<i4"), counted[:, chosen]
            if chosen.any():
                yield pa.RecordBatch.from_arrays([pa.array([one.tobytes()]) for one in held], names=["symbols", "offsets", "counted"])

    found = [*read_parts(encoded.mapInArrow(choose, PARTS).toArrow().to_batches())]
    lengths = [np.diff(offsets) for _, offsets, _ in found]
    return (np.concatenate([np.empty(0, np.int32), *(symbols for symbols, *_ in found)]), np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int64),
            np.concatenate([np.empty((2, 0), np.int32), *(counted for *_, counted in found)], axis=1))


def train_model(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", states: int = 8, start_tokens: int = 400_000,
                start_passes: int = 20, least_gain: float = 0.001, seed: int = 42) -> MarkovModel:
    """Train by Baum-Welch passes over all texts, each from counts added up across partitions.

    They end when one raises the log-likelihood by less than ``least_gain`` a token. After the second, each goes a step beyond
    what the counts say, which is taken back if it lowers the likelihood. The first starts from a model that
    ``start_passes`` over parts of texts with about ``start_tokens`` tokens in all have made of a random one.
    """
    overall = np.concatenate([vocabulary.counts, vocabulary.class_counts]) + 0.5
    overall /= overall.sum()
    random = np.random.default_rng(seed)
    model = fitted(np.ones(states), 20 * np.eye(states) + 1, overall[:, None] * random.gamma(1, 1, (len(overall), states)) * 1e5, overall)
    if not vocabulary.tokens:
        return model
    encoded, size, before = encoded_parts(docs, vocabulary, text), vocabulary.size, -math.inf
    sample = sample_parts(encoded, min(1.0, start_tokens / vocabulary.tokens), seed)
    for _ in range(start_passes if len(sample[0]) else 0):
        model = fitted(*model.compact().expected(*sample)[:3], overall)
    # Every task sends a table of counts, so it should train on more tokens than that table has rows.
    context = docs.sparkSession.sparkContext
    encoded = encoded.coalesce(math.ceil(vocabulary.tokens / TASK_TOKENS))
    names = [f"state_{k}" for k in range(states)]
    while True:
        shared = context.broadcast(model.compact())

        def expect(batches) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2 + states + size, states))
            for parts in read_parts(batches):
                *found, likelihood = shared.value.expected(*parts)
                total[0] += found[0]
                total[1 : 1 + states] += found[1]
                total[1 + states : -1] += found[2]
                total[-1, 0] += likelihood
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), *(pa.array(total[rows, k].astype(np.float32)) for k in range(states))], names=["row", *names])

        counts = (encoded.mapInArrow(expect, "row int, " + ", ".join(f"{name} float" for name in names))
                  .groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).toArrow())
        shared.unpersist()
        total = np.zeros((2 + states + size, states))
        total[counts["row"].to_numpy()] = np.column_stack([counts[name].to_numpy() for name in names])
        if total[-1, 0] < before:
            # The last step went too far: go on from the model that it started from.
            model, before = safe, -math.inf
            continue
        new = fitted(total[0], total[1 : 1 + states], total[1 + states : -1], overall)
        if total[-1, 0] - before < least_gain * vocabulary.tokens:
            return new
        model, safe, before = new if before == -math.inf else further(model, new), new, total[-1, 0]


def score_texts(docs: DataFrame, trained_on: Column, *, key: str = "doc_id", text: str = "text", most_symbols: int = 131_072,
                states: int = 8) -> DataFrame:
    """Train on the rows where ``trained_on`` holds and score every text.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 likelihood by smoothed word counts alone) and ``score`` (log10 likelihood by the model).
    Null and empty texts consist of their end. Without training rows all words are unknown. Repeated rows are scored one by
    one. Other columns are not used.
    """
    training = docs.where(trained_on)
    counts = cut_lineage(count_words(training, text))
    vocabulary, others = frequent_words(counts, most_symbols)
    model = train_model(training, vocabulary, text=text, states=states)
    # Bounded: by the number of symbols and states.
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    every = math.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    schema = rows.drop("text").schema.add("word", "string").add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")

    def score(batches) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        frequent = len(vocabulary.words)
        base = np.concatenate([np.log10(vocabulary.counts + 0.5), np.zeros(N_CLASSES)]) - every
        within = np.concatenate([np.zeros(frequent), -np.log10(vocabulary.class_counts + 0.5 * (vocabulary.class_words + 1))])
        known = np.concatenate([vocabulary.counts > 0, np.zeros(N_CLASSES, bool)])
        for batch, texts in text_blocks(batches, max_bytes=8 << 20):
            words, ends = words_of(texts)
            symbols, offsets, rare = vocabulary.symbols(words, ends)
            found = model.forward(symbols, offsets) / math.log(10) + np.add.reduceat(within[symbols], offsets[:-1])
            # A name that no word has keeps these rows apart in the join below and spreads them.
            names = pa.array([f"{END}{row}" for row in batch.column("row").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), names, pa.array(np.diff(offsets)),
                 pa.array(np.add.reduceat(known[symbols], offsets[:-1], dtype=np.int64)), pa.array(np.add.reduceat(base[symbols], offsets[:-1])), pa.array(found)], names=schema.names)
            at = np.repeat(np.arange(len(texts)), np.diff(ends))[rare]
            n = len(at)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(at)), pa.nulls(n, batch.column("key").type), words.filter(pa.array(rare)),
                                              *(pa.nulls(n, kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names=schema.names)

    seen = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    word_score = F.when(F.col("n_tokens").isNull(), seen).otherwise(0.0)
    return (rows.mapInArrow(score, schema).join(others.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.max("key").alias(key), F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.count("n")).alias("n_known"),
                 F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.sum("base_score") + F.sum(word_score)).alias("base_score"),
                 (F.sum("score") + F.sum(word_score)).alias("score")).drop("row"))
