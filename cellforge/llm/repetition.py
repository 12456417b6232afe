"""Quality rules on repetition, from a suffix array over each text's words.

The suffixes of a text are sorted by prefix doubling. The longest common prefix of neighbours
in that order gives, for each position, the longest run of words that also starts elsewhere in the
text. The union of these runs is the repeated part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellforge.llm.blocks import split_words, sums, text_blocks, text_bytes, word_codes

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"


def _ranks(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element the number of smaller ones, and the positions of those that are not unique."""
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(key)))
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.repeat(starts, counts)
    return ranks, order[np.repeat(counts > 1, counts)]


def repeat_lengths(codes: np.ndarray, offsets: np.ndarray, min_words: int = 5) -> np.ndarray:
    """For each word the length of the longest run from it that also starts elsewhere in its text.

    Several texts are handled at once: ``offsets`` parts them, and a run never leaves its text.
    Lengths below ``min_words`` are given as 0.
    """
    n = len(codes)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    counts = np.diff(offsets)
    end = np.repeat(offsets[1:], counts)
    rank, tied = _ranks(np.repeat(np.arange(len(counts)), counts) * (codes.max() + 1) + codes)
    levels, width, candidates = [rank.astype(np.int32)], 1, tied
    while len(tied):
        after = tied + width
        second = np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        inner, still = _ranks(rank[tied] * (n + 1) + second)
        # The tied ones hold whole groups, so the place within the group refines the group's rank.
        group, _ = _ranks(rank[tied])
        rank = rank.copy()
        rank[tied] += inner - group
        tied, width = tied[still], width * 2
        levels.append(rank.astype(np.int32))
        if width <= min_words:
            candidates = tied
    suffixes = candidates[np.argsort(rank[candidates], kind="stable")]
    left, right = suffixes[:-1], suffixes[1:]
    near = levels[0][left] == levels[0][right]
    left, right = left[near], right[near]
    common = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < end[left]) & (b < end[right])
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common += same * (1 << k)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    longest[longest < min_words] = 0
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which words lie in the union of the runs that start at each position."""
    starts = np.flatnonzero(lengths)
    edge = np.zeros(len(lengths) + 1, np.int64)
    edge[starts] += 1
    np.subtract.at(edge, starts + lengths[starts], 1)
    return np.cumsum(edge[:-1]) > 0


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    lists = pc.split_pattern(texts, "\n")
    lines, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(texts)), counts)
    full = pc.not_equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False)
    codes = word_codes(lines)
    row, codes = row[full], codes[full]
    unique = np.unique(row * (codes.max(initial=0) + 1) + codes) // (codes.max(initial=0) + 1)
    return np.bincount(row, minlength=len(texts)) - np.bincount(unique, minlength=len(texts))


def apply_repetition_rules(docs: DataFrame, text: str = "text", *, min_words: int = 10, window: int = 5,
                           max_repeat_percent: int = 20, max_covered: float = 0.2,
                           max_repeat_words: int = 40, keep_text: bool = False) -> DataFrame:
    """Measure every text's repetition and say which to keep; all columns of ``docs`` stay, the text if ``keep_text``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in runs of
    ``window`` or more that occur twice), ``covered`` (their share of the characters), ``longest_repeat``
    (words), ``base_failed`` and ``kept``. A text fails the base rules with fewer than ``min_words`` words or
    more than ``max_repeat_percent`` repeated words. It is kept if it passes them, its covered share is at
    most ``max_covered`` and no repeat is longer than ``max_repeat_words``. A null text counts as empty, so it is
    not kept. Rows that repeat are judged one by one. Columns named like the added ones are replaced.
    """
    added = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "covered": "double", "longest_repeat": "long",
             "base_failed": "boolean", "kept": "boolean"}
    carried = [f for f in docs.schema.fields if f.name not in added and (keep_text or f.name != text)]
    symbol, letter = np.zeros(256, bool), np.ones(256, bool)
    symbol[list(SYMBOLS)] = True
    letter[list(WHITE_SPACE)] = False
    letter[0x80:0xC0] = False  # a character counts by its first byte

    def judge(batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, text):
            data, at = text_bytes(texts)
            words, ends = split_words(texts)
            lengths = repeat_lengths(word_codes(words), ends, window)
            inside = covered(lengths)
            chars = pc.utf8_length(words).to_numpy(zero_copy_only=False)
            n_words, word_chars, repeated = np.diff(ends), sums(letter[data], at), sums(inside, ends)
            share = sums(inside * chars, ends) / np.maximum(word_chars, 1)
            longest = np.zeros(len(texts), np.int64)
            np.maximum.at(longest, np.repeat(np.arange(len(texts)), n_words), lengths)
            failed = (n_words < min_words) | (100 * repeated > max_repeat_percent * n_words)
            values = [n_words, word_chars, sums(symbol[data], at), _repeated_lines(texts), repeated, share, longest,
                      failed, ~failed & (share <= max_covered) & (longest <= max_repeat_words)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in carried), *map(pa.array, values)],
                                             names=[*(f.name for f in carried), *added])

    fields = docs.select(*[f"`{f.name}`" for f in carried]).schema
    for name, kind in added.items():
        fields = fields.add(name, kind)
    return docs.select(*[f"`{name}`" for name in dict.fromkeys([*(f.name for f in carried), text])]).mapInArrow(judge, fields)
