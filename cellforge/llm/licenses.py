"""Find licence notices in texts by patience alignment with known wordings.

Words that are unique to both sides are anchors. The longest run of anchors in the same order on both sides is
taken, and the gaps between them are aligned in the same way. The share of the wording that is aligned is its coverage.
What names the licence must be aligned as a whole, as one word more or less makes it another licence.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellforge.llm.blocks import split_words, text_blocks, text_bytes
from cellforge.llm.license_texts import NOTICES

#: Letters in lower case; other ASCII characters but digits part words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Words that can stand within a licence's name without making it another.
FILLERS = ("by", "cc", "international", "licence", "license", "public", "the", "v", "version")


def plain_texts(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with spaces for punctuation but the points within numbers: a version is one word."""
    data, offsets = text_bytes(texts)
    digit = (data >= 48) & (data <= 57)
    point = np.zeros(len(data) + 1, bool)
    point[1:-2] = (data[1:-1] == 46) & digit[:-2] & digit[2:]
    point[offsets] = False
    point[np.maximum(offsets - 1, 0)] = False
    plain = np.frombuffer(data.tobytes().translate(PLAIN), np.uint8).copy()
    plain[point[:-1]] = 46
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(plain))


def longest_increasing(values: Sequence[int]) -> list[int]:
    """The positions of a longest strictly increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for at, value in enumerate(values):
        k = bisect_left(tails, value)
        before.append(ends[k - 1] if k else -1)
        tails[k : k + 1], ends[k : k + 1] = [value], [at]
    found, at = [], ends[-1] if ends else -1
    while at >= 0:
        found.append(at)
        at = before[at]
    return found[::-1]


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of places with equal words in both, in order on both sides."""
    pairs, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, a_end, b, b_end = open_.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        here, there = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {word: at for at, word in enumerate(text[a:a_end], a)}
        anchors = [(place[word], at) for at, word in enumerate(template[b:b_end], b) if there[word] == 1 == here.get(word)]
        anchors = [anchors[k] for k in longest_increasing([at for at, _ in anchors])]
        if anchors:
            pairs += anchors
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            open_ += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:]) if u - x > 1 and v - y > 1]
    return sorted(pairs)


class Wordings:
    """The known wordings as numbers of a common vocabulary."""

    def __init__(self, notices: Sequence[tuple[str, str]], min_coverage: float):
        parts = [[part.split() for part in plain_texts(pa.array(text.split("*"), pa.string())).to_pylist()] for _, text in notices]
        words = [[word for part in one for word in part] for one in parts]
        self.names, self.min_coverage = [name for name, _ in notices], min_coverage
        self.vocabulary = pa.array(sorted({word for one in words for word in one}.union(FILLERS)))
        number = {word: k for k, word in enumerate(self.vocabulary.to_pylist())}
        self.templates = [[number[word] for word in one] for one in words]
        self.members = [np.isin(np.arange(len(number)), one) for one in self.templates]
        self.fillers = {number[word] for word in FILLERS}
        ends = [np.cumsum([0, *map(len, one)]).tolist() for one in parts]
        self.naming = [[range(*edge) for edge in list(zip(end, end[1:]))[1::2]] for end in ends]

    def named(self, k: int, pairs: list[tuple[int, int]], text: Sequence[int]) -> bool:
        """Whether what names the licence is aligned, with nothing but fillers within a name."""
        place = {there: here for here, there in pairs}
        for name in self.naming[k]:
            if any(at not in place for at in name):
                return False
            aligned = {place[at] for at in name}
            if any(at not in aligned and text[at] not in self.fillers for at in range(place[name[0]], place[name[-1]])):
                return False
        return True

    def found(self, codes: np.ndarray, ends: np.ndarray) -> list[tuple[float, int, int, int]]:
        """Coverage, wording, first and last word of each notice in the texts that ``ends`` parts; -1 is any other word."""
        hits = []
        fresh = codes >= 0
        fresh[1:] &= codes[1:] != codes[:-1]
        text_end = np.repeat(ends[1:], np.diff(ends))
        present = np.bincount(codes[codes >= 0], minlength=len(self.vocabulary)) > 0
        for k, (template, member) in enumerate(zip(self.templates, self.members)):
            if not all(present[template[at]] for name in self.naming[k] for at in name):
                continue
            mine = np.flatnonzero(fresh & member[codes])
            need = int(np.ceil(self.min_coverage * len(template)))
            if len(mine) < need:
                continue
            width = len(template) * 3 // 2 + 3
            limit = np.minimum(mine + width, text_end[mine])
            enough = np.searchsorted(mine, limit) - np.arange(len(mine)) >= need
            after, aligned, loose = -1, 0, False
            for start, end in zip(mine[enough].tolist(), limit[enough].tolist()):
                if start > after or loose:
                    part = codes[start:end].tolist()
                    pairs = align(part, template)
                    if len(pairs) >= need and pairs[0][0] == 0 and self.named(k, pairs, part):
                        if start <= after:  # the same notice, if as much of it is aligned from here on
                            if len(pairs) < aligned:
                                continue
                            hits.pop()
                        after, aligned = start + pairs[-1][0], len(pairs)
                        loose = after - start >= len(template)
                        hits.append((aligned / len(template), k, start, after))
        return hits

    def best(self, codes: np.ndarray, ends: np.ndarray) -> list[tuple[float, int, int, int]]:
        """Of notices that overlap only the one with most words aligned, then of highest coverage."""
        kept: list[tuple[float, int, int, int]] = []
        taken = np.zeros(len(codes), bool)
        for hit in sorted(self.found(codes, ends), key=lambda hit: (-hit[0] * len(self.templates[hit[1]]), -hit[0], hit[1:])):
            if not taken[hit[2] : hit[3] + 1].any():
                taken[hit[2] : hit[3] + 1] = True
                kept.append(hit)
        return sorted(kept, key=lambda hit: hit[2])


def scan_licenses(docs: DataFrame, *, key: str = "doc_id", text: str = "text", notices: Sequence[tuple[str, str]] = NOTICES,
                  min_coverage: float = 0.8) -> DataFrame:
    """Each licence notice in the texts: the key, ``license``, ``coverage``, ``start`` (code points before it) and ``passage``.

    A notice counts if at least ``min_coverage`` of a known wording is aligned with it, and all of what the wording has
    between asterisks. Texts without one, null and empty
    texts give no row; a text with several gives one for each. Repeated rows are scanned one by one. Other columns are not used.
    """
    wordings = Wordings(notices, min_coverage)
    schema = docs.select(f"`{key}`").schema.add("license", "string").add("coverage", "double").add("start", "long").add("passage", "string")

    def scan(batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, text):
            plain = plain_texts(texts)
            words, ends = split_words(plain)
            codes = pc.fill_null(pc.index_in(words, value_set=wordings.vocabulary), -1).to_numpy(zero_copy_only=False)
            hits = wordings.best(codes, ends)
            if not hits:
                continue
            data, offsets = text_bytes(texts)
            solid = np.isin(text_bytes(plain)[0], list(b" \t\n\v\f\r"), invert=True)
            parted = np.zeros(len(data) + 1, bool)
            parted[offsets[1:-1]] = True
            begins = np.flatnonzero(solid & np.r_[True, ~solid[:-1] | parted[1:-1]])
            stops = np.flatnonzero(solid & np.r_[~solid[1:] | parted[1:-1], True]) + 1
            rows = np.searchsorted(ends, [hit[2] for hit in hits], side="right") - 1
            starts = [len(data[offsets[row] : begins[hit[2]]].tobytes().decode()) for row, hit in zip(rows, hits)]
            passages = [data[begins[hit[2]] : stops[hit[3]]].tobytes().decode() for hit in hits]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows)), pa.array([wordings.names[hit[1]] for hit in hits]),
                                              pa.array([hit[0] for hit in hits]), pa.array(starts, pa.int64()), pa.array(passages)], names=schema.names)

    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(scan, schema)
