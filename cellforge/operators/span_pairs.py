"""Pairs of a post's drug and side-effect mentions, with what lies between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pairs made at once, or those of one drug mention if they are more.
AT_ONCE = 100_000
#: No message is as long, so that a post's number times this plus an offset orders the spans of many posts.
LONGEST = 1 << 31


class Spans:
    """The spans of a list column, sorted within each post, none inside another."""

    def __init__(self, lists: pa.ListArray):
        self.rows = lists.flatten()
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        self.first, self.counts = np.cumsum(counts) - counts, counts
        self.post = np.repeat(np.arange(len(lists)), counts)
        self.start, self.stop = self["start"], self["stop"]
        self.starts, self.stops = self.post * LONGEST + self.start, self.post * LONGEST + self.stop

    def __getitem__(self, field: str) -> np.ndarray:
        return self.rows.field(field).to_numpy().astype(np.int64)

    def inside(self, post: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How many spans lie wholly between ``start`` and ``stop``."""
        found = np.searchsorted(self.stops, post * LONGEST + stop, "right") - np.searchsorted(self.starts, post * LONGEST + start)
        return np.maximum(found, 0)


def pairs(batches) -> Iterator[pa.RecordBatch]:
    """A row for each drug and side effect of a post that do not overlap."""
    for batch in batches:
        drugs, effects, splits = (Spans(batch.column(name)) for name in ("drugs", "effects", "splits"))
        d_first, d_last, s_first, s_last = drugs["first_word"], drugs["last_word"], effects["first_word"], effects["last_word"]
        partners = effects.counts[drugs.post]
        made = np.cumsum(partners)
        begin = 0
        while begin < len(made):
            end = max(begin + 1, int(np.searchsorted(made, made[begin] - partners[begin] + AT_ONCE, "right")))
            n = partners[begin:end]
            d = np.repeat(np.arange(begin, end), n)
            s = effects.first[drugs.post[d]] + np.arange(len(d)) - np.repeat(np.cumsum(n) - n, n)
            begin = end
            apart = (drugs.stop[d] <= effects.start[s]) | (effects.stop[s] <= drugs.start[d])
            d, s = d[apart], s[apart]
            ahead, post = drugs.stop[d] <= effects.start[s], drugs.post[d]
            gap = post, np.where(ahead, drugs.stop[d], effects.stop[s]), np.where(ahead, effects.start[s], drugs.start[d])
            words = np.where(ahead, s_first[s] - d_last[d], d_first[d] - s_last[s]) - 1
            numbers = {"drug_start": drugs.start[d], "drug_stop": drugs.stop[d], "se_start": effects.start[s], "se_stop": effects.stop[s]}
            between = {"distance": words, "drugs_in_between": drugs.inside(*gap), "se_in_between": effects.inside(*gap), "sentences_in_between": splits.inside(*gap)}
            texts = {"drug_text": drugs.rows.field("text").take(pa.array(d)), "effect_text": effects.rows.field("text").take(pa.array(s))}
            columns = {"row_key": batch.column("row_key").take(pa.array(post)), **{k: pa.array(v, pa.int32()) for k, v in numbers.items()},
                       **texts, **{k: pa.array(v, pa.int32()) for k, v in between.items()}}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
