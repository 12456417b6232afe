"""Apply a caller's own per-row model to a DataFrame, loading it once per task.

The model is built by ``load_model`` inside each task, before the first Arrow
batch, and then applied to batch after batch; the key column travels with
every result so nothing has to be lined up by position afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# A model maps a batch of inputs to a frame of results with one row per input.
Model = Callable[[pd.Series], pd.DataFrame]


def apply_model(df: DataFrame, load_model: Callable[[], Model], key: str, column: str,
                result_schema: str) -> DataFrame:
    """``(key, *results)`` for every row of ``df``; ``result_schema`` names the result columns."""
    schema = f"{key} string, {result_schema}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for pdf in batches:
            out = model(pdf[column]).reset_index(drop=True)
            out.insert(0, key, pdf[key].reset_index(drop=True))
            yield out

    return df.select(key, column).mapInPandas(run, schema)


class KnownWordShare:
    """A small example model: word count and the share of words found in a lexicon.

    Built from a word list once per task; scores a batch of messages with
    vectorised pandas string operations.
    """

    result_schema = "words int, known_share double"

    def __init__(self, words: list[str]):
        self.words = frozenset(w.lower() for w in words)

    def __call__(self, texts: pd.Series) -> pd.DataFrame:
        tokens = texts.fillna("").str.lower().str.findall(r"[^\W_]+(?:'[^\W_]+)*")
        counts = tokens.map(len)
        known = tokens.map(lambda ts: sum(t in self.words for t in ts))
        share = (known / counts.where(counts > 0)).astype("float64")
        return pd.DataFrame({"words": counts.astype("int32"), "known_share": share})
