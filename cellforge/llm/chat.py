"""Format conversations as training windows of bounded length.

A turn is written as ``<s>role``, a line break, its text and ``</s>``. Control strings inside a text get a backslash
after their first character, and are read back without it. Running sums of the turns' tokens choose spans of whole
turns. Each window starts with the conversation's system turn and some of the turns before its span; the loss mask covers the texts of
assistant turns in the span alone, so each is a target once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cellforge.llm.blocks import text_blocks
from cellforge.llm.packing import encode_text
from cellforge.session import cut_lineage

#: Control strings of this and of common other templates: their first character, and what follows it.
CONTROL = r"(<)(\\*)(?=/?s>|</?SYS>>|\|)|(\[)(\\*)(?=/?INST\])"
ADDED, WRITTEN = re.compile(CONTROL), re.compile(CONTROL.replace(r"\\*", r"\\+"))
TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)
#: A long conversation is handled in pieces of so many windows.
PIECE = 64


def escaped(text: str) -> str:
    return ADDED.sub(lambda m: f"{m[1] or m[3]}\\{m[2] or m[4] or ''}", text)


def unescaped(text: str) -> str:
    return WRITTEN.sub(lambda m: (m[1] or m[3]) + (m[2] or m[4])[1:], text)


def written_turn(role: str, text: str) -> str:
    return f"<s>{quote(role, safe=' ')}\n{escaped(text)}</s>"


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of all turns in a formatted text."""
    return [(unquote(role), unescaped(body)) for role, body in TURN.findall(text)]


@dataclass
class Turn:
    position: int
    tokens: int
    role: str
    text: str
    new: bool


def windows(turns: list[Turn], budget: int, history: int) -> Iterator[tuple[int, list[Turn], int]]:
    """Spans of new turns as (first position, turns of the window, how many of them come before the span)."""
    system = [turn for turn in turns if turn.position == 0 and turn.role == "system"]
    turns = [turn for turn in turns if turn not in system or turn.new]
    total = np.concatenate([[0], np.cumsum([turn.tokens for turn in turns])])
    start = next((at for at, turn in enumerate(turns) if turn.new), len(turns))
    while start < len(turns):
        kept = system if turns[start].position else []
        room = budget - sum(turn.tokens for turn in kept)
        first = int(np.searchsorted(total, total[start] - min(history, max(0, room - turns[start].tokens))))
        first = max(first, int(bool(kept) and turns[0] is kept[0]))
        end = max(start + 1, int(np.searchsorted(total, total[first] + room, side="right")) - 1)
        yield turns[start].position, kept + turns[first:end], len(kept) + start - first
        start = end


def numbered(turns: DataFrame) -> DataFrame:
    """The turns with ``position`` (from 0) and ``before`` (tokens ahead of them) in their conversation.

    Ranges of (conversation, turn) are summed up first and then added, so that a long conversation is spread over tasks.
    """
    order = ["turn", "role", "text"]
    ranged = turns.repartitionByRange("conv", "turn", "role").withColumn("part", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    parts = ranged.groupBy("conv", "part").agg(F.count("*").alias("n"), F.sum("tokens").alias("sum"))
    ahead = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("conv").alias("of"), F.col("part").alias("in_part"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("rows_ahead"),
                         F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("conv", "part").orderBy(*order)
    return (ranged.withColumn("position", F.row_number().over(within) - 1)
            .withColumn("before", F.coalesce(F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .join(parts, F.col("conv").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
            .select("conv", "role", "text", "tokens", (F.col("position") + F.col("rows_ahead")).alias("position"), (F.col("before") + F.col("ahead")).alias("before")))


def format_conversations(turns: DataFrame, ranks_file: str, *, key: str = "conv_id", budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of at most ``budget`` tokens for all conversations (rows with the key, ``turn``, ``role``, ``text``).

    Returns the key, ``first_turn`` (position of the window's first new turn), ``n_before`` (turns ahead of it: the system turn and
    up to ``history`` tokens of history), ``n_turns`` (all), ``n_tokens``, ``text`` and ``targets`` (start and end of each
    assistant text to learn, in code points). A turn is never cut: one longer than the budget makes a longer window. Turns are ordered
    by turn (null first), role and text; repeated rows are turns of their own; null roles and texts count as empty. Other columns are not used.
    """
    rows = turns.select(F.col(f"`{key}`").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    schema = rows.select("*").schema.add("tokens", "long")

    def measure(batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            sizes = [len(encode_text(written_turn(role, text), ranks_file)) for role, text in zip(batch.column("role").to_pylist(), texts.to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], names=schema.names)

    placed = cut_lineage(numbered(cut_lineage(rows.mapInArrow(measure, schema)))).withColumn("new", F.lit(True))
    length = PIECE * budget
    placed = placed.withColumn("piece", F.floor(F.col("before") / length))
    late = placed.where(F.col("before") >= (F.col("piece") + 1) * length - history).withColumn("piece", F.col("piece") + 1)
    system = placed.where((F.col("position") == 0) & (F.col("role") == "system"))
    later = placed.where("piece > 0").select(F.col("conv").alias("of"), F.col("piece").alias("to")).distinct()
    system = system.join(later, F.col("conv").eqNullSafe(F.col("of"))).withColumn("piece", F.col("to")).drop("of", "to")
    known = late.unionByName(system).withColumn("new", F.lit(False)).dropDuplicates(["conv", "piece", "position"])
    turn = F.struct("position", "tokens", "role", "text", "new")
    # A piece's tokens bound the list.
    pieces = placed.unionByName(known).groupBy("conv", "piece").agg(F.sort_array(F.collect_list(turn)).alias("turns")).drop("piece")
    out = pieces.select("conv").withColumnRenamed("conv", key).schema
    for name, kind in {"first_turn": "long", "n_before": "long", "n_turns": "long", "n_tokens": "long", "text": "string"}.items():
        out = out.add(name, kind)
    targets = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                found = []
                for first, held, before in windows([Turn(**turn) for turn in batch.column("turns")[at].as_py()], budget, history):
                    parts, spans, length = [], [], 0
                    for k, turn in enumerate(held):
                        parts.append(written_turn(turn.role, turn.text))
                        length += len(parts[-1])
                        if k >= before and turn.role == "assistant":
                            spans.append({"start": length - len("</s>") - len(escaped(turn.text)), "end": length - len("</s>")})
                    found.append((first, before, len(held), sum(turn.tokens for turn in held), "".join(parts), spans))
                if found:
                    columns = list(zip(*found))
                    yield pa.RecordBatch.from_arrays([batch.column("conv").take(pa.array([at] * len(found))), *(pa.array(c, pa.int64()) for c in columns[:4]),
                                                      pa.array(columns[4], pa.string()), pa.array(columns[5], targets)], names=out.names)

    return pieces.mapInArrow(write, out.add("targets", ArrayType(StructType().add("start", "long").add("end", "long"))))
