"""Conversations formatted as training windows with a loss mask.

A window starts with the conversation's system turn and a limited history of
the turns before it, then takes as many new turns as its token budget allows.
Running token sums give the spans, which always begin and end with a turn.
Only the assistant turns that are new in a window count for the loss.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Strings that mark turns.  Inside a text a backslash follows their first character.
CONTROL = re.compile(r"([<\[])(\\*/?(?:s>|INST\]))")
ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"

TURNS = T.ArrayType(T.StructType([
    T.StructField("role", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("target", T.BooleanType()), T.StructField("repeated", T.BooleanType())]))


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2")


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


class Windows:
    """Cuts one conversation into windows as its turns arrive, in bounded memory."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: Turn | None = None
        self.before: deque[tuple[int, Turn]] = deque()
        self.new: list[tuple[int, Turn]] = []
        self.total = self.start = 0
        self.first = True

    def add(self, turn: Turn) -> Iterator[tuple[str, list[dict]]]:
        """Take the next turn; gives the window that it closes, if any."""
        if self.first and not self.new and turn.role == "system" and self.system is None:
            self.system = turn
            return
        room = self.budget - (self.system.tokens if self.system else 0) - (self.start - self.before[0][0] if self.before else 0)
        if self.new and self.total + turn.tokens - self.start > room:
            yield self.close()
        self.new.append((self.total, turn))
        self.total += turn.tokens

    def close(self) -> tuple[str, list[dict]]:
        """Format the window gathered so far and begin the next one."""
        parts, turns, at = [], [], 0
        kept = [(self.system, not self.first)] if self.system else []
        for turn, repeated in kept + [(t, True) for _, t in self.before] + [(t, False) for _, t in self.new]:
            target = turn.role == "assistant"
            open_, text, end = ("<s>" if target else f"[INST] {escape(turn.role)}: "), escape(turn.text), "</s>\n" if target else " [/INST]\n"
            turns.append({"role": turn.role, "start": at + len(open_), "end": at + len(open_) + len(text),
                          "target": target and not repeated, "repeated": repeated})
            parts += [open_, text, end]
            at += len(open_) + len(text) + len(end)
        self.before.extend(self.new)
        while self.before and self.total - self.before[0][0] > self.history:
            self.before.popleft()
        self.new, self.start, self.first = [], self.total, False
        return "".join(parts), turns


def format_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", budget: int = 2048, history: int = 256,
                         tokens: Column | None = None) -> DataFrame:
    """``(conversation, window, text, turns)``: the training windows of every conversation.

    ``turns`` gives role and character span of each turn in the window's
    text, whether it is a target of the loss, and whether it repeats an
    earlier window.  ``tokens`` counts the tokens of a turn; by default words
    and punctuation marks.  A window exceeds ``budget`` only when its system
    turn, history and a single new turn do.  Turns are ordered by number, then role and text; nulls come
    first and null roles and texts are empty.  Repeated rows are turns of
    their own.
    """
    rows = df.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                     F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
                     (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\w+|[^\w\s]")) if tokens is None else tokens).alias("tokens"))
    kind = df.schema[conversation].dataType
    schema = T.StructType([T.StructField(conversation, kind), T.StructField("window", T.LongType()),
                           T.StructField("text", T.StringType()), T.StructField("turns", TURNS)])

    def run(batches):
        current, windows, number, done = None, None, 0, []

        def record() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], key_type), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()),
                 pa.array(columns[3], turns_type)], names=schema.names)

        turns_type = pa.list_(pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                         ("target", pa.bool_()), ("repeated", pa.bool_())]))
        for batch in batches:
            key_type = batch.schema.field("conversation").type
            for key, role_, text_, n in zip(*(batch.column(c).to_pylist() for c in ("conversation", "role", "text", "tokens")),
                                            strict=True):
                if windows is None or key != current:
                    if windows is not None:
                        done.append((current, number, *windows.close()))
                    current, windows, number = key, Windows(budget, history), 0
                for window in windows.add(Turn(role_, text_, n)):
                    done.append((current, number, *window))
                    number += 1
                if len(done) >= 500:
                    yield record()
        if windows is not None:
            done.append((current, number, *windows.close()))
            yield record()

    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(run, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the loss text of each conversation, read back from its windows."""
    windows = format_conversations(conversations)
    turns = windows.select("conv_id", "window", F.length("text").alias("chars"), F.posexplode("turns").alias("place", "t"),
                           "text").select(
        "conv_id", "window", "place", F.when(F.col("place") == 0, F.col("chars")).otherwise(0).alias("chars"), "t.*",
        unescape(F.substring("text", F.col("t.start") + 1, F.col("t.end") - F.col("t.start"))).alias("said"))
    new = ~F.col("repeated")
    every = F.sort_array(F.collect_list(F.when(new, F.struct("window", "place", "role", "said", "target"))))
    per = turns.groupBy("conv_id").agg(every.alias("turns"), F.sum("chars").alias("formatted_chars"))
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]), lambda t: t["said"]), "")
    return per.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["said"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
