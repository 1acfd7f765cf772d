"""Repair of damaged conversations by the cheapest edits.

A well-formed conversation is one system turn at most, then turns of user and
assistant in alternation, the assistant's last. Walking backwards over the rows
gives, for every role a repaired conversation may have reached, the cost of the
cheapest way to its end. Only about the square root of these cost vectors are
kept; each block between two of them is computed once more when the edits are
written from first to last, the first letter in alphabetical order winning a tie.

The rows of a conversation come to one task in order, twice: first a few bytes
each, from which the edits are found, then the texts, which pass through.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5  # keeping a row costs nothing

# Roles reached so far: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the user or assistant turn that may follow each
NAMES = ("", "system", "user", "assistant")
LEGAL = ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))

Costs = tuple[float, ...]


def _with_inserts(costs: list[float]) -> Costs:
    for _ in range(2):  # more than two turns in a row are never worth inserting
        for reached, following in enumerate(NEXT):
            costs[reached] = min(costs[reached], INSERT + costs[following])
    return tuple(costs)


END = _with_inserts([0, math.inf, math.inf, 0])


def _use(after: Costs, reached: int, role: int, cut: int) -> tuple[float, float]:
    """Costs to the end if the row is kept, and if it gets the role that may follow."""
    fits = role == NEXT[reached] or (role == SYSTEM and reached == NONE)
    keep = after[role] + TRUNCATED * cut if fits else math.inf
    return keep, after[NEXT[reached]] + REROLE + TRUNCATED * cut


def _before(after: Costs, row: int) -> Costs:
    """Cost vector before a row, from the one after it; ``row`` is 3 * role + fault."""
    role, fault = divmod(row, 3)
    costs = [DELETE + cost for cost in after]
    if fault < 2:
        costs = [min(cost, *_use(after, reached, role, fault)) for reached, cost in enumerate(costs)]
    return _with_inserts(costs)


def cheapest_edits(rows: bytes) -> tuple[int, Iterator[tuple[str, int]]]:
    """Cost and edits that make the rows a well-formed conversation.

    A row is 3 * role + fault: role 0 for any but system, user and assistant (1
    to 3); fault 1 for a truncated text, 2 for a row that must go. An edit is a
    letter (Delete, Insert, Keep, Rerole) and the role reached. Of equally cheap
    edits the alphabetically first are taken.
    """
    size = max(1, math.isqrt(len(rows)))
    costs, kept = END, {len(rows): END}
    for at in reversed(range(len(rows))):
        costs = _before(costs, rows[at])
        if at % size == 0:
            kept[at] = costs
    return int(costs[NONE]), _walk(rows, size, kept)


def _walk(rows: bytes, size: int, kept: dict[int, Costs]) -> Iterator[tuple[str, int]]:
    reached = NONE
    for start in range(0, len(rows), size):
        stop = min(start + size, len(rows))
        block = [kept[stop]]
        for at in reversed(range(start, stop)):
            block.append(_before(block[-1], rows[at]))
        for row in rows[start:stop]:
            here, after = block.pop(), block[-1]
            while here[reached] != DELETE + after[reached] and here[reached] == INSERT + here[NEXT[reached]]:
                reached = NEXT[reached]
                yield "I", reached
            role, fault = divmod(row, 3)
            if here[reached] == DELETE + after[reached]:
                yield "D", reached
            elif here[reached] == _use(after, reached, role, fault)[0]:
                reached = role
                yield "K", reached
            else:
                reached = NEXT[reached]
                yield "R", reached
    while END[reached]:
        reached = NEXT[reached]
        yield "I", reached


class _Conversation:
    """One conversation as it streams by: its rows' codes first, then its messages."""

    def __init__(self, name):
        self.name, self.codes, self.seen, self.turns = name, bytearray(), bytearray(), []
        self.gaps, self.edits, self.cost = 0, None, 0
        self.audit, self.digest, self.messages = [], hashlib.sha256(), 0

    def note(self, turn: int | None, code: int, seen: int) -> None:
        self.codes.append(code)
        self.seen += seen.to_bytes(8, "little", signed=True)
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn]
            elif turn != self.turns[1]:  # turns come in ascending order
                self.gaps += turn - self.turns[1] - 1
                self.turns[1] = turn

    def plan(self) -> None:
        codes = np.frombuffer(bytes(self.codes), np.uint8).copy()
        roles, faults = codes // 3, codes % 3
        again = np.ones(len(codes), bool)
        again[np.unique(np.frombuffer(bytes(self.seen), np.int64), return_index=True)[1]] = False
        again &= faults != 2
        self.blank, self.duplicate = int((faults == 2).sum()), int(again.sum())
        self.truncated = int(((faults == 1) & ~again).sum())
        pairs = 4 * roles[:-1] + roles[1:]
        self.illegal = int((~np.isin(pairs, [4 * a + b for a, b in LEGAL])).sum())
        faults[again] = 2
        self.cost, self.edits = cheapest_edits((3 * roles + faults).tobytes())

    def _write(self, letter: str, role: str | None, text: str | None) -> tuple:
        self.audit.append(letter)
        if letter == "D":
            return self.name, None, "D", role, text
        self.digest.update((("\n" if self.messages else "") + f"{role or ''}:{text or ''}").encode())
        self.messages += 1
        return self.name, self.messages, letter, role, text

    def message(self, role: str | None, text: str | None) -> Iterator[tuple]:
        """The row as repaired, after the turns inserted before it."""
        if self.edits is None:
            self.plan()
        for letter, reached in self.edits:
            if letter != "I":
                yield self._write(letter, NAMES[reached] if letter == "R" else role, text)
                return
            yield self._write("I", NAMES[reached], "")

    def close(self) -> Iterator[tuple]:
        """Turns inserted after the last row."""
        if self.edits is None:
            self.plan()
        for letter, reached in self.edits:
            yield self._write(letter, NAMES[reached], "")

    def summary(self) -> tuple:
        counts = (self.gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost)
        return (self.name, *counts, "".join(self.audit), self.digest.hexdigest())


MESSAGES = "place bigint, edit string, role string, text string"
REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def _stream(summaries: bool, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []

        def finished() -> list[tuple]:
            last = list(current.close())
            return [current.summary()] if summaries else last

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema
            )

        for batch in batches:
            for name, step, turn, code, seen, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or name != current.name:
                    if current is not None:
                        out += finished()
                    current = _Conversation(name)
                if step == 1:
                    current.note(turn, code, seen)
                elif step == 2:
                    rows = list(current.message(role, text))
                    out += [] if summaries else rows
            if out:
                yield batch_of(out)
                out = []
        if current is not None:
            yield batch_of(finished())

    return run


def _row_code(role: Column, text: Column) -> Column:
    """3 * role + fault of a row, duplicates aside."""
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NONE)
    words = F.rtrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    fault = F.when(words == "", 2).when(F.right(words, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    return (3 * kind + fault).cast("int")


def _repair(rows: DataFrame, ids: DataFrame | None, id_col: str, summaries: bool) -> DataFrame:
    spark = rows.sparkSession
    ship_package(spark)
    name, role, text = F.col(id_col).cast("bigint"), F.col("role"), F.col("text")
    seen = F.xxhash64(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    none = F.lit(None).cast("string")
    first = F.struct(F.lit(1).alias("step"), _row_code(role, text).alias("code"), none.alias("role"), none.alias("text"))
    then = F.struct(F.lit(2).alias("step"), F.lit(None).cast("int").alias("code"), role.alias("role"), text.alias("text"))
    columns = ["conv_id", "step", "turn", "code", "seen", "role", "text"]
    steps = rows.select(
        name.alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        seen.alias("seen"),
        F.coalesce(role, F.lit("")).alias("tie"),
        F.inline(F.array(first, then)),
    )
    if ids is not None:
        steps = steps.unionByName(ids.select(name.alias("conv_id"), F.lit(0).alias("step")), allowMissingColumns=True)
    steps = (
        steps.filter("conv_id is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "step", F.asc_nulls_first("turn"), "tie", "seen")
        .select(columns)
    )
    schema = f"conv_id bigint, {REPORT if summaries else MESSAGES}"
    fields = {"bigint": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(c.split()[0], fields[c.split()[1]]) for c in schema.split(", ")])
    return steps.mapInArrow(_stream(summaries, arrow), schema)


def repair_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Messages of every conversation after the cheapest edits.

    ``rows`` has the conversation's id, turn, role and text. Rows of one
    conversation follow each other by turn (null first), those of one turn by
    role and then by a hash of role and text. A role counts by its first letter:
    s, u or a. A row is blank if its text has nothing but white space, a
    duplicate if role and text occurred before, truncated if the text does not
    end in a full stop, exclamation or question mark. Blank rows and duplicates
    must be deleted (cost 2, as for any row); a changed role costs 1, an inserted
    empty turn 5, a truncated row that stays 5.

    Returns conv_id, place (from 1; null for a deleted row), edit (Delete,
    Insert, Keep or Rerole by its first letter), role and text. Null roles and
    texts count as empty. Rows without a conversation's id are left out. Other
    columns are ignored. A conversation of any length streams through one task,
    which keeps some twenty bytes for each of its rows.
    """
    return _repair(rows, None, id_col, summaries=False)


def repair_report(rows: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """Faults, edits and a digest of the repaired messages, one row per conversation.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other. ``cost``
    and ``audit`` are the cost and the letters of the edits, ``repaired_sha256``
    the digest of the repaired messages written as role:text, one a line.
    Conversations in ``ids`` without any row are reported with zeros. See
    :func:`repair_conversations` for the rules.
    """
    return _repair(rows, ids, id_col, summaries=True)
