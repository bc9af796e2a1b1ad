"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. Turns may be kept, given another role, deleted or
inserted. The least costs of finishing from each of the four places in that
pattern form a vector, and a turn turns one such vector into another. Up to a
constant there are only a few vectors, so the effect of every block of four
turns on every vector is computed once. A conversation is then read from its
end, block by block, by table lookup. To find the edits, it is walked from its
start: each block is expanded backward into its single turns, and the
alphabetically first edit that keeps the cost least is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.plans.versions import write_version
from ledgerloom.session import run_folder

BLOCK = 4  # turns looked up at once
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # costs; the last is for keeping a truncated turn
SPACE = " \t\n\x0b\f\r"

# Places in the pattern: at the start, after the system, a user or an assistant turn.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "-": {}}
NEXT = [2, 2, 3, 2]  # where the only turn that can be made here leads
MADE = ["user", "user", "assistant", "user"]  # and its role
DONE = (0, 4, 2, 0)  # least cost at the end of a conversation: complete the pair

# Codes of a turn: 0 must go; then its initial, whole or truncated.
CODES = [None, *((initial, cut) for cut in (False, True) for initial in "sua-")]


def _choices(code: int, place: int) -> list[tuple[str, int, int]]:
    """Edits of a turn at a place: letter, cost, next place."""
    found = [("D", DELETE, place)]
    if code:
        initial, cut = CODES[code]
        if place in AFTER[initial]:
            found.append(("K", KEEP + cut * CUT_OFF, AFTER[initial][place]))
        found.append(("R", REROLE + cut * CUT_OFF, NEXT[place]))
    return found


def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _choices(code, place)) for place in range(4)]
    for _ in range(4):
        costs = [min(costs[p], INSERT + costs[NEXT[p]]) for p in range(4)]
    return tuple(costs)


class BlockTables:
    """What single turns and blocks of turns do to each cost vector."""

    def __init__(self) -> None:
        self.vectors, number, steps = [DONE], {DONE: 0}, []
        for vector in self.vectors:  # grows while it is read
            step = []
            for code in range(len(CODES)):
                costs = _before(code, vector)
                low = min(costs)
                costs = tuple(c - low for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                step.append((number[costs], low))
            steps.append(step)
        table = np.array(steps).transpose(2, 1, 0)  # [next or cost, code, vector]
        self.turn, self.turn_cost = table
        to, cost = self.turn, self.turn_cost
        for _ in range(BLOCK - 1):  # put one more turn before the block
            first = self.turn[:, to]
            cost = (cost[None] + self.turn_cost[:, to]).reshape(-1, to.shape[1])
            to = first.reshape(-1, to.shape[1])
        self.block, self.block_cost = to.tolist(), cost.tolist()
        self.expand = lru_cache(1 << 16)(self._expand)

    def _expand(self, codes: bytes, after: int, place: int) -> tuple[str, int]:
        """The edits of a few turns from ``place`` on, and where they lead,
        given the number of the cost vector behind them."""
        behind = [after]
        for code in reversed(codes):
            behind.append(int(self.turn[code, behind[-1]]))
        edits = ""
        for code, after in zip(codes, behind[-2::-1]):
            left = self.vectors[after]
            here = _before(code, left)
            while True:
                options = [(letter, cost + left[to], to) for letter, cost, to in _choices(code, place)]
                options.append(("I", INSERT + here[NEXT[place]], NEXT[place]))
                letter, place = min((letter, to) for letter, cost, to in options if cost == here[place])
                edits += letter
                if letter != "I":
                    break
        return edits, place

    def solve(self, codes: bytes) -> tuple[int, str]:
        """The least cost of a conversation and the first of its cheapest
        edits, by alphabet."""
        head = len(codes) % BLOCK
        number = np.frombuffer(codes[head:], np.uint8).reshape(-1, BLOCK) @ (len(CODES) ** np.arange(BLOCK)[::-1])
        after, cost, behind = 0, 0, []
        for block in reversed(number.tolist()):
            behind.append(after)
            cost += self.block_cost[block][after]
            after = self.block[block][after]
        edits, place = self.expand(codes[:head], after, 0)
        for code in reversed(codes[:head]):
            cost += int(self.turn_cost[code, after])
            after = int(self.turn[code, after])
        cost += self.vectors[after][0]
        parts = [edits]
        for at, after in zip(range(head, len(codes), BLOCK), reversed(behind)):
            edits, place = self.expand(codes[at : at + BLOCK], after, place)
            parts.append(edits)
        return cost, "".join(parts) + "I" * (DONE[place] // INSERT)


@lru_cache(maxsize=1)
def _tables() -> BlockTables:
    return BlockTables()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Sorted batches by conversation; the parts of one are read as they come."""

    def runs() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch.column("conv_id"))
            start = 0
            for end, key in zip(encoded.run_ends.to_pylist(), encoded.values.to_pylist()):
                yield key, batch.slice(start, end - start)
                start = end

    for key, parts in groupby(runs(), lambda run: run[0]):
        yield key, (part for _, part in parts)


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def mark_faults(turns: DataFrame) -> DataFrame:
    """Number the rows of ``conv_id``, ``turn``, ``role``, ``text`` and name
    each one's first fault: ``blank`` (nothing but white space), ``duplicate``
    (role and text came earlier in the conversation) or ``truncated`` (the
    last character is no full stop, exclamation or question mark).

    A null role or text counts as one space, so a null text is blank. Rows go
    by ``turn``, nulls first, equal ones as stored. Rows with a null
    ``conv_id`` form one conversation.
    """
    folder = run_folder(turns.sparkSession, "turn_repair")
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *filled)
    same = F.md5(F.to_json(F.struct("conv_id", "role", "text")))
    rows = write_version(turns.select("*", F.monotonically_increasing_id().alias("row"), same.alias("same")), folder, "rows")
    # equal turns are few beside all turns, and only they are joined
    first = rows.groupBy("same").agg(F.min(F.struct("turn", "row")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    end = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("first.row") != F.col("row"), "duplicate")
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    )
    marked = rows.join(first.drop("n"), "same", "left")
    return write_version(marked.select("conv_id", "turn", "row", "role", "text", fault.alias("fault")), folder, "marked")


_PLAN = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [T.StructField("audit", T.StringType())]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _plan(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tables, out = _tables(), []
    legal = {b"su", b"ua", b"au"}
    for key, parts in _conversations(batches):
        codes, initials, counts, distinct, low, last = bytearray(), bytearray(), [0, 0, 0], 0, None, None
        for part in parts:
            fault = part.column("fault").to_numpy(zero_copy_only=False)
            initial = part.column("initial").to_numpy(zero_copy_only=False)
            codes += np.where(fault >= 3, initial + 4, np.where(fault > 0, 0, initial)).astype(np.uint8).tobytes()
            initials += np.frombuffer(b"?sua-", np.uint8)[initial].tobytes()
            counts = [n + int(np.count_nonzero(fault == i)) for i, n in enumerate(counts, 1)]
            turns = part.column("turn").drop_null().to_numpy()
            if len(turns):
                distinct += int(np.count_nonzero(np.diff(turns))) + (last is None or turns[0] != last)
                low, last = (turns[0] if low is None else low), turns[-1]
        cost, audit = tables.solve(bytes(codes))
        pairs = np.frombuffer(initials, np.uint8).astype(np.int64)
        good = np.isin(pairs[:-1] << 8 | pairs[1:], [p[0] << 8 | p[1] for p in legal])
        gaps = 0 if last is None else int(last - low) + 1 - distinct
        out.append((key, gaps, *counts, int(np.count_nonzero(~good)), cost, audit))
        if len(out) == 4096:
            yield _batch(out, schema)
            out = []
    if out:
        yield _batch(out, schema)


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), counts of
    first faults, neighbours whose roles do not follow each other
    (``illegal``), the least ``cost`` of a repair, and its edits in order
    (``audit``): Delete, Insert, Keep, Rerole.

    ``marked`` comes from ``mark_faults``. Keeping a turn costs 0, another
    role or a new turn 2, a deletion 3, and keeping a truncated turn 1 more;
    blank and repeated turns have to go. Among equal costs the alphabetically
    first audit is taken. A task holds two bytes for each turn of the
    conversation that it reads, less than the audit takes.
    """
    initial = F.coalesce(F.expr("nullif(locate(left(role, 1), 'sua'), 0)"), F.lit(4))
    initial = F.when(F.col("role") == "", 4).otherwise(initial).cast("int")
    fault = F.expr("coalesce(array_position(array('blank', 'duplicate', 'truncated'), fault), 0)").cast("int")
    small = marked.select("conv_id", "turn", "row", initial.alias("initial"), fault.alias("fault"))
    schema = T.StructType([marked.schema["conv_id"], *_PLAN.fields])
    arrow = to_arrow_schema(schema)
    return _in_order(small, "turn", "row").mapInArrow(lambda batches: _plan(batches, arrow), schema)


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id``, ``position``
    from 0, ``role``, ``text`` and the ``edit`` behind it. New turns have an
    empty text. Turns are streamed: a task holds one batch and one audit."""
    turns = marked.select("conv_id", F.lit(1).alias("part"), "turn", "row", "role", "text")
    audits = plans.selectExpr(
        "conv_id", "0 as part", "cast(null as bigint) as turn", "0L as row", "'' as role", "audit as text"
    )
    schema = T.StructType(
        [marked.schema["conv_id"], T.StructField("position", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in ("role", "text", "edit")]
    )
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in _conversations(batches):
            edits, place, position = iter(()), 0, 0
            for part in chain(parts, [None]):
                out = []
                if part is None:  # turns made after the last one
                    rows = [(None, None)] if edits else []
                else:
                    rows = zip(part.column("role").to_pylist(), part.column("text").to_pylist())
                for n, (role, text) in enumerate(rows):
                    if part is not None and part.column("part")[n].as_py() == 0:
                        edits = iter(text)
                        continue
                    for edit in edits:
                        if edit == "D":
                            break
                        made = MADE[place] if edit in "IR" else role
                        place = NEXT[place] if edit in "IR" else AFTER[role[:1]][place]
                        out.append((key, position, made, "" if edit == "I" else text, edit))
                        position += 1
                        if edit != "I":
                            break
                if out:
                    yield _batch(out, arrow)

    return _in_order(turns.unionByName(audits), "part", "turn", "row").mapInArrow(repair, schema)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation as text, one ``role:text`` a line, from
    ``conv_id``, ``position``, ``role`` and ``text``. The digest of one text
    is sequential, so one task streams each conversation."""
    schema = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in _conversations(batches):
            whole, mark = hashlib.sha256(), b""
            for part in parts:
                for line in part.column("line").to_pylist():
                    whole.update(mark + line.encode())
                    mark = b"\n"
            yield _batch([(key, whole.hexdigest())], arrow)

    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return _in_order(lines, "position").mapInArrow(digest, schema)
