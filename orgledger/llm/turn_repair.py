"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Each turn is kept, given another role or deleted, and empty turns may be inserted.

The costs from a place to the end are a vector over four states (the role seen last).  Vectors are
kept only where a block of turns ends; a block's length is the square root of the table's, so the
blocks of one conversation stay few.  Blocks of all conversations are then worked out again side by
side, walking forward, where of equally cheap edits the one with the smaller letter is taken.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgledger.operators.sequence import beside_previous, numbered

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a role, by the state before it.
_FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after the one role that an inserted or renamed turn can take.
_DUE = (USER, USER, ASSISTANT, USER)
#: Costs of ending a conversation in each state.
_END = (0, 2 * INSERT, INSERT, 0)
_NEVER = 1 << 50

Vector = tuple[int, ...]


def _edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of the edits of one turn, in the order of the letters.

    ``code`` is the first letter of the role, in upper case for a turn that breaks off, or ``-`` for
    one that has to go.
    """
    found = [("D", DELETE, state)]
    if code != "-":
        extra = UNFINISHED if code.isupper() else 0
        after = _FOLLOWS.get(code.lower(), {}).get(state)
        if after is not None:
            found.append(("K", KEEP + extra, after))
        found.append(("R", REROLE + extra, _DUE[state]))
    return found


@lru_cache(maxsize=1 << 16)
def _before(code: str, after: Vector) -> Vector:
    """Least costs from each state before a turn, given those after it."""
    own = [min(cost + after[to] for _, cost, to in _edits(code, state)) for state in range(4)]
    user = min(own[USER], INSERT + own[ASSISTANT])
    assistant = min(own[ASSISTANT], INSERT + own[USER])
    return min(own[START], INSERT + user), min(own[SYSTEM], INSERT + user), user, assistant


def _crossing(codes: str) -> list[int]:
    """Least costs of a block from each state before it to each state after it, row by row."""
    columns = []
    for to in range(4):
        vector = tuple(0 if state == to else _NEVER for state in range(4))
        for code in reversed(codes):
            vector = tuple(min(v, _NEVER) for v in _before(code, vector))
        columns.append(vector)
    return [columns[to][state] for state in range(4) for to in range(4)]


def _checkpoints(crossings: list[list[int]]) -> list[Vector]:
    """The vector at the end of each block of one conversation."""
    vector, found = _END, []
    for costs in reversed(crossings):
        found.append(vector)
        vector = tuple(min(costs[4 * state + to] + vector[to] for to in range(4)) for state in range(4))
    return found[::-1]


def _walk(codes: str, after: Vector, state: int, last: bool) -> tuple[int, list[dict]]:
    """The cheapest edits of a block from ``state``: the state it ends in, and what each edit does."""

    def insert() -> dict:
        return {"edit": "I", "turn": -1, "state": state, "cost": INSERT}

    vectors = [after]
    for code in reversed(codes):
        vectors.append(_before(code, vectors[-1]))
    vectors.reverse()
    found = []
    for i, code in enumerate(codes):
        while True:
            here, beyond = vectors[i], vectors[i + 1]
            tight = [(letter, cost, to) for letter, cost, to in _edits(code, state) if cost + beyond[to] == here[state]]
            inserts = INSERT + here[_DUE[state]] == here[state]
            if not inserts or (tight and tight[0][0] < "I"):
                break
            state = _DUE[state]
            found.append(insert())
        letter, cost, state = tight[0]
        found.append({"edit": letter, "turn": i, "state": state, "cost": cost})
    while last and after[state]:
        state = _DUE[state]
        found.append(insert())
    return state, found


def _crossing_column(codes: pa.Array) -> pa.Array:
    return pa.array([_crossing(c) for c in codes.to_pylist()], pa.list_(pa.int64()))


def _checkpoint_column(crossings: pa.Array) -> pa.Array:
    return pa.array([_checkpoints(c) for c in crossings.to_pylist()], pa.list_(pa.list_(pa.int64())))


def _exit_column(codes: pa.Array, after: pa.Array) -> pa.Array:
    rows = zip(codes.to_pylist(), after.to_pylist())
    return pa.array([[_walk(c, tuple(a), state, False)[0] for state in range(4)] for c, a in rows], pa.list_(pa.int32()))


def _entry_column(exits: pa.Array) -> pa.Array:
    found = []
    for blocks in exits.to_pylist():
        states = [START]
        for ends in blocks[:-1]:
            states.append(ends[states[-1]])
        found.append(states)
    return pa.array(found, pa.list_(pa.int32()))


def _edit_column(codes: pa.Array, after: pa.Array, entry: pa.Array, last: pa.Array) -> pa.Array:
    rows = zip(codes.to_pylist(), after.to_pylist(), entry.to_pylist(), last.to_pylist())
    numbers = [(name, pa.int32()) for name in ("turn", "state", "cost")]
    return pa.array([_walk(c, tuple(a), state, end)[1] for c, a, state, end in rows], pa.list_(pa.struct([("edit", pa.string()), *numbers])))


def _last_mark(text: Column) -> Column:
    return F.regexp_extract(text, r"([^ \t\n\x0B\f\r])[ \t\n\x0B\f\r]*\z", 1)


def in_order(turns: DataFrame) -> DataFrame:
    """Number the rows of ``turns(conv_id, turn, role, text)`` by conversation and turn, null turns first.

    Adds ``_seq``, the place in the whole table, and ``_digest``, that of the text.  Rows that share a turn
    follow role and digest.  Null roles and texts count as empty.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return numbered(rows.withColumn("_digest", F.sha2("text", 256)), ["conv_id", "turn", "role", "_digest"])


def find_faults(placed: DataFrame) -> DataFrame:
    """Name the first fault of each row that `in_order` gives.

    Columns: ``conv_id``, ``turn``, ``role``, ``_seq``; ``fault``, which is ``blank``, ``duplicate``,
    ``truncated`` or null; and ``illegal``, whether the role may not follow the one before it.
    """
    slim = placed.select("conv_id", "turn", "_seq", "role", "_digest", _last_mark(F.col("text")).alias("mark"))
    first = slim.groupBy("conv_id", "role", "_digest").agg(F.min("_seq").alias("_seq")).select("_seq", F.lit(True).alias("first"))
    pair = F.concat(F.substring("prev.role", 1, 1), F.substring("role", 1, 1))
    flagged = beside_previous(slim, "conv_id", ["role"]).join(first, "_seq", "left").select(
        "conv_id", "turn", "role", "_seq",
        F.when(F.col("mark") == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("mark").isin(".", "!", "?"), "truncated")
        .alias("fault"),
        F.coalesce(F.col("prev").isNotNull() & ~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )
    return flagged.checkpoint()


def repair(placed: DataFrame, faults: DataFrame) -> DataFrame:
    """The cheapest edits for the rows that `in_order` and `find_faults` give, one row per edit.

    Columns: ``conv_id``; ``block`` and ``step``, which order a conversation's edits; ``edit`` (K
    keep, R give another role, D delete, I insert); ``role`` and ``text`` afterwards, null if deleted;
    and ``cost``.  An empty table gives no rows.
    """
    crossings = F.arrow_udf(_crossing_column, "array<bigint>")
    checkpoints = F.arrow_udf(_checkpoint_column, "array<array<bigint>>")
    leave = F.arrow_udf(_exit_column, "array<int>")
    enter = F.arrow_udf(_entry_column, "array<int>")
    edit = F.arrow_udf(_edit_column, "array<struct<edit:string,turn:int,state:int,cost:int>>")

    side = max(2, math.isqrt(faults.count()))
    letter = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    coded = faults.select("conv_id", "_seq", F.floor(F.col("_seq") / side).alias("_of"), code.alias("code"))
    blocks = coded.groupBy("conv_id", "_of").agg(F.array_sort(F.collect_list(F.struct("_seq", "code"))).alias("rows"))
    blocks = blocks.select("conv_id", F.col("rows")[0]["_seq"].alias("block"), F.array_join("rows.code", "").alias("codes")).checkpoint()

    def per_conversation(values: DataFrame, column: str, work, name: str) -> DataFrame:
        """Give each block what ``work`` finds from the ``column`` of all blocks of its conversation."""
        whole = values.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", column))).alias("all"))
        found = whole.select(F.col("all.block").alias("blocks"), work(F.col(f"all.{column}")).alias("found"))
        zipped = found.select(F.posexplode(F.arrays_zip("blocks", "found")).alias("i", "z"), F.size("blocks").alias("n"))
        return zipped.select(F.col("z.blocks").alias("block"), F.col("z.found").alias(name), (F.col("i") == F.col("n") - 1).alias("last"))

    crossed = blocks.select("conv_id", "block", crossings("codes").alias("crossing"))
    ends = blocks.join(per_conversation(crossed, "crossing", checkpoints, "after"), "block").checkpoint()
    exits = ends.select("conv_id", "block", leave("codes", "after").alias("exits"))
    entries = per_conversation(exits, "exits", enter, "entry").drop("last")
    edits = ends.join(entries, "block").select(
        "conv_id", "block", F.posexplode(edit("codes", "after", "entry", "last")).alias("step", "e")
    )
    edits = edits.select(
        "conv_id", "block", "step", "e.edit", "e.state", F.col("e.cost").cast("bigint").alias("cost"),
        F.when(F.col("e.turn") >= 0, F.col("block") + F.col("e.turn")).alias("_seq"),
    )
    given = placed.select("_seq", F.col("role").alias("_role"), "text")
    due = F.when(F.col("state") == USER, NAMES[USER]).otherwise(NAMES[ASSISTANT])
    kept = F.col("edit") != "D"
    return edits.join(given, "_seq", "left").select(
        "conv_id", "block", "step", "edit",
        F.when(F.col("edit") == "K", F.col("_role")).when(kept, due).alias("role"),
        F.when(kept, F.coalesce("text", F.lit(""))).alias("text"),
        "cost",
    )


def _sum_up(edits: DataFrame) -> DataFrame:
    """``conv_id``, ``cost``, ``audit`` and ``repaired_sha256`` of each conversation's edits.

    A digest needs its text in order, so each conversation streams through one task, a batch at a time.
    """
    schema = edits.select("conv_id").schema.add("cost", "long").add("audit", "string").add("repaired_sha256", "string")
    key = edits.select("conv_id").limit(0).toArrow().schema.field(0).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, cost, audit, digest, lines = None, 0, [], None, 0

        def done() -> pa.RecordBatch:
            columns = [pa.array([now], key), pa.array([cost], pa.int64()), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])]
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            for conv, edit, role, text, price in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv != now:
                    if digest is not None:
                        yield done()
                    now, cost, audit, digest, lines = conv, 0, [], hashlib.sha256(), 0
                cost += price
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
        if digest is not None:
            yield done()

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "block", "step")
    return ordered.select("conv_id", "edit", "role", "text", "cost").mapInArrow(run, schema)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its faults and its repair.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between its first and last; the numbers of
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` turns; ``cost`` and ``audit``, the price and
    letters of the cheapest edits; and ``repaired_sha256``, the digest of the repaired turns, a line of
    ``role:text`` each.  Null turn numbers come first and leave no gap; an empty table gives no rows.
    """
    placed = in_order(turns)
    faults = find_faults(placed)

    def number(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        *(number(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
    )
    repaired = _sum_up(repair(placed, faults)).withColumnRenamed("conv_id", "_conv")
    return counts.join(repaired, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
