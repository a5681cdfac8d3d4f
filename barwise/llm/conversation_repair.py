"""Repair the turn order of conversations at the least cost, with an audit trail.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be blank, repeated, cut off or in the wrong
role. Each is kept, given another role or deleted, and missing turns are inserted;
the cheapest edits win.

What edits do depends only on a turn's symbol (its role's initial and its fault), so
a conversation is a short string of symbols. For each string there is a table: for
every state before (start, after system, user or assistant) and every state after,
the least cost and the edits that reach it. Tables of neighbours combine by adding
costs and taking the minimum. Conversations share most of their strings, so neighbours
that occur often are replaced by a rule (Re-Pair) and each rule's table is worked out
once, from the tables of its two parts. The edits of a rule are a rope: they refer to
the edits of its parts and are written out only when needed.

Long conversations are cut into blocks of turns, whose tables combine in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm import tables

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 3, 4, 3, 3
BLOCK_TURNS = 256
#: A pair of neighbours becomes a rule when it occurs at least so often in a batch.
FREQUENT = 4
_MAX_RULES = 100_000

START, SYSTEM, USER, ASSISTANT = range(4)
_STATES = range(4)
#: States reached from each state, by the initial of the role that follows.
_NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Least cost and edits from each state to each state; None where no edits lead there.
Rope = str | tuple
Table = list[list[tuple[int, Rope] | None]]


def written(rope: Rope) -> str:
    """The edits of a rope as text."""
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            left.extend((part[1], part[0]))
    return "".join(out)


def _better(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether edits ``a`` win over ``b``: lower cost, then the lesser text."""
    return b is None or a[0] < b[0] or (a[0] == b[0] and a[1] != b[1] and written(a[1]) < written(b[1]))


def combined(first: Table, second: Table) -> Table:
    """The table of two neighbouring pieces.

    Edits of equal cost for the same turns never start with each other, since more
    insertions cost more; so the least text of a whole has the least texts of its parts.
    """
    out: Table = [[None] * 4 for _ in _STATES]
    for before in _STATES:
        for middle, head in enumerate(first[before]):
            if head is None:
                continue
            for after, tail in enumerate(second[middle]):
                if tail is not None:
                    best = out[before][after]
                    if best is None or head[0] + tail[0] <= best[0]:
                        made = (head[0] + tail[0], (head[1], tail[1]) if head[1] and tail[1] else head[1] or tail[1])
                        if _better(made, best):
                            out[before][after] = made
    return out


def _insertions() -> Table:
    """Inserted turns between two turns."""
    out: Table = [[None] * 4 for _ in _STATES]
    for before in _STATES:
        out[before][before] = (0, "")
        state = before
        for count in (1, 2):
            state = ASSISTANT if state == USER else USER
            if out[before][state] is None:
                out[before][state] = (count * INSERT_COST, INSERT * count)
    return out


NOTHING: Table = [[(0, "") if before == after else None for after in _STATES] for before in _STATES]
INSERTIONS = _insertions()


def _turn_table(symbol: str) -> Table:
    """Edits of one turn, after any insertions before it.

    A symbol is the initial of a role; in upper case if the text is cut off, and ``d``
    if the turn has to go.
    """
    out: Table = [[None] * 4 for _ in _STATES]
    for before in _STATES:
        out[before][before] = (DELETE_COST, DELETE)
        if symbol == "d":
            continue
        extra = CUT_OFF_COST if symbol.isupper() else 0
        for initial, after in _NEXT[before].items():
            if initial == symbol.lower():
                out[before][after] = (extra, KEEP)
            elif after in _ROLES:
                out[before][after] = (REROLE_COST + extra, REROLE)
    return combined(INSERTIONS, out)


TURN_TABLES = {symbol: _turn_table(symbol) for symbol in "suaxSUAXd"}


class RepairTables:
    """Tables of symbols and of rules, kept from one batch of strings to the next."""

    def __init__(self) -> None:
        self._reset()

    def _reset(self) -> None:
        self.numbers = {symbol: k + 1 for k, symbol in enumerate(TURN_TABLES)}
        self.tables: list[Table] = [NOTHING, *TURN_TABLES.values()]
        self.rules: dict[tuple[int, int], int] = {}

    def _rule(self, left: int, right: int) -> int:
        number = self.rules.get((left, right))
        if number is None:
            number = self.rules[left, right] = len(self.tables)
            self.tables.append(combined(self.tables[left], self.tables[right]))
        return number

    def _compressed(self, texts: list[str]) -> list[list[int]]:
        """The strings with frequent neighbours replaced, most frequent first."""
        x = np.array([number for text in texts for number in (*map(self.numbers.__getitem__, text), 0)], np.int64)
        while len(x) > 1:
            pairs = x[:-1] << 32 | x[1:]
            pairs[(x[:-1] == 0) | (x[1:] == 0)] = -1
            values, counts = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(values) or counts.max() < FREQUENT:
                break
            pair = int(values[counts.argmax()])
            at = np.flatnonzero(pairs == pair)
            chain = np.arange(len(at)) - at  # equal for places that follow each other
            at = at[(np.arange(len(at)) - np.searchsorted(-chain, -chain)) % 2 == 0] if pair >> 32 == pair & 0xFFFFFFFF else at
            x[at] = self._rule(pair >> 32, pair & 0xFFFFFFFF)
            x = np.delete(x, at + 1)
        ends = np.flatnonzero(x == 0)
        return [part[part > 0].tolist() for part in np.split(x, ends[:-1] + 1)]

    def solve(self, texts: list[str]) -> dict[str, Table]:
        """The table of each string."""
        if len(self.tables) > _MAX_RULES:
            self._reset()
        texts = sorted(set(texts))
        out = {}
        for text, numbers in zip(texts, self._compressed(texts)) if texts else ():
            table = NOTHING
            for number in numbers:
                table = self.tables[number] if table is NOTHING else combined(table, self.tables[number])
            out[text] = table
        return out


def apply_edits(turns: list[tuple[str, str]], edits: str, state: int) -> list[tuple[str, str]]:
    """Turns (role, text) after their edits, which begin in ``state``."""
    out, rest = [], iter(turns)
    for edit in edits:
        if edit == INSERT:
            turn = ("", "")
        else:
            turn = next(rest)
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = _NEXT[state][turn[0][0]]
        else:
            state = ASSISTANT if state == USER else USER
            turn = (_ROLES[state], turn[1])
        out.append(turn)
    return out


_TURN = "array<struct<role:string,text:string>>"
_BLOCK_COUNTS = ("blank", "duplicate", "truncated", "illegal", "distinct_turns")


def turn_blocks(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Turns in order with their faults, a row for each block of a conversation."""
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    clean = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    repeated = F.col("repeat") > 1
    cut_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    pair = F.concat(F.lag("initial").over(order), "initial")
    rows = (
        clean.repartition("conv_id")
        .withColumn("repeat", F.row_number().over(same))
        .select(
            "*",
            initial.alias("initial"),
            F.when(blank, "blank").when(repeated, "duplicate").when(cut_off, "truncated").otherwise("").alias("fault"),
        )
        .withColumn("at", F.row_number().over(order) - 1)
        .withColumn("illegal", (F.col("at") > 0) & ~pair.isin("su", "ua", "au"))
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
        .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    )
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in _BLOCK_COUNTS[:3]]
    in_order = F.sort_array(F.collect_list(F.struct("at", "role", "text", "symbol")))
    return (
        rows.groupBy("conv_id", F.expr(f"at div {block_turns}").alias("block"))
        .agg(in_order.alias("turns"), *counts, F.count_if("illegal").alias("illegal"), F.count_if("new_turn").alias("distinct_turns"), F.min("turn").alias("low"), F.max("turn").alias("high"))
        .withColumn("symbols", F.array_join("turns.symbol", ""))
        .withColumn("turns", F.col("turns").cast("array<struct<at:int,role:string,text:string,symbol:string>>"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    )


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The table of each block: 16 costs (null where there are no edits) and 16 texts."""
    known = RepairTables()
    for batch in batches:
        symbols = batch.column("symbols").to_pylist()
        solved = known.solve(symbols)
        flat = {text: [entry for row in table for entry in row] for text, table in solved.items()}
        costs = {text: [entry and entry[0] for entry in entries] for text, entries in flat.items()}
        edits = {text: [entry and written(entry[1]) for entry in entries] for text, entries in flat.items()}
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("block"), pa.array([costs[s] for s in symbols], pa.list_(pa.int64())), pa.array([edits[s] for s in symbols], pa.list_(pa.string()))],
            names=["conv_id", "block", "costs", "edits"],
        )


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block on the cheapest way through its conversation."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    made: list[tuple] = []
    for conv_id, group in groupby(rows, key=itemgetter(0)):
        made.extend((conv_id, *piece) for piece in _cheapest_way([row[1:] for row in group]))
        if len(made) > 2000:
            yield _pieces(made)
            made = []
    if made:
        yield _pieces(made)


def _pieces(made: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*made), types)], names=["conv_id", "block", "state", "cost", "audit"])


def _cheapest_way(blocks: list[tuple]) -> list[tuple[int, int, int, str]]:
    """Block, state before it, cost and edits of each block in turn."""
    ways: dict[int, tuple[int, Rope, tuple]] = {START: (0, "", ())}
    closing = [INSERTIONS[before][after] for before in _STATES for after in _STATES]
    last = (None, [entry and entry[0] for entry in closing], [entry and entry[1] for entry in closing])
    for block, costs, edits in [*blocks, last]:
        new: dict[int, tuple[int, Rope, tuple]] = {}
        for before, (cost, rope, trail) in ways.items():
            for after in _STATES:
                at = 4 * before + after
                if costs[at] is not None:
                    made = (cost + costs[at], (rope, edits[at]))
                    if _better(made, new.get(after)):
                        new[after] = (*made, (trail, (block, before, costs[at], edits[at])))
        ways = new
    best = None
    for state in (START, ASSISTANT):
        if state in ways and _better(ways[state], best):
            best = ways[state]
    out, trail = [], best[2]
    while trail:
        trail, piece = trail
        out.append(piece)
    closed, *pieces = out  # insertions after the last turn belong to the last block
    block, before, cost, edits = pieces[0]
    pieces[0] = (block, before, cost + closed[2], edits + closed[3])
    return [(block, before, cost, edits) for block, before, cost, edits in reversed(pieces)]


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    for batch in batches:
        turns, edits, states = (batch.column(name).to_pylist() for name in ("turns", "audit", "state"))
        repaired = [
            [{"role": role, "text": text} for role, text in apply_edits([(t["role"], t["text"]) for t in own], audit, state)]
            for own, audit, state in zip(turns, edits, states)
        ]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in _REPAIRED[:-1]), pa.array(repaired, kind)], names=_REPAIRED)


_REPAIRED = ["conv_id", "block", *_BLOCK_COUNTS, "low", "high", "cost", "audit", "turns"]


def repaired_blocks(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Conversations (conv_id, turn, role, text) after their cheapest repair.

    Returns a row for each block of up to ``block_turns`` turns: conv_id, block (from 0),
    the number of blank, duplicate and truncated turns (a turn counts for the first of
    these that it has) and of illegal neighbours, distinct_turns, low and high (turn
    numbers), cost, audit (one letter an edit: K, R, D or I) and turns (role and text
    after the repair). Of equally cheap repairs the one with the least audit is taken.

    Rows follow ``turn``, nulls first; ties follow role and text. A repeated row is a
    duplicate. A null role is an unknown one and a null text is blank; other columns are
    ignored. Rows of a conversation are numbered by one task, which streams them.
    """
    tables.prepare(conversations.sparkSession)
    blocks = tables.stored(turn_blocks(conversations, block_turns), "turn-blocks")
    solved = blocks.select("conv_id", "block", "symbols").mapInArrow(_solve_blocks, "conv_id long, block long, costs array<long>, edits array<string>")
    chosen = solved.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_choose_edits, "conv_id long, block long, state int, cost long, audit string")
    keys = [F.col(f"b.{name}").eqNullSafe(F.col(f"c.{name}")) for name in ("conv_id", "block")]
    joined = blocks.alias("b").join(chosen.alias("c"), keys).select("b.*", "c.state", "c.cost", "c.audit")
    counts = ", ".join(f"{name} long" for name in _BLOCK_COUNTS)
    return joined.mapInArrow(_apply, f"conv_id long, block long, {counts}, low long, high long, cost long, audit string, turns {_TURN}")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, a block at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done: list[tuple] = []
    for conv_id, group in groupby(rows, key=itemgetter(0)):
        state, between = hashlib.sha256(), ""
        for _, _, turns in group:
            for turn in turns:
                state.update(f"{between}{turn['role']}:{turn['text']}".encode())
                between = "\n"
        done.append((conv_id, state.hexdigest()))
        if len(done) == 2000:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["conv_id", "repaired_sha256"])
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], pa.int64()), pa.array([d for _, d in done])], names=["conv_id", "repaired_sha256"])


def repair_summaries(blocks: DataFrame) -> DataFrame:
    """One row per conversation from ``repaired_blocks``: faults, cost, audit and a digest.

    gaps is how many turn numbers are missing between the first and the last.
    """
    repaired = tables.stored(blocks, "repaired-turns")
    digests = repaired.select("conv_id", "block", "turns").repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    pieces = F.sort_array(F.collect_list(F.struct("block", "audit")))
    sums = repaired.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("distinct_turns"), F.lit(0).cast("long")).alias("gaps"),
        *[F.sum(name).alias(name) for name in _BLOCK_COUNTS[:4]],
        F.sum("cost").alias("cost"),
        F.array_join(pieces["audit"], "").alias("audit"),
    )
    return sums.alias("s").join(digests.alias("d"), F.col("s.conv_id").eqNullSafe(F.col("d.conv_id"))).select("s.*", "d.repaired_sha256")
