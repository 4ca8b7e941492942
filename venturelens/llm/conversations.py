"""Repair of chat conversations whose turns are missing, repeated, cut off or mislabelled.

A conversation is fit for training when its roles read ``(s?(ua)+)?``: an optional system
turn, then user and assistant in turn.  Rows are kept, given another role or deleted and
empty turns are inserted, as cheaply as possible.  The cheapest edits are found by
iterative-deepening A* (Korf, 1985): a depth-first search tries the edits in ASCII order of
their initials under a bound on the cost, which rises until a path is accepted.  That path
is then both cheapest and first in order.  A table remembers how much every failed state
lacked, so no state is searched twice with as little to spend.

Only role, fault and hash of a conversation's rows come together in one place; texts are
joined to their edits afterwards.  Long conversations are searched in blocks, once for every
pair of roles at a block's borders, and the blocks' paths are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# What an edit costs; keeping is free, but a row that was cut off stays a flaw.
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
# Rows searched at once.
BLOCK = 24

# How far the roles have come: nothing yet, or the last role.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that edits may put next, and the states in which a conversation may end.
NEXT = (USER, USER, ASSISTANT, USER)
ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# What a report counts.
FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# A row is one byte: its role (0 for others, 1 to 3 as above), plus one of these.
CUT, UNUSABLE = 4, 8


def _keeps(state: int, role: int) -> bool:
    return role == NEXT[state] or (role == SYSTEM and state == START)


def _reachable(rows: bytes, start: int, end: int) -> bool:
    """Whether any edits lead from one state to another: none go back to the first two."""
    return end in (start, USER, ASSISTANT) or (
        (start, end) == (START, SYSTEM) and any(row & (3 | UNUSABLE) == SYSTEM for row in rows))


@lru_cache(maxsize=1 << 16)
def cheapest(rows: bytes, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from state ``start`` to one of ``ends``, if any do."""
    if not any(_reachable(rows, start, end) for end in ends):
        return None
    # What a state needs at least: first what its rows cost in any case, later what a failed
    # search under a higher bound has shown.
    needs, sure = {}, [0]
    for row in reversed(rows):
        sure.append(sure[-1] + (DELETE if row & UNUSABLE else CUT_OFF if row & CUT else 0))
    sure.reverse()

    def steps(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in ASCII order, with their cost and the state behind them."""
        if at < len(rows):
            yield "D", DELETE, at + 1, state
        yield "I", INSERT, at, NEXT[state]
        if at < len(rows) and not rows[at] & UNUSABLE:
            role, flaw = rows[at] & 3, CUT_OFF if rows[at] & CUT else 0
            if _keeps(state, role):
                yield "K", flaw, at + 1, role
            yield "R", REROLE + flaw, at + 1, NEXT[state]

    def search(at: int, state: int, left: int) -> str | None:
        if at == len(rows) and state in ends:
            return ""
        if needs.get((at, state), sure[at]) > left:
            return None
        lacking = []
        for edit, cost, then, after in steps(at, state):
            if cost <= left:
                rest = search(then, after, left - cost)
                if rest is not None:
                    return edit + rest
            lacking.append(cost + needs.get((then, after), sure[then]))
        needs[at, state] = max(needs.get((at, state), 0), min(lacking))
        return None

    bound = sure[0]
    while (path := search(0, start, bound)) is None:
        bound = needs[0, start]
    return bound, path


def repair(rows: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a whole conversation, ties in ASCII order."""
    if len(rows) <= BLOCK:
        return cheapest(rows, START, ENDS)
    blocks = [{(a, b): found for a in range(4) for b in range(4)
               if (found := cheapest(rows[i:i + BLOCK], a, (b,)))} for i in range(0, len(rows), BLOCK)]
    # Two paths of equal cost through the same rows are never one the start of the other, so
    # the first of joined paths is made of the first of their parts.
    while len(blocks) > 1:
        pairs = [_join(a, b) for a, b in zip(blocks[::2], blocks[1::2])]
        blocks = pairs + blocks[len(pairs) * 2:]
    return min(found for (a, b), found in blocks[0].items() if a == START and b in ENDS)


def _join(first: dict, second: dict) -> dict:
    joined = {}
    for (a, b), (cost, path) in first.items():
        for c in range(4):
            if (b, c) in second:
                found = cost + second[b, c][0], path + second[b, c][1]
                joined[a, c] = min(joined.get((a, c), found), found)
    return joined


class Conversation:
    """What is known of one conversation while its rows pass by in order."""

    def __init__(self, conv_id):
        self.conv_id, self.rows, self.held, self.seen = conv_id, bytearray(), [], set()
        self.turns, self.faults, self.illegal = [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0

    def add(self, turn: int | None, role: str, same: bytes, fault: str | None) -> None:
        if fault != "blank" and same in self.seen:
            fault = "duplicate"
        self.seen.add(same)
        code = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1], 0)
        if fault:
            self.faults[fault] += 1
            code |= CUT if fault == "truncated" else UNUSABLE
        if self.held and self.held[-1][0][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.rows.append(code)
        self.held.append((role, same))
        if turn is not None and turn not in self.turns[-1:]:
            self.turns.append(turn)

    def report(self) -> dict:
        cost, audit = repair(bytes(self.rows))
        state, at, repaired = START, 0, []
        for edit in audit:
            role, same = self.held[at] if edit != "I" else ("", None)
            at += edit != "I"
            if edit != "D":
                state = self.rows[at - 1] & 3 if edit == "K" else NEXT[state]
                repaired.append({"role": role if edit == "K" else ROLES[state], "same": same})
        gaps = self.turns[-1] - self.turns[0] + 1 - len(self.turns) if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost,
                "audit": audit, "repaired": repaired}


def _same() -> Column:
    """Equal for rows of equal role and text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation and how it is repaired, from ``conv_id, turn, role, text``.

    Rows are taken by turn, NULL first, and by role and a hash of the text where turns are
    equal.  A row's first fault counts: 'blank' text, 'duplicate' of an earlier role and text,
    or 'truncated' before its final stop.  ``gaps`` are missing turn numbers, ``illegal``
    neighbours whose roles may not follow each other, ``audit`` the initials of the edits
    (Delete, Insert, Keep, Rerole), ``cost`` their cost and ``repaired`` the roles left, with
    the hash of the row behind each.  NULL roles and texts count as empty, and rows with a
    NULL ``conv_id`` form one conversation.  No rows give no rows; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    ordered = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                           F.coalesce("role", F.lit("")).alias("role"), _same().alias("same"), fault.alias("fault")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "same")
    kind = to_arrow_type(turns.schema["conv_id"].dataType)
    schema = pa.schema([("conv_id", kind), *((c, pa.int64()) for c in FIGURES), ("audit", pa.string()),
                        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("same", pa.binary())])))])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    if now:
                        done.append(now.report())
                    now = Conversation(conv_id)
                now.add(*row)
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if now:
            yield pa.RecordBatch.from_pylist([now.report()], schema)

    return ordered.mapInArrow(judge, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, "
                              + ", ".join(f"{c} long" for c in FIGURES)
                              + ", audit string, repaired array<struct<role: string, same: binary>>")


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of every repaired conversation; inserted turns have an empty text.

    ``audited`` comes from :func:`audit_conversations` over the same ``turns``.
    """
    kept = audited.select("conv_id", F.posexplode("repaired").alias("place", "row")) \
        .select("conv_id", "place", "row.role", "row.same")
    # Only the first of equal rows is ever kept, and any of them has its text.
    texts = turns.select(F.col("conv_id").alias("_conv"), _same().alias("_same"), F.coalesce("text", F.lit("")).alias("text")) \
        .groupBy("_conv", "_same").agg(F.first("text").alias("text"))
    return kept.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("same") == F.col("_same")), "left") \
        .select("conv_id", "place", "role", F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` over the lines ``role:text`` of every conversation, which are read one by one."""
    ordered = repaired.select("conv_id", F.concat_ws(":", "role", "text").cast("binary").alias("line"), "place") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kind = to_arrow_type(repaired.schema["conv_id"].dataType)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, so_far = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if so_far and conv_id == now:
                    so_far.update(b"\n")
                else:
                    if so_far:
                        done.append((now, so_far.hexdigest()))
                    now, so_far = conv_id, hashlib.sha256()
                so_far.update(line.as_py())
            yield _pairs(done, kind)
        if so_far:
            yield _pairs([(now, so_far.hexdigest())], kind)

    return ordered.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "sha256"])
