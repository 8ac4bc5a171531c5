"""Faults of chat conversations, and the cheapest edits that make their turns alternate.

A conversation is well formed if it is empty, or has an optional system turn
followed by pairs of a user and an assistant turn.  Turns may be kept, given
another role, deleted or inserted, each at a price.  The cheapest edits come
from a dynamic programme over the turns, last to first, with four possible
states in front of each.  Its costs are stored at checkpoints only, about one
for every square root of the turns, and computed again block by block while
the edits are read off first to last.

A conversation's turns pass through one task in order, because its edits and
its repaired text are sequences.  That task keeps one byte for each turn; the
texts stream through and are never held together.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.session import ship_package

RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Roles by the first letter of their name; all others are the fourth kind.
INITIALS = "sua"
LEGAL_PAIRS = {(0, 1), (1, 2), (2, 1)}
# States: no turn yet, after a system turn, after a user turn, after an assistant turn.
# The state that an inserted or relabelled turn leads to, and the states in which a conversation may end.
NEXT = (2, 2, 3, 2)
COMPLETE = (0, 3)
# The state that a kept turn leads to, by the state before it and its kind of role.
KEPT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}
# Conversations up to this many turns are remembered with their edits; most are alike.
REMEMBERED_TURNS = 64
OUTPUT_ROWS = 1024


def _moves(code: int) -> list[list[tuple[str, int, int]]]:
    """By state: (letter, price, next state) of every edit that uses up a turn."""
    role, fault = divmod(code, 4)
    out = []
    for state in range(4):
        moves = [("D", DELETE, state)]
        if fault in (SOUND, TRUNCATED):
            more = UNFINISHED if fault == TRUNCATED else 0
            if (state, role) in KEPT:
                moves.append(("K", more, KEPT[state, role]))
            moves.append(("R", RELABEL + more, NEXT[state]))
        out.append(moves)
    return out


MOVES = [_moves(code) for code in range(16)]


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    return tuple(
        min(costs[s], INSERT + costs[NEXT[s]], 2 * INSERT + costs[NEXT[NEXT[s]]]) for s in range(4)
    )


AT_END = _with_inserts([0 if s in COMPLETE else inf for s in range(4)])


def _before(code: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """The least cost from each state in front of a turn, given the costs behind it."""
    return _with_inserts([min(price + after[to] for _, price, to in moves) for moves in MOVES[code]])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of several, the first in ASCII order.

    Each code is 4 * kind of role + fault.  Letters: D delete, I insert, K keep, R relabel.
    """
    return _remembered(codes) if len(codes) <= REMEMBERED_TURNS else _search(codes)


def _search(codes: bytes) -> tuple[int, str]:
    width = isqrt(len(codes)) + 1
    starts = range(0, len(codes), width)
    checkpoints, costs = {}, AT_END
    for start in reversed(starts):
        checkpoints[start] = costs
        for code in reversed(codes[start : start + width]):
            costs = _before(code, costs)
    total, state, letters = int(costs[0]), 0, []
    for start in starts:
        block = codes[start : start + width]
        behind = [checkpoints[start]]
        for code in reversed(block):
            behind.append(_before(code, behind[-1]))
        for code in block:
            here, after = behind.pop(), behind[-1]
            while True:
                options = [(letter, to) for letter, price, to in MOVES[code][state] if price + after[to] == here[state]]
                if INSERT + here[NEXT[state]] == here[state]:
                    options.append(("I", NEXT[state]))
                letter, state = min(options)
                letters.append(letter)
                if letter != "I":
                    break
    while state not in COMPLETE:
        letters.append("I")
        state = NEXT[state]
    return total, "".join(letters)


_remembered = lru_cache(maxsize=1 << 16)(_search)


def _one_row_each(batches):
    """Count the faults and find the edits of conversations that arrive turn by turn."""
    conversation, codes, turns, first, last = None, bytearray(), 0, None, None

    def finished():
        kinds = np.frombuffer(bytes(codes), np.uint8)
        faults = np.bincount(kinds % 4, minlength=4)
        roles = (kinds // 4).tolist()
        cost, edits = cheapest_edits(bytes(codes))
        illegal = sum(pair not in LEGAL_PAIRS for pair in zip(roles, roles[1:]))
        gaps = 0 if first is None else last - first + 1 - turns
        return (conversation, gaps, *faults[1:].tolist(), illegal, cost, edits)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [pa.int64()] * 7 + [pa.string()]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    done = []
    for batch in batches:
        for conv, turn, code in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "code"))):
            if conv != conversation:
                if codes:
                    done.append(finished())
                conversation, codes, turns, first, last = conv, bytearray(), 0, None, None
            codes.append(code)
            if turn is not None and turn != last:
                turns, last, first = turns + 1, turn, turn if first is None else first
        if done:
            yield batch_of(done)
            done = []
    if codes:
        yield batch_of([finished()])


def _ordered(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in rows of (conv_id, turn, role, text).

    Turns count in order of ``turn``, nulls first, then of role and text.  A
    null role or text counts as one space; rows without conv_id are left out.
    Each turn has its first fault only: ``blank`` (white space at most),
    ``duplicate`` (role and text occurred before) or ``truncated`` (the last
    character is no stop, question or exclamation mark).  ``gaps`` counts the
    whole numbers missing between turns, ``illegal`` the neighbours whose roles
    may not follow each other.  ``audit`` has a letter for each edit: D delete,
    I insert, K keep, R relabel.  An empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    rows = _ordered(turns).repartition("conv_id")
    times = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", BLANK).when(F.col("times") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    role = F.lit(len(INITIALS))
    for kind, initial in enumerate(INITIALS):
        role = F.when(F.col("role").startswith(initial), kind).otherwise(role)
    return (
        rows.withColumn("times", times)
        .withColumn("code", role * 4 + fault)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "times")
        .select("conv_id", "turn", "code")
        .mapInArrow(
            _one_row_each,
            "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
        )
    )


def _edited(batches):
    """Apply each conversation's edits, which come in front of its turns."""
    conversation, edits, at, state, position = None, "", 0, 0, 0
    out = []

    def put(role, text):
        nonlocal position
        out.append((conversation, position, role, text))
        position += 1

    def insert():
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            state = NEXT[state]
            put("user" if state == 2 else "assistant", "")
            at += 1

    def rows_out():
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        made = [pa.array(c, t) for c, t in zip(zip(*out), types)]
        out.clear()
        return pa.RecordBatch.from_arrays(made, names=["conv_id", "position", "role", "text"])

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "plan", "role", "text"))
        for conv, plan, role, text in zip(*columns):
            if plan is not None:
                insert()
                conversation, edits, at, state, position = conv, plan, 0, 0, 0
                continue
            insert()
            letter = edits[at]
            at += 1
            if letter == "K":
                kind = INITIALS.find(role[0])
                state = KEPT[state, kind]
                put(role, text)
            elif letter == "R":
                state = NEXT[state]
                put("user" if state == 2 else "assistant", text)
            if len(out) >= OUTPUT_ROWS:
                yield rows_out()
    insert()
    if out:
        yield rows_out()


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits in ``repairs``: conv_id, position (from 0), role, text.

    ``turns`` are the rows that ``conversation_repairs`` was given.  Inserted
    turns have an empty text.  Each conversation's turns lie together, in order,
    in one partition.
    """
    plans = repairs.select("conv_id", F.col("audit").alias("plan"))
    return (
        _ordered(turns)
        .unionByName(plans, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("plan").asc_nulls_last(), "turn", "role", "text")
        .select("conv_id", "plan", "role", "text")
        .mapInArrow(_edited, "conv_id long, position long, role string, text string")
    )


def _digests(batches):
    conversation, digest, done = None, None, []
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["conv_id", "repaired_sha256"])
    for batch in batches:
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv == conversation:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        if done:
            yield batch_of(done)
            done = []
    if digest:
        yield batch_of([(conversation, digest.hexdigest())])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conversation_repairs`` with the SHA-256 of each repaired conversation.

    One row for every distinct conv_id of ``conversations``, with zeros and the
    digest of an empty text where no turns are left.  The text is ``role:text``
    of each turn, joined by line feeds.
    """
    repairs = conversation_repairs(turns)
    digests = repaired_turns(turns, repairs).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(repairs, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
