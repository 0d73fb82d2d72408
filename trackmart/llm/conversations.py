"""Repair of conversations whose turns are damaged, at the least cost of edits.

A good conversation has turns of user and assistant in alternation, after at
most one of the system, and ends with the assistant.  Blank and repeated turns
must go; any turn may be deleted or given another role, and empty ones inserted.

Conversations are dealt to tasks whole and their turns sorted, so that two
streams can pass over them, holding one batch at a time however long a
conversation is.  The first goes from the last turn to the first: it carries
the cost to the end from each state, and writes beside each turn the edit to
choose there in each state.  Spark sorts the turns back, spilling them if need
be, and the second stream follows these choices from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for each turn that stays although its text breaks off.
TRUNCATED_COST = 1
#: States are named for the last role's initial; in the first there is none yet.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a turn that is inserted or given the role wanted there.
_WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Cost from each state when no turns are left: a user's turn wants an answer, a system's both.
_AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)
_LEGAL = ("su", "ua", "au")

SPACE = " \t\n\x0b\x0c\r"
#: Stands for a null turn: pandas would turn whole numbers beside nulls into inexact ones.
NO_TURN = -(1 << 63)
_TURNS = "conv_id string, turn long, role string, text string, fault string, copy int, choices string"


@cache
def _choose(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """Cost to the end from each state before a turn, and the edit to make there; the first letter wins a tie.

    An edit and the state before it fix the state after it, so the least letter
    at each step gives the least string of all the cheapest.
    """
    own = []
    for state in range(4):
        options = [(after[state] + COST[DELETE], DELETE)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault else 0
            options.append((after[_WANTED[state]] + COST[REROLE] + extra, REROLE))
            if (state, initial) in _NEXT:
                options.append((after[_NEXT[state, initial]] + COST[KEEP] + extra, KEEP))
        own.append(min(options))
    cost = [c for c, _ in own]
    for _ in range(3):  # no more than two insertions in a row can pay
        cost = [min(own[s][0], cost[_WANTED[s]] + COST[INSERT]) for s in range(4)]
    edits = [min(own[s], (cost[_WANTED[s]] + COST[INSERT], INSERT))[1] for s in range(4)]
    return tuple(cost), "".join(edits)


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fill in the choices of turns that come last first."""
    current = after = None
    base = 0
    for batch in batches:
        choices = []
        for conv, role, fault in zip(batch.conv_id.array, batch.role.array, batch.fault.array):
            if after is None or conv != current:
                current, after = conv, _AT_END
            after, edits = _choose(after, (role or "")[:1], fault)
            base = min(after)
            after = tuple(c - base for c in after)  # only differences matter, and there are few of them
            choices.append(edits)
        yield batch.assign(choices=choices)


def _edits(state: int, choices: str, role: str, text: str) -> tuple[int, list[tuple[str, str, str]]]:
    """The state after a turn, and (edit, role, text) for the turns inserted before it and itself."""
    done = []
    while choices[state] == INSERT:
        state = _WANTED[state]
        done.append((INSERT, _ROLE[state], ""))
    if choices[state] == REROLE:
        state = _WANTED[state]
        done.append((REROLE, _ROLE[state], text))
    elif choices[state] == KEEP:
        state = _NEXT[state, role[:1]]
        done.append((KEEP, role, text))
    else:
        done.append((DELETE, role, text))
    return state, done


def _closing(state: int) -> list[tuple[str, str, str]]:
    """The turns that a conversation lacks at its end."""
    done = []
    while state in (SYSTEM, USER):
        state = _WANTED[state]
        done.append((INSERT, _ROLE[state], ""))
    return done


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (conv_id, place, role, text, edit) without the deleted turns."""
    def rows(edits):
        nonlocal place
        for edit, role, text in edits:
            if edit != DELETE:
                place += 1
                yield conv, place, role, text, edit

    conv, state, place, started = None, START, 0, False  # a null conv_id is one too
    for batch in batches:
        out = []
        for new, role, text, choices in zip(batch.conv_id.array, batch.role.array, batch.text.array, batch.choices.array):
            if started and new != conv:
                out += rows(_closing(state))
            if not started or new != conv:
                conv, state, place, started = new, START, 0, True
            state, edits = _edits(state, choices, role, text)
            out += rows(edits)
        yield _frame(out, ["conv_id", "place", "role", "text", "edit"])
    yield _frame(list(rows(_closing(state))), ["conv_id", "place", "role", "text", "edit"])


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names, dtype=object)


class _Report:
    """Counts and the digest of one conversation, turn by turn."""

    NAMES = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def __init__(self, conv):
        self.conv, self.state, self.digest, self.kept = conv, START, hashlib.sha256(), 0
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit = []

    def apply(self, edits, fault=None) -> None:
        for edit, role, text in edits:
            self.audit.append(edit)
            self.cost += COST[edit]
            if edit != DELETE:
                self.digest.update((b"\n" if self.kept else b"") + f"{role}:{text}".encode())
                self.kept += 1
                if edit != INSERT and fault:
                    self.cost += TRUNCATED_COST

    def turn(self, turn, role, text, fault, choices) -> None:
        if turn != NO_TURN:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in _LEGAL
        self.role = role
        if fault:
            self.faults[fault] += 1
        self.state, edits = _edits(self.state, choices, role, text)
        self.apply(edits, fault)

    def row(self) -> tuple:
        self.apply(_closing(self.state))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reported(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    report = None
    for batch in batches:
        out = []
        for conv, *turn in zip(*(batch[c].array for c in ("conv_id", "turn", "role", "text", "fault", "choices"))):
            if report is None or conv != report.conv:
                if report:
                    out.append(report.row())
                report = _Report(conv)
            report.turn(*turn)
        yield _frame(out, _Report.NAMES)
    if report:
        yield _frame([report.row()], _Report.NAMES)


def _planned(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, in one partition, with their fault and the edits to choose."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    # The window needs no shuffle of its own: conversations are together already.
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = (F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    d = (turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("turn"),
                      role.alias("role"), text.alias("text")).repartition("conv_id")
         .withColumn("digest", F.sha2("text", 256)).withColumn("copy", F.row_number().over(copies))
         .select("conv_id", "turn", "role", "text", fault.alias("fault"), "copy", F.lit("").alias("choices")))
    order = ["turn", "role", "text", "copy"]
    return (d.sortWithinPartitions("conv_id", *(F.desc(c) for c in order)).mapInPandas(_plan, _TURNS)
            .sortWithinPartitions("conv_id", *order))


def _result(turns: DataFrame, stream, columns: str) -> DataFrame:
    found = _planned(turns).mapInPandas(stream, f"conv_id string, {columns}")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 1), role, text and the edit that made each.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    Turns are taken in the order of turn, nulls first, equal ones by role and
    text.  A null text is blank and a null role no known one.  Turns without a
    conv_id count as one conversation.  A conversation of which nothing can
    stay has no rows.
    """
    return _result(turns, _repaired, "place long, role string, text string, edit string")


def report(turns: DataFrame) -> DataFrame:
    """Per conversation: what is wrong with its turns, the cheapest edits and a digest of the outcome.

    gaps counts the turn numbers missing between the first and the last; blank,
    duplicate and truncated count turns by their first fault, illegal the
    neighbours whose roles must not follow each other.  cost and audit are the
    price and the initials of the edits, and repaired_sha256 is the digest of
    the repaired turns, ``role:text`` joined by newlines.  Rows are treated as
    in ``repair``.
    """
    return _result(turns, _reported, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                     "cost long, audit string, repaired_sha256 string")
