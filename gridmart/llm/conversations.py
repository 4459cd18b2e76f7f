"""Repair conversations whose turns were lost, cut off, repeated or given to the wrong speaker.

A repaired conversation is empty, or has turns of a user and an assistant in alternation, user
first and assistant last, after a turn of the system or none. Each turn is kept, given to the other
speaker or deleted, and turns without text may be inserted. Every edit has a cost. The cheapest
edits are taken and, of several, those whose letters (D, I, K, R) come first in the alphabet.

The edits are found by branch and bound: a depth-first search with a stack of its own. A path is
given up if it can't beat the best repair known so far, by its cost and a lower bound for the turns
that are left, or if the same turn was reached in the same state by a better one.

A conversation may be longer than one task can hold. Turns are sorted over all tasks, and a section
is a run of one conversation's turns in one batch. Only a letter or two of each turn is brought
together to find the edits; the texts stay in their sections.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = r"\x20\x09-\x0D"
# States of a repaired conversation: nothing yet, or who has spoken last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Who may speak next. Given or inserted turns are the user's or the assistant's.
AFTER = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Turns inserted to end a conversation in each state.
ENDINGS = ("", "II", "I", "")
# Turns searched at a time. A longer conversation is searched in stretches. The exact costs of all
# that follows a stretch are known from a pass from its end.
STRETCH = 256

BLANK, DUPLICATE, TRUNCATED_TURN, SOUND = "bdt-"


def _edits(speaker: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of the edits of one turn, last letter first."""
    extra = TRUNCATED if fault == TRUNCATED_TURN else 0
    edits = []
    if fault not in (BLANK, DUPLICATE):
        edits.append(("R", REROLE + extra, NEXT[state]))
        if speaker in AFTER[state]:
            edits.append(("K", extra, AFTER[state][speaker]))
    return [*edits, ("D", DELETE, state)]


def _bounds(speakers: str, faults: str, rest: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The least cost of the turns from each one on and of the rest, for each state."""
    bounds = [rest]
    for speaker, fault in zip(reversed(speakers), reversed(faults)):
        least = [min(cost + bounds[-1][after] for _, cost, after in _edits(speaker, fault, state)) for state in range(4)]
        for _ in range(2):  # of three insertions in a row two would be in vain
            least = [min(least[state], INSERT + least[NEXT[state]]) for state in range(4)]
        bounds.append(tuple(least))
    return bounds[::-1]


@functools.lru_cache(maxsize=1 << 14)
def search(speakers: str, faults: str, start: int, rest: tuple[int, ...], endings: tuple[str, ...]) -> tuple[int, str, int]:
    """(cost, letters, last state) of the best edits of a stretch entered in state start.

    speakers and faults have a letter for each turn. rest has the least cost of what follows the
    stretch and endings the letters to add, both for each state; both are part of the result.
    """
    bounds = _bounds(speakers, faults, rest)
    best = bounds[0][start], "~", start  # any repair of this cost is better
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, letters = stack.pop()
        if (cost + bounds[at][state], letters) > best[:2] or reached.get((at, state), (cost + 1, "")) <= (cost, letters):
            continue
        reached[at, state] = cost, letters
        if at == len(speakers):
            best = min(best, (cost + rest[state], letters + endings[state], state))
            continue
        edits = [(at + 1, after, cost + more, letters + letter) for letter, more, after in _edits(speakers[at], faults[at], state)]
        stack += [*edits[:-1], (at, NEXT[state], cost + INSERT, letters + "I"), edits[-1]]
    return best


def cheapest_edits(speakers: str, faults: str) -> tuple[int, str]:
    """(cost, letters) of the best edits of a whole conversation."""
    stretches = [(speakers[at : at + STRETCH], faults[at : at + STRETCH]) for at in range(0, len(speakers), STRETCH)] or [("", "")]
    rests = [tuple(INSERT * len(letters) for letters in ENDINGS)]
    for stretch in reversed(stretches[1:]):
        rests.append(_bounds(*stretch, rests[-1])[0])
    costs, letters, state = [], [], NOTHING
    for stretch in stretches:
        rest = rests.pop()
        cost, some, state = search(*stretch, state, rest, ("",) * 4 if rests else ENDINGS)
        costs.append(cost)
        letters.append(some)
    return costs[0], "".join(letters)


def steps(speakers: str, letters: str, state: int) -> tuple[list[tuple[int | None, str | None]], int]:
    """The repaired turns that edits entered in ``state`` leave, and the state after them. A turn is
    its place, None if inserted, and its new role, None if it keeps its own."""
    turns, at = [], 0
    for letter in letters:
        if letter in "KRI":
            after = AFTER[state][speakers[at]] if letter == "K" else NEXT[state]
            role = None if letter == "K" else "user" if after == USER else "assistant"
            turns.append((None if letter == "I" else at, role))
            state = after
        at += letter != "I"
    return turns, state


def _sections(rows: DataFrame) -> DataFrame:
    """(conversation, section, turns) of rows (conversation, turn, role, text).

    Turns are in order of their number, nulls first, then of their role and the beginning of their
    text. A section has those of one conversation that stand in one batch. All turns are numbered in
    this order, and a section has the number of its first one.
    """
    order = ("conversation", "turn", "role", F.substring("text", 1, 32), F.xxhash64("text"), "copy")
    # Copies of a turn may lie in several tasks.
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    types = {f.name: f.dataType.simpleString() for f in rows.schema}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0)
            same = pc.or_(pc.fill_null(pc.equal(ids[1:], ids[:-1]), False), pc.and_(ids[1:].is_null(), ids[:-1].is_null()))
            starts = np.concatenate(([0], np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1))
            turns = pa.StructArray.from_arrays(batch.columns[1:], names=["turn", "role", "text"])
            turns = pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows), pa.int32()), turns)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(starts)), pa.array(number + starts), turns], ["conversation", "section", "turns"])
            number += batch.num_rows

    schema = f"conversation {types['conversation']}, section long, turns array<struct<turn: {types['turn']}, role: string, text: string>>"
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conversation", "turn", "role", "text").mapInArrow(gather, schema)


def _repeated(sections: DataFrame) -> DataFrame:
    """(section, repeated): the places of turns whose role and text the conversation has before."""
    turns = sections.select("conversation", "section", F.posexplode("turns").alias("place", "turn"))
    turns = turns.select(F.sha2(F.to_json(F.struct("conversation", "turn.role", "turn.text")), 256).alias("said"), "section", "place")
    number = F.col("section") + F.col("place")
    first = turns.groupBy("said").agg(F.min(number).alias("first"), F.count("*").alias("n")).where("n > 1").select("said", "first")
    return turns.join(first, "said").where(number != F.col("first")).groupBy("section").agg(F.collect_set("place").alias("repeated"))


def _letters() -> list[Column]:
    """The columns speakers and faults, a letter for each turn of a section."""
    speaker = lambda t: F.when(F.substring(t["role"], 1, 1).isin(*"sua"), F.substring(t["role"], 1, 1)).otherwise("-")

    def fault(turn: Column, place: Column) -> Column:
        blank = ~turn["text"].rlike(f"[^{WHITE_SPACE}]")
        cut_off = ~turn["text"].rlike(rf"[.!?][{WHITE_SPACE}]*\z")
        repeated = F.coalesce(F.array_contains("repeated", place), F.lit(False))
        return F.when(blank, BLANK).when(repeated, DUPLICATE).when(cut_off, TRUNCATED_TURN).otherwise(SOUND)

    return [F.array_join(F.transform("turns", speaker), "").alias("speakers"), F.array_join(F.transform("turns", fault), "").alias("faults")]


STEPS = "array<struct<place: int, role: string>>"
PLAN = ("blank long, duplicate long, truncated long, illegal long, gaps long, cost long, "
        "edits array<struct<section: long, letters: string, state: int, sections: int>>")


def _planned(conversations: pd.Series) -> pd.DataFrame:
    """Judges conversations by the letters of their sections and deals the edits to the sections."""
    rows = []
    for parts in conversations:
        speakers, faults = ("".join(p[k] for p in parts) for k in ("speakers", "faults"))
        cost, letters = cheapest_edits(speakers, faults)
        edits, at, state = [], 0, NOTHING
        for part in parts:
            end, left = at, len(part["speakers"])
            while left:
                left -= letters[end] != "I"
                end += 1
            end = len(letters) if part is parts[-1] else end
            edits.append({"section": part["section"], "letters": letters[at:end], "state": state, "sections": len(parts)})
            at, state = end, steps(part["speakers"], letters[at:end], state)[1]
        known = [p for p in parts if p["turns"]]
        gaps = 0
        if known:
            shared = sum(a["last"] == b["first"] for a, b in zip(known, known[1:]))
            gaps = known[-1]["last"] - known[0]["first"] + 1 - sum(p["turns"] for p in known) + shared
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(speakers, speakers[1:])))
        rows.append((*(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED_TURN)), illegal, gaps, cost, edits))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "gaps", "cost", "edits"])


def _steps(speakers: pd.Series, letters: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([[{"place": p, "role": r} for p, r in steps(*x)[0]] for x in zip(speakers, letters, state)], dtype=object)


def repair_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """(repaired, report) of conversations given as one row for each turn.

    repaired has the turns of each section as an array of (role, text), in order of the columns
    id_col and section; sections counts those of the conversation, nearly always one. report has a
    row for each conversation: its blank, duplicate and truncated turns, each turn counted for its
    first fault only, illegal successions of speakers, gaps in the numbers of turns, and the cost
    and letters of the edits.

    A null role or text counts as an empty one, a null id as a conversation of its own. A role is
    known by its first letter; one that is neither system, user nor assistant can't be kept. Turns
    of the same number are taken in order of role and text. Other columns are left out.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turns = rows.select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    sections = stored(_sections(turns), "conversation-sections")
    lettered = sections.join(_repeated(sections), "section", "left").select("conversation", "section", *_letters(), "turns.turn")
    known = F.array_distinct(F.array_compact("turn"))
    part = F.struct("section", "speakers", "faults", F.size(known).alias("turns"), F.array_min(known).alias("first"), F.array_max(known).alias("last"))
    plan = lettered.groupBy("conversation").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    plan = stored(plan.select("conversation", F.pandas_udf(_planned, PLAN)("parts").alias("plan")).select("conversation", "plan.*"), "conversation-plans")

    edited = sections.join(plan.select(F.inline("edits")), "section")
    turn = lambda s: F.struct(
        F.coalesce(s["role"], F.get("turns", s["place"])["role"]).alias("role"), F.coalesce(F.get("turns", s["place"])["text"], F.lit("")).alias("text"))
    edited = edited.withColumn("steps", F.pandas_udf(_steps, STEPS)(_letters()[0], "letters", "state"))
    repaired = edited.select(F.col("conversation").alias(id_col), "section", "sections", F.transform("steps", turn).alias("turns"))
    letters = F.array_join(F.transform("edits", lambda e: e["letters"]), "").alias("letters")
    report = plan.select(F.col("conversation").alias(id_col), "blank", "duplicate", "truncated", "illegal", "gaps", "cost", letters)
    return repaired, report
