"""Repair of conversations against a search of all edits. All turns are made up here."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from gridmart.llm import conversations as conv

RANDOM_TURNS = ["Hello.", "Yes!", "cut off", " \t", "", "Hello.", "Really? ", "ok.\n"]


def _all_edits(speakers: str, faults: str) -> tuple[int, str]:
    """The best of all edits with up to two insertions at each place, tried one by one."""
    best = None
    choices = [["D"] if f in "bd" else ["D", "K", "R"] for f in faults]
    for edits in itertools.product(*choices):
        for inserted in itertools.product(range(3), repeat=len(edits) + 1):
            letters = "".join("I" * n + e for n, e in zip(inserted, edits)) + "I" * inserted[-1]
            cost = 5 * sum(inserted) + sum({"D": 2, "K": 0, "R": 1}[e] + 5 * (e != "D" and f == "t") for e, f in zip(edits, faults))
            if best and (cost, letters) >= best:
                continue
            # Inserted and given turns may be either speaker's.
            at, kinds = 0, []
            for letter in letters:
                if letter != "D":
                    kinds.append(speakers[at] if letter == "K" else "[ua]")
                at += letter != "I"
            n = len(kinds)
            if any(all(re.fullmatch(k, w) for k, w in zip(kinds, want)) for want in ("ua" * n, "s" + "ua" * n) if n == 0 or _ends(want[:n])):
                best = cost, letters
    return best


def _ends(speakers: str) -> bool:
    return bool(re.fullmatch("(s?(ua)+)?", speakers))


def test_edits_are_the_best_of_all():
    for n in range(4):
        draw = random.Random(n)
        every = itertools.product(itertools.product("sua-", repeat=n), itertools.product("bdt-", repeat=n))
        for speakers, faults in draw.sample(list(every), min(150, 16**n)):
            speakers, faults = "".join(speakers), "".join(faults)
            assert conv.cheapest_edits(speakers, faults) == _all_edits(speakers, faults), (speakers, faults)


def test_long_conversations_are_searched_in_stretches(monkeypatch):
    draw = random.Random(3)
    for n in (40, 64, 65, 300):
        speakers, faults = ("".join(draw.choices(letters, k=n)) for letters in ("suuaaua-", "-----tbd"))
        found = []
        for stretch in (7, 64, 1000):
            monkeypatch.setattr(conv, "STRETCH", stretch)
            found.append(conv.cheapest_edits(speakers, faults))
        assert found[0] == found[1] == found[2]
        roles = conv.steps(speakers, found[0][1], conv.NOTHING)[0]
        assert _ends("".join(role[0] if role else speakers[at] for at, role in roles))


def _plain(turns):
    """Faults and repaired turns of one conversation's turns (turn, role, text)."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = ""
    for i, (_, role, text) in enumerate(turns):
        said = text.strip(" \t\n\v\f\r")
        faults += "b" if not said else "d" if any(t[1:] == (role, text) for t in turns[:i]) else "-" if said[-1] in ".!?" else "t"
    speakers = "".join(r[0] if r[:1] in ("s", "u", "a") else "-" for _, r, _ in turns)
    cost, letters = conv.cheapest_edits(speakers, faults)
    known = [t for t, _, _ in turns if t is not None]
    gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:]))
    repaired = [(role or turns[at][1], "" if at is None else turns[at][2]) for at, role in conv.steps(speakers, letters, conv.NOTHING)[0]]
    return (faults.count("b"), faults.count("d"), faults.count("t"), illegal, gaps, cost, letters), repaired


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_conversations_are_repaired_whole(spark, batch):
    draw = random.Random(5)
    rows = [(draw.choice([None, *range(30)]), draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "system", "tool", "", None]),
             draw.choice([None, *RANDOM_TURNS, str(draw.random())])) for _ in range(300)]
    rows += [(77, i, "user" if i % 2 else "assistant", f"{i}." if i % 5 else "again.") for i in range(200)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        docs = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, section int")
        repaired, report = conv.repair_conversations(docs.repartition(5))
        texts: dict = {}
        for r in sorted(repaired.collect(), key=lambda r: r["section"]):
            texts.setdefault(r["conv_id"], []).extend(map(tuple, r["turns"]))
        found = {r["conv_id"]: (tuple(r)[1:], texts[r["conv_id"]]) for r in report.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wanted: dict = {}
    for conv_id, *turn in rows:
        wanted.setdefault(conv_id, []).append(turn)
    assert found == {c: _plain(turns) for c, turns in wanted.items()}


def test_no_conversations_give_no_report(spark):
    repaired, report = conv.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.collect() == report.collect() == []
