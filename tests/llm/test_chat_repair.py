"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random

from orderlens.llm import chat_repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows, inserts=2):
    """Cost, audit and lines of the best repair, found by trying every edit of every row."""
    best = None

    def search(at, state, cost, audit, lines, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(rows) and state in ("", "a"):
            best = min(best or (cost, audit, lines), (cost, audit, lines))
        for initial, name in NAMES.items():
            if inserted < inserts and (state, initial) in NEXT:
                search(at, NEXT[state, initial], cost + 5, audit + "I", [*lines, f"{name}:"], inserted + 1)
        if at == len(rows):
            return
        role, text, fault = rows[at]
        search(at + 1, state, cost + 2, audit + "D", lines, inserted)
        if fault in ("", "truncated"):
            cost += 5 * (fault == "truncated")
            if (state, role[:1]) in NEXT:
                search(at + 1, NEXT[state, role[:1]], cost, audit + "K", [*lines, f"{role}:{text}"], inserted)
            for initial, name in NAMES.items():
                if (state, initial) in NEXT:
                    search(at + 1, NEXT[state, initial], cost + 1, audit + "R", [*lines, f"{name}:{text}"], inserted)

    search(0, "", 0, "", [], 0)
    return best


def with_faults(rows):
    seen, marked = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
        marked.append((role, text, fault))
    return marked


def test_repairs_are_the_cheapest_and_first_by_audit(spark, monkeypatch):
    # Invented chat turns; blocks of three rows make longer conversations span several.
    monkeypatch.setattr(chat_repair, "BLOCK_ROWS", 3)
    draw = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", "Fine. \n", "ä."]
    talks = {i: [(draw.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]), draw.choice(texts))
                 for _ in range(draw.randint(1, 7))] for i in range(80)}
    rows = [(i, turn * 2, *row, "mine") for i, talk in talks.items() for turn, row in enumerate(talk)]
    draw.shuffle(rows)
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: r for r in chat_repair.repair_report(given.repartition(4)).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        marked = with_faults(talk)
        cost, audit, lines = cheapest(marked)
        assert (found[i].cost, found[i].audit) == (cost, audit)
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        faults = [fault for *_, fault in marked]
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in talk]
        assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert found[i].gaps == len(talk) - 1


def test_odd_rows(spark):
    # Invented chat turns: null ids, turns, roles and texts, and repeated rows.
    rows = [(None, None, "user", "Hi."), (None, 1, "assistant", "Hello."), (1, None, None, None),
            (1, None, "user", "A."), (1, None, "user", "A."), (2, 5, "assistant", "B."), (2, 2, "user", "A.")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit)
             for r in chat_repair.repair_report(given).collect()}
    assert found == {None: (0, 0, 0, 0, "KK"), 1: (0, 1, 1, 6, "DDD"), 2: (2, 0, 0, 0, "KK")}
    assert chat_repair.repair_report(given.limit(0)).count() == 0


def test_repaired_rows_keep_their_texts(spark):
    # Invented chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Q?"), (1, 2, "assistant", "A."), (1, 3, "user", "A."),
            (2, 0, "user", "Q?"), (2, 1, "user", "")]
    ordered = chat_repair.ordered_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    repaired = chat_repair.repaired_rows(ordered, chat_repair.cheapest_repairs(ordered))
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Q?"), (1, 2, "assistant", "A.")]
