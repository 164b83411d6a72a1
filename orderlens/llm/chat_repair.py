"""Cheapest repair of damaged conversations, found by lightest derivations.

A sound conversation has an optional system turn and then pairs of user and assistant turns.
Rows may be kept, given another role or deleted, and empty turns may be inserted, each at a
cost. An item says that a stretch of rows leads from one state of that grammar to another. Two
neighbouring items derive the item of both stretches, whose cost is their sum and whose audit,
the edits' initials, is theirs joined. That never makes an item lighter than its parts, so an
agenda which always takes the lightest item by (cost, audit) knows each one's best derivation
as it takes it, and stops at the item of the whole conversation.

Conversations of any length are worked on in blocks of rows: one item table for each block,
then one agenda over the blocks.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import stored

#: Costs of the edits, and of leaving a truncated row in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Rows that one item table stands for at most.
BLOCK_ROWS = 1024
BLANKS, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"

#: What the grammar has read: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("none", "blank", "duplicate", "truncated")
_INITIALS = "sua?"
#: One letter for each fault and role initial, which is all that a row's repair depends on.
_LETTERS = "".join(chr(ord("A") + i) for i in range(len(FAULTS) * len(_INITIALS)))
_MEANING = dict(zip(_LETTERS, product(FAULTS, _INITIALS), strict=True))

#: Cost and audit of an item, by the states it leads from and to.
Items = dict[tuple[int, int], tuple[int, str]]


def joined(left: Items, right: Items) -> Items:
    """The lightest item for each pair of states that some ``left`` and some ``right`` item derive."""
    found: Items = {}
    for (start, middle), (cost, audit) in left.items():
        for (then, end), (more, rest) in right.items():
            if then == middle:
                item = cost + more, audit + rest
                found[start, end] = min(found.get((start, end), item), item)
    return found


#: Turns inserted between two rows; more than two would come back to a state already reached.
_ONE = {(state, end): (INSERT, "I") for (state, role), end in _NEXT.items() if role in ROLES}
INSERTED: Items = {**joined(_ONE, _ONE), **_ONE, **{(state, state): (0, "") for state in range(4)}}


@lru_cache
def row_items(letter: str) -> Items:
    """Items of a single row with the turns inserted before it."""
    fault, initial = _MEANING[letter]
    edits: Items = {(state, state): (DELETE, "D") for state in range(4)}
    if fault not in ("blank", "duplicate"):
        left_in = TRUNCATED * (fault == "truncated")
        for (state, role), end in _NEXT.items():
            if role == initial:
                edits[state, end] = left_in, "K"
            elif role in ROLES:
                edits.setdefault((state, end), (left_in + REROLE, "R"))
    return joined(INSERTED, edits)


def lightest(stretches: list[Items], goals: set[tuple[int, int]] | None = None) -> Items:
    """Items of all ``stretches`` together: the lightest one of ``goals``, or without goals all.

    Neighbouring stretches are joined two by two, then their results, and so on.
    """
    #: For each node its parent, its sibling, and whether it is the left one.
    above: dict[int, tuple[int, int, bool]] = {}
    level, top = list(range(len(stretches))), len(stretches) - 1
    while len(level) > 1:
        pairs = list(zip(level[::2], level[1::2], strict=False))
        level = level[2 * len(pairs):]
        for left, right in reversed(pairs):
            top += 1
            above[left], above[right] = (top, right, True), (top, left, False)
            level.insert(0, top)
    agenda = [(*item, node, *states) for node, items in enumerate(stretches) for states, item in items.items()]
    heapify(agenda)
    #: Finished items of each node by the state at which they meet the sibling's.
    finished: dict[tuple[int, int], list[tuple[int, str, int]]] = defaultdict(list)
    done: set[tuple[int, int, int]] = set()
    found: Items = {}
    while agenda:
        cost, audit, node, start, end = heappop(agenda)
        if (node, start, end) in done:
            continue
        done.add((node, start, end))
        if node not in above:
            if goals is None or (start, end) in goals:
                found[start, end] = cost, audit
            if goals and found:
                break
            continue
        parent, sibling, is_left = above[node]
        meeting, far = (end, start) if is_left else (start, end)
        finished[node, meeting].append((cost, audit, far))
        for more, rest, other in finished[sibling, meeting]:
            heappush(agenda, (cost + more, audit + rest, parent, far, other) if is_left
                     else (cost + more, rest + audit, parent, other, far))
    return found


@lru_cache(maxsize=20_000)
def block_items(shape: str) -> Items:
    """All items of a block of rows, given by their letters."""
    return lightest([row_items(letter) for letter in shape])


def repaired_turns(shape: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns that ``audit`` leaves: each one's row, none if inserted, and its new role, none if kept."""
    row, state = 0, START
    for edit in audit:
        if edit != "D":
            kept = edit == "K"
            role = _MEANING[shape[row]][1] if kept else next(r for r in ROLES if (state, r) in _NEXT)
            state = _NEXT[state, role]
            yield None if edit == "I" else row, None if kept else ROLES[role]
        row += edit != "I"


def ordered_rows(conversations: DataFrame) -> DataFrame:
    """The rows of all conversations with ``place``, which rises by turn in each, null turns first.

    Rows of one turn stand by role and text; a null role or text counts as empty. The rows are
    dealt by ranges, so a very long conversation, or many copies of one row, take several tasks.
    """
    order, number = ["conv_id", "turn", "role"], F.monotonically_increasing_id()
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # The start of a text is enough to deal by: range bounds travel through the driver.
    rows = rows.repartitionByRange(*order, F.left("text", F.lit(100)), number).sortWithinPartitions(*order, "text")
    return stored(rows.withColumn("place", F.monotonically_increasing_id()))


def row_letters(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` and the letter that tells each row's first fault and role initial."""
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    said, role = F.rtrim("text", F.lit(BLANKS)), F.col("role")
    fault = (F.when(said == "", 1).when(F.isnull("is_first"), 2)
             .when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), 3).otherwise(0))
    initial = (F.when(role.startswith("s"), 0).when(role.startswith("u"), 1)
               .when(role.startswith("a"), 2).otherwise(3))
    return (rows.join(first.select("place", F.lit(True).alias("is_first")), "place", "left")
            .select("conv_id", "place", F.substring(F.lit(_LETTERS), fault * len(_INITIALS) + initial + 1, F.lit(1))
                    .alias("letter")))


_TABLE = "array<struct<start int, end int, cost long, audit string>>"
_REPAIR = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "turns array<struct<place long, role string>>")


def _block_table(shape: str) -> list[tuple]:
    return [(*states, *item) for states, item in block_items(shape).items()]


def _repair(blocks: list) -> tuple:
    shape = "".join([block["shape"] for block in blocks])
    places = [block["first"] + i for block in blocks for i in range(len(block["shape"]))]
    tables = [{(i["start"], i["end"]): (i["cost"], i["audit"]) for i in block["items"]} for block in blocks]
    [(cost, audit)] = lightest([*tables, INSERTED], {(START, START), (START, ASSISTANT)}).values()
    faults, initials = zip(*map(_MEANING.__getitem__, shape), strict=True)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    turns = [(None if row is None else places[row], role) for row, role in repaired_turns(shape, audit)]
    return *map(faults.count, FAULTS[1:]), illegal, cost, audit, turns


def cheapest_repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``ordered_rows``: its faults, cheapest repair and remaining ``turns``.

    ``gaps`` counts the turn numbers missing between the first and the last. Only a letter for each row
    and a table for each block are brought together, no more than the result holds itself.
    """
    block_table, repair = F.udf(_block_table, _TABLE, useArrow=True), F.udf(_repair, _REPAIR, useArrow=True)
    blocks = (row_letters(rows).groupBy("conv_id", F.floor(F.col("place") / BLOCK_ROWS))
              .agg(F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", "letter"))).alias("l"))
              .select("conv_id", "first", F.array_join("l.letter", "").alias("shape"))
              .withColumn("items", block_table("shape")))
    repairs = (blocks.groupBy(F.col("conv_id").alias("id"))
               .agg(repair(F.sort_array(F.collect_list(F.struct("first", "shape", "items")))).alias("repair")))
    gaps = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return gaps.join(repairs, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", "gaps", "repair.*")


def repaired_rows(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``position`` from 0, ``role`` and ``text``."""
    turns = repairs.select("conv_id", F.posexplode("turns").alias("position", "turn"))
    turns = turns.select("conv_id", "position", F.col("turn.place").alias("place"), F.col("turn.role").alias("new"))
    return (turns.join(rows.select("place", "role", "text"), "place", "left")
            .select("conv_id", "position", F.coalesce("new", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines by ``position``.

    A digest has to read its lines one after another, so each conversation's stay together, but
    no more than a batch of them is held.
    """
    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    schema = turns.select("conv_id", F.lit("").alias("sha256")).schema

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if digest is None or conv_id != current:
                    done += [(current, digest)] * (digest is not None)
                    current, digest = conv_id, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield result(done, batch)
        if digest is not None:
            yield result([(current, digest)], batch)

    def result(done: list, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pa.array([conv_id for conv_id, _ in done], batch["conv_id"].type)
        return pa.record_batch({"conv_id": ids, "sha256": pa.array([d.hexdigest() for _, d in done], pa.string())})

    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(digests, schema))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and the repaired text's digest of every conversation in ``conversations``."""
    rows = ordered_rows(conversations)
    repairs = stored(cheapest_repairs(rows))
    digests = conversation_digests(repaired_rows(rows, repairs)).withColumnRenamed("conv_id", "id")
    return (repairs.drop("turns").join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
            .withColumn("sha256", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)))
            .withColumnRenamed("sha256", "repaired_sha256"))
