"""Repair of the structure of conversations, at the least cost.

A sound conversation has an optional system turn, then pairs of a user's and an assistant's turn. Turns can be kept, given the
other role, deleted or inserted, each at its cost. The cheapest edits are found by a depth-first branch-and-bound search: an
explicit stack holds the prefixes still to try, the least cost at which the rest of the conversation can be mended bounds
each from below, the best complete repair so far (cost and audit) is the incumbent, and a table of the cheapest prefix that has reached
each turn with each last role cuts those that are no better. When the stack is empty, the incumbent is optimal.

Turns of one conversation are read in order by one task. It reads them twice, first without their texts, to decide, and
then with them, to write: so only about a hundred bytes for each turn are held in memory, never a conversation's text.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import slices

SPACE = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)  # the last role so far; for a turn, START stands for any other role
NEXT = ((SYSTEM, USER), (USER,), (ASSISTANT,), (USER,))  # roles that may follow each
NAMES = {USER: "user", ASSISTANT: "assistant"}
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
KEEP, REROLE, DELETE, INSERT, UNMENDED = 0, 1, 2, 5, 5  # costs; the last one is for a truncated turn that stays
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}


def ways(turn: int, last: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, last role afterwards) of what can be done with a turn, its role and fault packed as 4 * fault + role."""
    fault, role = divmod(turn, 4)
    if fault not in (BLANK, DUPLICATE):
        stays = UNMENDED if fault == TRUNCATED else 0
        if role in NEXT[last]:
            yield "K", KEEP + stays, role
        yield "R", REROLE + stays, NEXT[last][-1]
    yield "D", DELETE, last


def bounds(turns: bytes) -> array:
    """The least cost of the rest, for each turn and last role before it: four numbers for each turn, four for the end."""
    found = array("q", bytes(32 * (len(turns) + 1)))
    for at in range(len(turns), -1, -1):
        if at == len(turns):
            own = [0, 2 * INSERT, INSERT, 0]  # after a system or user turn, the pair is still to be completed
        else:
            own = [min(cost + found[4 * (at + 1) + after] for _, cost, after in ways(turns[at], last)) for last in range(4)]
        user = min(own[USER], INSERT + own[ASSISTANT])
        found[4 * at:4 * at + 4] = array("q", [min(own[START], INSERT + user), min(own[SYSTEM], INSERT + user), user,
                                               min(own[ASSISTANT], INSERT + own[USER])])
    return found


def search(turns: bytes) -> tuple[int, str]:
    """(cost, audit): the cheapest edits of a conversation, by their initials; of equal ones, the first in ASCII order."""
    rest = bounds(turns)
    reached = array("q", [rest[0] + 1]) * len(rest)  # the least cost at which each turn and last role has been reached
    best, audit = None, ""
    stack = [(0, START, 0, None)]
    while stack:
        at, last, cost, path = stack.pop()
        if cost >= reached[4 * at + last] or best is not None and cost + rest[4 * at + last] > best:
            continue
        reached[4 * at + last] = cost
        if at == len(turns) and last in (START, ASSISTANT):
            if best is None or cost < best:
                letters = []
                while path:
                    path, letter = path
                    letters.append(letter)
                best, audit = cost, "".join(reversed(letters))
            continue
        options = [(cost + INSERT + rest[4 * at + NEXT[last][-1]], "I", at, NEXT[last][-1], cost + INSERT)]
        if at < len(turns):
            options += [(cost + price + rest[4 * at + 4 + after], letter, at + 1, after, cost + price)
                        for letter, price, after in ways(turns[at], last)]
        # The most promising is on top, and of equals the first letter: complete repairs of one cost come in ASCII order.
        stack += [(at, after, price, (path, letter)) for _, letter, at, after, price in sorted(options, reverse=True)]
    return best, audit


remembered = lru_cache(1 << 14)(search)  # short conversations have much in common


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, and its role and first fault packed into ``state``."""
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(F.coalesce(end, F.lit("")) == "", BLANK).when(again, DUPLICATE).when(end.isin(*".!?"), FINE).otherwise(TRUNCATED)
    own = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    return own.withColumn("state", (fault * 4 + role).cast("int")).withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))


def ordered(turns: DataFrame) -> DataFrame:
    """Each conversation twice, one after the other: first its turns without role and text, then with them."""
    def second(column: str) -> Column:
        return F.when(F.col("second"), F.col(column)).alias(column)

    both = numbered_turns(turns).withColumn("second", F.explode(F.array(F.lit(False), F.lit(True))))
    return both.select("conv_id", "second", "place", "turn", "state", second("role"), second("text")).sortWithinPartitions(
        "conv_id", "second", "place")


def mended(batches) -> Iterator[tuple]:
    """(facts, letter, turn, role, text) of every edit, conversation by conversation, in order; all edits of one conversation
    have the same ``facts``: a tuple of its id, gaps, blank, duplicate, truncated, illegal, cost and audit."""
    states, numbers, distinct, deciding = bytearray(), [], 0, False
    for batch in slices(batches):
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "second", "turn", "state", "role", "text"))
        for conv_id, second, turn, state, role, text in zip(*columns):
            if not second:
                if not deciding:
                    states, numbers, distinct, deciding = bytearray(), [], 0, True
                states.append(state)
                if turn is not None:
                    distinct += not numbers or numbers[-1] != turn
                    numbers = [numbers[0] if numbers else turn, turn]
                continue
            if deciding:
                deciding, done, last = False, 0, START
                cost, audit = (remembered if len(states) <= 64 else search)(bytes(states))
                gaps = numbers[1] - numbers[0] + 1 - distinct if numbers else 0
                faults = [sum(states.count(4 * fault + r) for r in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
                roles = bytes(s % 4 for s in states)
                fits = sum((a, b) in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(roles, roles[1:]))
                facts, at, left = (conv_id, gaps, *faults, len(roles) - 1 - fits, cost, audit), 0, len(states)
            while audit[at] == "I":
                last = NEXT[last][-1]
                yield facts, "I", None, NAMES[last], ""
                at += 1
            letter = audit[at]
            if letter == "R":
                last = NEXT[last][-1]
                role = NAMES[last]
            elif letter == "K":
                last = state % 4
            yield facts, letter, turn, role, text
            at, left = at + 1, left - 1
            while not left and at < len(audit):
                last = NEXT[last][-1]
                yield facts, "I", None, NAMES[last], ""
                at += 1


def batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows, the last value of each a text or bytes, in record batches of about ``size`` bytes."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 200 + len(row[-1] or "")
        if weight > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair(turns: DataFrame) -> DataFrame:
    """(conv_id, step, edit, turn, role, text): the repaired conversations, deleted turns included, in the order of ``step``.

    ``turns`` has conv_id (a whole number), turn, role and text. A role is known by its first letter. Turns are taken by number,
    those without one first; turns with one number by role and text. Blank turns, and those whose role and text the conversation
    has had before, are deleted; turns that don't end in ``.``, ``!`` or ``?`` count as truncated. Inserted turns have an
    empty text and no number. Rows without conv_id are one conversation; an empty table gives no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string())])

    def steps(batches):
        before, step = None, 0
        for facts, letter, turn, role, text in mended(batches):
            step = step + 1 if facts is before else 0
            before = facts
            yield facts[0], step, EDITS[letter], turn, role, text

    return ordered(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).mapInArrow(
        lambda batches: batched(steps(batches), schema),
        "conv_id long, step long, edit string, turn long, role string, text string")


def audit(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong with it, and its cheapest repair (see ``repair``).

    ``gaps`` are turn numbers missing between the first and the last; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault, ``illegal`` neighbours whose roles may not follow each other. ``audit`` has the initial of every edit.
    ``repaired_sha256`` is the digest of the repaired turns, each ``role:text``, joined by line feeds.
    """
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in names), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def report(batches):
        before, digest, empty = None, None, True
        for facts, letter, _, role, text in mended(batches):
            if facts is not before:
                if before:
                    yield *before, digest.hexdigest()
                before, digest, empty = facts, hashlib.sha256(), True
            if letter != "D":
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        if before:
            yield *before, digest.hexdigest()

    return ordered(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).mapInArrow(
        lambda batches: batched(report(batches), schema),
        f"conv_id long, {', '.join(f'{name} long' for name in names)}, audit string, repaired_sha256 string")
