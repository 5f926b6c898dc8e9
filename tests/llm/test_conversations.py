"""Conversation repair, against all sequences of edits. The chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest

from strata.llm import conversations as C


def all_repairs(turns):
    """(cost, audit) of every repair that costs no more than to delete all turns, by trying everything."""
    found = []

    def go(at, cost, audit, roles):
        if cost > 2 * len(turns):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            go(at, cost + 5, audit + "I", roles + role)
        if at < len(turns):
            fault, role = divmod(turns[at], 4)
            go(at + 1, cost + 2, audit + "D", roles)
            if fault in (C.FINE, C.TRUNCATED):
                stays = 5 * (fault == C.TRUNCATED)
                go(at + 1, cost + stays, audit + "K", roles + "xsua"[role])
                for other in "ua":
                    go(at + 1, cost + 1 + stays, audit + "R", roles + other)

    go(0, 0, "", "")
    return found


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_search_finds_the_cheapest_repair(size):
    for turns in itertools.product([0, 1, 2, 3, 4, 13, 14, 15], repeat=size):
        assert C.search(bytes(turns)) == min(all_repairs(turns)), turns


def test_longer_conversations():
    source = random.Random(4)
    for _ in range(40):
        turns = bytes(source.choice([1, 2, 2, 3, 3, 6, 10, 14, 15]) for _ in range(5))
        assert C.search(turns) == min(all_repairs(turns)), list(turns)


def test_a_long_conversation_is_searched_in_proportion():
    cost, audit = C.search(bytes([C.SYSTEM] * 20_001))
    assert cost == 20_000 and audit == "K" + "R" * 20_000
    assert C.search(bytes([C.USER, C.ASSISTANT] * 10_000)) == (0, "K" * 20_000)


ROWS = [  # conversation, turn, role, text
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 2, "user", "How are you?"), (1, 5, "assistant", "Fine. \n"),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Why?"), (2, 2, "user", "Why not?"), (2, 2, "user", "Why not?"), (2, 3, "user", " "),
    (3, None, "user", "No number."), (3, 4, None, "No role."), (3, 4, "assistant", None),
    (4, 1, "user", "Cut off"), (4, 2, "assistant", "Yes."), (None, 1, "user", "Lost."), (5, 1, "", ""),
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(*row, "x") for row in ROWS]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, state string").repartition(5)


def test_report(turns):
    found = {r.conv_id: r for r in C.audit(turns).collect()}
    expected = {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (2, 0, 0, 0, 0, 0, "KKKK"), 2: (0, 1, 1, 0, 3, 5, "KKRDD"), 3: (0, 1, 0, 0, 2, 3, "KRD"),
        4: (0, 0, 0, 1, 0, 4, "DD"), None: (0, 0, 0, 0, 0, 2, "D"), 5: (0, 1, 0, 0, 0, 2, "D")}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == expected
    digest = hashlib.sha256("system:Be brief.\nuser:Why?\nassistant:Why not?".encode()).hexdigest()
    assert found[2].repaired_sha256 == digest
    assert found[4].repaired_sha256 == hashlib.sha256().hexdigest()


def test_repaired_turns(turns):
    found = sorted((r for r in C.repair(turns).collect() if r.conv_id == 3), key=lambda r: r.step)
    assert [(r.edit, r.turn, r.role, r.text) for r in found] == [
        ("keep", None, "user", "No number."), ("rerole", 4, "assistant", "No role."), ("delete", 4, "assistant", None)]
    assert C.repair(turns.limit(0)).count() == C.audit(turns.limit(0)).count() == 0


def test_inserted_turns_are_written(monkeypatch):
    """With these costs a deletion always serves as well, so the audit is set by hand."""
    monkeypatch.setattr(C, "remembered", lambda turns: (10, "IKI"))
    batch = pa.RecordBatch.from_pylist([
        {"conv_id": 1, "second": second, "turn": 3, "state": C.ASSISTANT, "role": "assistant", "text": "Yes."} for second in (False, True)])
    steps = [(letter, turn, role, text) for _, letter, turn, role, text in C.mended([batch])]
    assert steps == [("I", None, "user", ""), ("K", 3, "assistant", "Yes."), ("I", None, "user", "")]
