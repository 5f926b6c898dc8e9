"""Removal of copied bytes, against brute force on made-up texts and on given documents."""

import random

import pytest

from strata.llm import copies
from strata.sources.tables import read_table


def expected(rows, size):
    """{index of row: set of byte positions to remove}, by looking every string up."""
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0, (rows[k][1] or "").encode()))
    seen, gone = set(), {}
    for k in order:
        data = (rows[k][1] or "").encode()
        gone[k] = set()
        for start in range(len(data) - size + 1):
            string = data[start:start + size]
            if string in seen:
                gone[k].update(range(start, start + size))
            seen.add(string)
    return gone


def check(rows, found, size):
    key = lambda doc_id, text, kept: (doc_id is None, doc_id or 0, len(text), kept)
    gone, left = expected(rows, size), []
    for k, (doc_id, text) in enumerate(rows):
        data = (text or "").encode()
        left.append((doc_id, len(data), bytes(b for j, b in enumerate(data) if j not in gone[k]), len(gone[k])))
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in found]
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(got, key=order) == sorted(left, key=order)


def prose(seed, count):
    source = random.Random(seed)
    return "".join(source.choice("abcdefgh é") for _ in range(count))


@pytest.mark.parametrize("size", [40, 64, 100])
def test_made_up_texts(spark, size):
    shared, long = prose(1, 130), prose(2, 3000)
    rows = [(k, prose(10 + k, 150)) for k in range(6)]
    rows += [(10, long), (11, long), (12, long[:1000] + "x" + long[1001:]), (13, prose(3, 30) + shared + prose(4, 30)), (14, shared + prose(5, 9)),
             (9, prose(6, 80) + shared), (15, "a" * 500), (16, "ab" * 300), (17, "b" + "a" * 99), (18, None), (19, ""), (20, "short"),
             (21, long[500:1700] + long[500:1700]), (22, shared[:100]), (23, shared[30:])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int")
    check(rows, copies.find_copies(docs, size).collect(), size)


def test_repeated_rows_and_rows_without_id(spark):
    one, two = prose(1, 200), prose(2, 200)
    rows = [(1, one), (1, one), (1, two), (None, two), (None, "x" + one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(rows, copies.find_copies(docs).collect(), 100)
    assert copies.find_copies(docs.limit(0)).count() == 0


def test_every_string_is_in_one_run(spark, monkeypatch):
    rows = [(k, prose(k % 3, 2000) + prose(k, 300)) for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = docs.selectExpr("doc_id", "text", "doc_id place").toArrow()
    monkeypatch.setattr(copies, "PLACES", 10)
    block = copies.Block(table, 100)
    assert block.strings(block.first >= 0).tolist() == [
        a + k for a, b in zip(block.ends, block.ends[1:]) for k in range(b - a - 99)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_documents(spark, data_dir, scale):
    docs = read_table(spark, f"{data_dir}/{scale}", "documents").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    check(rows, copies.find_copies(docs).collect(), 100)
