"""Repeated passages, near duplicates, benchmark passages and license notices, against brute force on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from strata.llm import contamination, licenses, near, repeats
from strata.llm.fmindex import Index


def prose(seed, count, size=400):
    source = random.Random(seed)
    return [f"w{source.randrange(size)}" for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    shared, base = prose(1, 60), prose(2, 200)
    near_copy = [*base[:100], "changed", *base[101:]]
    found = [prose(10 + k, 80 + k) for k in range(12)]
    found += [base, base, near_copy, prose(3, 20) + shared + prose(4, 20), shared + prose(5, 9), ["ha"] * 50, ["one", "two"], []]
    return [(k, " ".join(words)) for k, words in enumerate(found)] + [(100, None), (101, " \n "), (102, "Two\tWORDS"), (103, "two words")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, block int, removed string")


@pytest.mark.parametrize("size", [5, 35, 60])
def test_repeated_passages(docs, rows, size):
    words = {i: (t or "").split() for i, t in rows}
    windows = Counter(tuple(w[k:k + size]) for w in words.values() for k in range(len(w) - size + 1))
    for row in repeats.find_repeats(docs, size).collect():
        own = words[row.doc_id]
        gone = {j for k in range(len(own) - size + 1) if windows[tuple(own[k:k + size])] > 1 for j in range(k, k + size)}
        assert {j for span in row.removed for j in range(span.start, span.end)} == gone
        assert row.n_words == len(own)
        assert (row.text or "").split() == [w for j, w in enumerate(own) if j not in gone]


def test_removal_keeps_columns_and_clean_texts(docs, rows):
    left = repeats.remove_repeats(docs)
    assert left.columns == docs.columns
    found = {r.doc_id: r for r in left.collect()}
    assert found[0].text == rows[0][1] and found[0].block == 1 and found[100].text is None
    assert 12 not in found and 13 not in found
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates(docs, rows):
    found = {r.doc_id: r for r in near.near_duplicates(docs).collect()}
    assert len(found) == len(rows)
    groups = {12: 12, 13: 12, 14: 12, 102: 102, 103: 102}
    for doc_id, _ in rows:
        assert found[doc_id].component_id == groups.get(doc_id, doc_id)
        assert found[doc_id].kept == (groups.get(doc_id, doc_id) == doc_id)
    assert found[100].n_shingles == found[101].n_shingles == 0 and found[17].n_shingles == 1
    assert near.keep_one(docs).count() == len(rows) - 3
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_repeated_documents_is_left_whole(spark):
    one, two, three = (" ".join(prose(seed, 90)) for seed in (21, 22, 23))
    rows = [(1, one), (1, one), (None, two), (None, two), (2, three), (None, three), (2, "another text"), (3, None), (3, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = repeats.remove_repeats(near.keep_one(docs)).collect()
    assert Counter(map(tuple, left)) == Counter([(1, one), (None, two), (2, three), (2, "another text"), (3, None), (None, None)])


def test_no_link_is_missed_among_documents_almost_alike(spark):
    source, base = random.Random(9), prose(31, 400, 10**6)

    def changed(words, count, name):
        places = source.sample(range(4, 396, 6), count)
        return [f"{name}-{k}" if k in places else w for k, w in enumerate(words)]

    texts = [changed(base, 7, f"a{k}") for k in range(400)]  # any two have 70 % in common, or little more
    texts += [changed(t, 11, f"b{k}") for k, t in enumerate(texts[:100])]  # 75 % and more in common with the one changed
    sets = [set(near.shingles(" ".join(t).encode()).tolist()) for t in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    expected = list(range(len(sets)))
    for a, b in links:
        low, high = sorted((expected[a], expected[b]))
        expected = [low if x == high else x for x in expected]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = dict(near.near_duplicates(docs).select("doc_id", "component_id").collect())
    assert len(set(expected)) < 450 and found == dict(enumerate(expected))


def test_only_wanted_texts_are_sent(spark):
    docs = spark.range(20_000).selectExpr("id * 8589934592 + id AS id", "cast(id AS string) AS text")
    named = docs.where("text % 40 = 7").select("id")
    found = near.wanted(docs, named)
    assert found.join(named, "id", "left_semi").count() == 500
    assert found.count() < 550  # a few may share a bit with a wanted one
    assert near.wanted(docs, named.limit(0)).count() == 0
    plan = near.wanted(docs, named).join(named.distinct().hint("merge"), "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")


def test_frequencies_count_the_shingles_of_every_row(spark):
    texts = [None, "", *(" ".join(prose(40 + k, 30, 12)) for k in range(40))]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "row long, text string").repartition(3)
    expected = Counter(int(x) % near.COUNTERS for t in texts for x in near.shingles((t or "").encode()))
    found = near.frequencies(docs)
    assert {int(k): int(found[k]) for k in np.flatnonzero(found)} == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = dict(near.components(links).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_index_finds_every_occurrence():
    source = random.Random(3)
    for _ in range(100):
        runs = [[source.randint(1, 3) for _ in range(source.randint(1, 30))] for _ in range(source.randint(1, 6))]
        text = np.array([x for run in runs for x in [*run, 0]])
        size = source.randint(1, 4)
        phrases = np.array([[source.randint(1, 4) for _ in range(size)] for _ in range(5)])
        expected = sorted((k, at) for k, p in enumerate(phrases.tolist()) for at in range(len(text) - size + 1)
                          if text[at:at + size].tolist() == p)
        assert sorted(zip(*(x.tolist() for x in Index(text).search(phrases)))) == expected


def test_benchmark_passages(spark, monkeypatch):
    item, short = prose(7, 30), ["short", "item"]
    docs = spark.createDataFrame([(1, " ".join(item[5:20]).upper()), (2, " ".join(item[:12])), (3, "A short, item!"), (4, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(short)), (8, None), (None, "short item")], "item_id long, text string")
    for part in (contamination.ITEMS_AT_ONCE, 40):  # in one pass, and in several
        monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", part)
        found = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in contamination.find_passages(docs, benchmark).collect()}
        assert found == {1: (15, [(0, 15)], ["10"]), 2: (12, [], []), 3: (3, [(1, 3)], ["9"]), 4: (0, [], [])}
    assert {r.doc_id for r in contamination.remove_contaminated(docs, benchmark).collect()} == {2, 4}
    assert contamination.find_passages(docs, benchmark.limit(0)).count() == 4


def test_rows_stay_apart_with_a_benchmark_of_any_size(spark, monkeypatch):
    item, other = " ".join(prose(7, 30)), " ".join(prose(8, 20))
    docs = spark.createDataFrame([(None, item), (None, "clean text"), (1, item), (1, item), (1, "x " + other)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, other)], "item_id long, text string")
    expected = Counter({(None, 30, ((0, 30),), ("10",)): 1, (None, 2, (), ()): 1, (1, 30, ((0, 30),), ("10",)): 2, (1, 21, ((1, 21),), ("11",)): 1})
    for part in (contamination.ITEMS_AT_ONCE, 40):  # in one pass, and in several
        monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", part)
        found = contamination.find_passages(docs, benchmark).collect()
        assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.spans)), tuple(r["items"])) for r in found) == expected


def test_short_license_notices():
    found = licenses.Templates(licenses.NOTICES).find([b"(c) Someone. All rights reserved.", b"# SPDX-License-Identifier: MIT", b"all rights", b"reserved"])
    assert [[x["name"] for x in own] for own in found] == [["LicenseRef-All-Rights-Reserved"], ["MIT"], [], []]


def test_versions_of_a_license_are_told_apart():
    header = ("under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} "
              "of the License, or (at your option) any later version. All rights reserved.")
    texts = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
    found = licenses.Templates(licenses.NOTICES).find([
        *(header.format(*x).encode() for x in texts.values()), header.format("", "1").encode(),
        *(f"licensed under the GNU {kind}General Public License, version {version}".encode() for kind, version in texts.values())])
    names = [[x["name"] for x in own] for own in found]
    assert names == [*([name, "LicenseRef-All-Rights-Reserved"] for name in texts), ["LicenseRef-All-Rights-Reserved"], *([name] for name in texts)]


def test_licenses_equal_a_comparison_with_every_window():
    """Notices with words left out or replaced, between made-up words; some are cut off by the text's start or end."""
    source, texts = random.Random(5), [b"", None]
    templates = [(name, contamination.plain_words(text.encode())) for name, own in licenses.NOTICES.items() for text in own]
    for k in range(300):
        own = []
        for _, notice in source.choices(templates, k=source.randint(1, 3)):
            changed = [source.choice([w, w, b"changed"]) if source.random() < 0.04 else w for w in notice if source.random() > 0.02]
            own += [*prose(1000 * k + len(own), source.randint(0, 40)), *(w.decode() for w in changed)]
        texts.append(" ".join(own[source.randint(0, 3):len(own) - source.randint(0, 3)]).encode())
    expected = []
    for text in texts:
        words, spans = contamination.plain_words(text), []
        for name, notice in templates:
            width = min(licenses.SHINGLE, len(notice))
            shingles = [tuple(notice[i:i + width]) for i in range(len(notice) - width + 1)]
            numbers = [i for i, w in enumerate(notice) if w.isdigit()]
            telling = {x for i, x in enumerate(shingles) if numbers and i <= numbers[0] and numbers[-1] < i + width}
            for start in range(len(words)):
                window = {tuple(words[i:i + width]) for i in range(start, min(start + len(shingles), len(words) - width + 1))}
                share = sum(x in window for x in shingles) / len(shingles)
                if share >= licenses.CONTAINED and (not telling or telling & window):
                    spans.append({"name": name, "start": start, "end": min(start + len(notice), len(words)), "share": share})
        expected.append(licenses.best(spans, len(words)))
    found = licenses.Templates(licenses.NOTICES).find(texts)
    assert sum(map(len, expected)) > 300
    assert [[(x["name"], x["start"], x["end"], round(x["share"], 9)) for x in own] for own in found] == [
        [(x["name"], x["start"], x["end"], round(x["share"], 9)) for x in own] for own in expected]


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, "Some code. Released under the MIT License."), (2, "Nothing here, nor licensed."), (3, None),
                                  (4, "licensed under the Apache License version 2.0 and more")], "doc_id long, text string")
    found = {r.doc_id: [x.name for x in r.licenses] for r in licenses.scan_licenses(docs).collect()}
    assert found == {1: ["MIT"], 2: [], 3: [], 4: ["Apache-2.0"]}


def test_bitmaps_rule_out_only_what_is_not_alike():
    source = np.random.default_rng(2)
    for size in (3, 40, 700, 5000):
        base = source.integers(0, 2**63, size).astype(np.uint64)
        for part in (0.3, 0.7, 0.8, 0.95):
            other = np.concatenate([base[:int(part * size)], source.integers(0, 2**63, size - int(part * size)).astype(np.uint64)])
            shared = len(np.intersect1d(base, other))
            one, two = (np.frombuffer(near.bitmap(x), np.uint64)[None] for x in (base, other[:-1]))
            words = min(one.shape[1], two.shape[1])
            kept = near.alike(near.folded(one, words), near.folded(two, words), np.array([2 * size - 1]), 75)[0]
            likeness = (shared - (other[-1] in base)) / (2 * size - 1 - shared + (other[-1] in base))
            assert kept or likeness < 0.75
            assert not kept or likeness > 0.6 or size < 10
