"""Quality, language and shards: held-out accuracy on the sample tables, and brute force on made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import language, quality, rules, shards
from strata.llm.batches import documents
from strata.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "12 34 !", None), (4, "same text", "en"), (4, "same text", "en")],
                                 "doc_id long, text string, lang string")


def test_classifier_on_documents_it_did_not_see(spark, root):
    docs, labels = documents(spark, root), read_table(spark, root, "labels")
    unseen = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(4)) == 0
    scored = quality.score(docs, quality.fit(docs, labels.where(~unseen))).join(labels.where(unseen), "doc_id")
    counts = Counter((r.quality == 0, r.kept) for r in scored.where("quality = 0 OR toxic = 0").collect())
    assert counts[True, False] >= 0.9 * (counts[True, False] + counts[True, True])
    assert counts[False, True] >= 0.97 * (counts[False, False] + counts[False, True])


def test_classifier_on_odd_rows(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good(odd, labels).count() == 5
    assert quality.keep_good(odd.limit(0), labels).count() == 0


def test_language_accuracy(spark, root):
    docs = documents(spark, root)
    found = language.run_languages(spark, root).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert total > 100 and right > 0.95


def test_language_of_odd_rows(odd):
    found = Counter(r.lang_pred for r in language.identify(odd, language.learn(odd)).collect())
    assert found == {"und": 3, "en": 2}
    assert {r.lang_pred for r in language.identify(odd, {}).collect()} == {"und"}


def test_shards_are_even_gapless_and_keep_equal_texts(spark, root, odd):
    for docs, count in ((documents(spark, root), 40), (odd.select("doc_id", "text"), 3)):
        rows = shards.assign_shards(docs, count).collect()
        assert len(rows) == docs.count()
        load, slots = Counter(), defaultdict(list)
        for r in rows:
            load[r.shard] += r["size"]
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        if count == 40:
            assert max(load.values()) < 1.05 * sum(load.values()) / 40
    assert shards.assign_shards(odd.limit(0)).count() == 0


def test_text_statistics(spark):
    text = "a b c a b c d\n#x $y\n\n#x $y\n \t\n"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "one"), (4, "x x x x")], "doc_id long, text string")
    found = {r[0]: tuple(r)[1:] for r in rules.statistics(docs).collect()}
    assert found == {1: (11, 15, 4, 1, 6), 2: (0, 0, 0, 0, 0), 3: (1, 3, 0, 0, 0), 4: (4, 4, 0, 0, 4)}


def test_text_statistics_equal_a_plain_count(spark):
    """Made-up texts of few different words and lines, and one of 60,000 words."""
    source, texts = random.Random(4), ["", " \n\t "]
    for size in [*range(1, 80), 60_000]:
        words = source.choices(["a", "b", "é", "x#", "$$", "long", *map(str, range(size))], k=size)
        texts.append("".join(w + source.choice([" ", "  ", "\n", "\t", "\n\n"]) for w in words))
    expected = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        expected[k] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in rules.statistics(docs).collect()} == expected
    assert rules.statistics(docs.limit(0)).count() == 0


def test_rules_are_learned_and_read_as_conditions():
    cells = [((3,), (40, 0), (38, 1)), ((0,), (1, 500), (2, 490)), ((1,), (0, 80), (0, 85))]
    assert rules.grow(cells, {"symbol_share": [0.01, 0.05, 0.2]}) == [[("symbol_share", ">=", 0.05)]]


def test_rules_without_labels_keep_what_passes(spark, odd):
    assert rules.judge(odd, spark.createDataFrame([], "doc_id long, quality int")).where("kept").count() == 0
