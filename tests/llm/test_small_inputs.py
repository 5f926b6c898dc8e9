"""License scans, languages and shards on empty tables, ties and repeated rows. All texts are made up for the tests."""

from collections import Counter

from strata.llm import language, licenses, shards


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert licenses.scan_licenses(docs).count() == shards.assign_shards(docs).count() == 0
    assert language.learn(docs) == {} and language.identify(docs, {}).count() == 0


def test_a_text_without_a_letter_has_no_language():
    known = language.Compressors({"en": b"the words of a text", "fr": b"les mots de ce texte"})
    assert [known.predict(t)[0] for t in ("²", "½ Ⅷ", "12", "", None)] == ["und"] * 5
    assert known.predict("the words")[0] == "en"


def test_shards_hold_equal_texts_together_and_are_near_equal(spark):
    rows = [(k, f"text {k % 90}" * (1 + k % 7)) for k in range(900)] + [(1, "text 1"), (None, None), (None, ""), (1000, "long " * 300)]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((k, len(t or "") + 16) for k, t in rows)
    of_text = {}
    for row in found:
        of_text.setdefault((row.text_crc32, row["size"]), set()).add(row.shard)
    assert all(len(own) == 1 for own in of_text.values())
    loads, slots = Counter(), {}
    for row in found:
        loads[row.shard] += row["size"]
        slots.setdefault(row.shard, []).append(row.slot)
    assert max(loads.values()) - min(loads.values()) <= max(Counter({k: sum(r["size"] for r in found if (r.text_crc32, r["size"]) == k)
                                                                      for k in of_text}).values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
