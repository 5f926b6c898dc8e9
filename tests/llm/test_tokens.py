"""Token ids: agreement with the tokenizers library, exact round trips, and the range coder."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import bpe, rangecoder, tokenfiles

# Made-up texts with characters on which tokenizers differ.
PARTS = ["a", "The", "thing", " ", "  ", "\n", "\t", "é", "ß", "1", "²", "!", "'s", "'LL", " ", "中", "՘", "\U0003d000",
         "<|endoftext|>", "<|endof", "👍", "é", "\x1c", "\x85", "Σ", "İ"]


def texts(count, seed=1):
    random.seed(seed)
    return ["".join(random.choices(PARTS, k=random.randint(0, 14))) for _ in range(count)]


def test_encoding_equals_the_library():
    own = bpe.vocabulary(bpe.read_vocabulary())
    library = Tokenizer.from_str(bpe.read_vocabulary())
    for text, found in zip(every := [*texts(1500), "ab" * 3000, "the" * 60], own.encode(every)):
        ids = np.frombuffer(found, "<i4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, ascii(text)
        assert own.decode(np.array(ids, int), np.array([len(ids)])) == [text]


def test_encode_and_decode_rows(spark):
    docs = spark.createDataFrame([(1, "Hello there.", 5), (1, "Hello there.", 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, ids int")
    encoded = bpe.encode(docs)
    assert sorted(len(r.ids) for r in encoded.collect()) == [0, 0, 3, 3]
    assert sorted(r.text for r in bpe.decode(encoded).collect()) == ["", "", "Hello there.", "Hello there."]
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("vocabulary", [1, 2, 49408])
def test_range_coder_round_trip(count, vocabulary):
    ids = np.random.default_rng(count).zipf(1.3, count) % vocabulary
    assert (rangecoder.decode(rangecoder.encode(ids, vocabulary)) == ids).all()


def test_range_coder_packs_repetition_and_finds_damage():
    block = rangecoder.encode(np.arange(40_000) % 7, 100)
    assert len(block) < 8_000
    with pytest.raises(ValueError):
        rangecoder.decode(block[:12] + b"\0\0\0\0" + block[16:])


def test_token_files_hold_documents_in_order(spark, tmp_path, monkeypatch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(900 - i, t) for i, t in enumerate([None, "", *texts(300, 2)])]
    tokenfiles.write_ids(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), str(tmp_path / "ids"))
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in tokenfiles.read_ids(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for doc_id, text in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[doc_id] == (start, ids.tobytes())
        assert zlib.crc32(found[doc_id][1]) == zlib.crc32(ids)
        start += len(ids)


def test_words_beside_marks_and_line_breaks_are_kept_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), tokenfiles.Words(path)
    # Made-up texts in which every word of one kind stands before every one of the other.
    names = ["".join(random.Random(i).choices("abcdefgh", k=9)) for i in range(40)]
    every = [*(f"{a}.\n{b.title()}" for a in names[:20] for b in names[20:]), "it's a\tb\t c\r\n d² é!\x0b «ª» x1 \n\n", "don’t stop, it's\nfine."]
    for text, found in zip(every, words.encode(every)):
        assert np.frombuffer(found, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 1], ascii(text)
    assert sum(map(len, (words, *(x for x in vars(words).values() if isinstance(x, dict))))) < 150
