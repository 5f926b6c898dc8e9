"""A quality classifier trained on weak labels.

Several heuristic labellers, and reviewers where they have seen a document, vote for or against it. Expectation-maximisation
finds how often each labeller is right, from how they agree over the whole corpus, and with that how likely each document
is bad. These posterior labels train a linear scorer over hashed words, which then judges every document, also those
whose faults no labeller knows: insults in other languages, for one, are learned from the words they share.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import documents, packed, slices, stored, unpacked
from strata.sources.tables import read_table

#: English insults.
INSULTS = frozenset("clown disgusting idiot loser moron pathetic scum stupid trash worthless".split())
WORD = re.compile(r"[^\W\d_]+")
SYMBOLS = re.compile(r"[#*$%&|<>{}\\^~=@+]")
FEATURES = 1 << 18
STEMS = 4, 5, 7  # first letters of a word that are features too
DOUBT = 0.05  # a document whose label is less certain than this does not train the scorer
REMEMBERED = 300_000  # words whose features a Python worker keeps
TRAINING_DOCS = 10_000  # documents that the scorer is trained on, at most about
ABSTAIN, GOOD, BAD = 0, 1, 2


class Hashed(dict):
    """The hashed features of a word: itself and its first letters."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        names = [word, *("^" + word[:n] for n in STEMS if len(word) > n)]
        self[word] = found = np.array([xxhash.xxh3_64_intdigest(n) & (FEATURES - 1) for n in names], np.int32).tobytes()
        return found


HASHED = Hashed()


def votes(text: str | None, found: list[str]) -> list[int]:
    """What each heuristic labeller says of a text with the words ``found``: too many symbols, shouting, repetition,
    insults. On fewer than five words they say nothing."""
    words = text.split() if text else []
    if len(words) < 5 or not found:
        return [ABSTAIN] * 4
    triples = len(set(zip(words, words[1:], words[2:])))
    return [BAD if x else GOOD for x in (
        20 * len(SYMBOLS.findall(text)) > len(text), 2 * sum(map(str.isupper, found)) > len(found),
        10 * triples < 7 * (len(words) - 2), not INSULTS.isdisjoint(map(str.lower, found)))]


def read(text: str | None) -> tuple[list[int], set[str]]:
    """The votes on a text, and its distinct words in lower case."""
    found = WORD.findall(text) if text else []
    return votes(text, found), set(map(str.lower, found))


def features(said: list[int], own: set[str]) -> np.ndarray:
    """Hashed features: the words of a text, their first letters, and the labellers that are against it."""
    against = (f"vote {k}" for k, v in enumerate(said) if v == BAD)
    return np.unique(np.frombuffer(b"".join([*map(HASHED.__getitem__, own), *map(HASHED.__getitem__, against)]), np.int32))


def posteriors(counts: dict[tuple[int, ...], int], turns: int = 100) -> dict[tuple[int, ...], float]:
    """How likely a document is bad, for each pattern of votes, given how many documents have each pattern.

    Starts from the share of votes against, and alternates between the labellers' accuracies and the documents'
    labels. Labellers that abstain say nothing.
    """
    patterns = sorted(counts)
    said = np.array(patterns)
    weight = np.array([counts[p] for p in patterns], float)
    bad = np.where((said == BAD).any(1), 0.95, 0.05)
    for _ in range(turns):
        share = (bad @ weight + 1) / (weight.sum() + 10)
        odds = np.full(len(patterns), math.log(share / (1 - share)))
        for k in range(said.shape[1]):
            against, spoken = said[:, k] == BAD, said[:, k] != ABSTAIN
            hit = ((bad * weight)[against].sum() + 1) / ((bad * weight)[spoken].sum() + 4)
            false = (((1 - bad) * weight)[against].sum() + 0.01) / (((1 - bad) * weight)[spoken].sum() + 4)
            false = min(false, hit / 2)  # no labeller is worse than chance
            odds += np.where(against, math.log(hit / false), np.where(spoken, math.log((1 - hit) / (1 - false)), 0))
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, bad.tolist()))


def train(rows: list[np.ndarray], bad: np.ndarray, turns: int = 300) -> tuple[np.ndarray, float]:
    """Weights of features, and the bias, by logistic regression on features that plainly go with either label."""
    weights = np.zeros(FEATURES)
    if not len(rows) or not 0 < bad.sum() < len(bad):
        return weights, -5.0
    n, total, against = len(bad), np.zeros(FEATURES), np.zeros(FEATURES)
    for own, label in zip(rows, bad):
        total[own] += 1
        against[own] += label
    expected = total * bad.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(against * np.log(against / expected)
                             + (total - against) * np.log((total - against) / (total - expected)))
    plain = (gain > 12) & (total >= 5) & (against > 2 * expected)  # signs of a bad document; a good one has none
    rows = [own[plain[own]] for own in rows]
    column, row = np.concatenate(rows), np.repeat(np.arange(n), [len(own) for own in rows])
    bias, rate = -2.0, 0.5
    scale = 1 / np.sqrt(np.maximum(total, 1) / n)
    for _ in range(turns):
        guess = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[column], n), -30, 30)))
        off = bad - guess
        weights += rate * (scale * np.bincount(column, off[row], FEATURES) / n * 4 - 1e-4 * weights)
        bias += rate * off.mean() * 4
    return np.maximum(weights, 0), float(bias)


def fit(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, float]:
    """The scorer, from the votes on all documents and the features of about ``training_docs`` of them.

    ``labels`` has doc_id, quality and toxic; a reviewer is against a document with quality 0 or toxic 1.
    """
    reviewed = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(F.max(
        (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("against"))
    share = min(1.0, training_docs / max(1, docs.count()))

    def run(batches):
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = [read(t) for t in texts]
            chosen = batch.column("chosen").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([sum(v * 3**k for k, v in enumerate(own)) for own, _ in found], pa.int32()),
                pa.array([features(*own).tobytes() if c else None for own, c in zip(found, chosen)], pa.binary())],
                ["id", "votes", "features"])

    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    kind = docs.schema["doc_id"].dataType.simpleString()
    voted = docs.select("doc_id", "text", chosen.alias("chosen")).mapInArrow(run, f"id {kind}, votes int, features binary")
    review = F.when(F.col("against").isNull(), ABSTAIN).when(F.col("against"), BAD).otherwise(GOOD)
    voted = stored(voted.join(reviewed, "id", "left").select("votes", review.alias("review"), "features"), "votes")
    counts = {(*(row[0] // 3**k % 3 for k in range(4)), row[1]): row[2] for row in voted.groupBy("votes", "review").count().collect()}
    likely = posteriors(counts) if counts else {}
    rows, bad = [], []
    for said, review, found in voted.where("features IS NOT NULL").orderBy("votes", "review", "features").collect():
        own = likely[(*(said // 3**k % 3 for k in range(4)), review)]
        if min(own, 1 - own) < DOUBT:
            rows.append(np.frombuffer(found, np.int32))
            bad.append(own)
    return train(rows, np.array(bad))


def score(docs: DataFrame, scorer: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id, with ``rest`` and ``text`` for packed documents, ``score`` (from 0 to 1, how likely the text is bad) and
    ``kept`` (a score under 0.5) of every row. A null or empty text has no sign of a fault and is kept."""
    weights, bias = scorer
    known = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))
    columns = ["doc_id", "rest", "text"] if "rest" in docs.columns else ["doc_id"]

    def run(batches):
        weights, bias = known.value
        for batch in slices(batches):
            odds = np.array([bias + weights[features(*read(t))].sum() for t in batch.column("text").to_pylist()])
            found = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found, pa.float64()),
                                              pa.array(found < 0.5)], [*columns, "score", "kept"])

    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, ", ".join(
        f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns) + ", score double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects."""
    return unpacked(score(packed(docs), fit(docs, labels)).where("kept"), docs.columns)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is bad, and whether it is kept."""
    docs = documents(spark, root)
    return score(docs.select("doc_id", "text"), fit(docs, read_table(spark, root, "labels")))
