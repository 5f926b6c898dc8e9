"""License notices in documents, wherever they stand and with small changes.

Each notice is a template, cut into shingles of five words, or into one if it is shorter. Overlapping windows with as many
shingles as a template slide over a text, and each has its own MinHash values. Where one of them equals the template's,
the window is compared with it exactly. One value is one band: a window with three quarters of a template's shingles has
a likeness of 0.6 with it, and is missed with a chance of 0.4 ** BANDS, or 2 in 100,000. A template's numbers must be there
as they are, since they tell versions apart, and of the notices found in one place only the best counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import documents, slices, window_hashes, word_hashes
from strata.llm.contamination import plain_words

#: Notices by SPDX identifier, as licenses ask to have them written or as they are commonly written.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "distributed under the License is distributed on an "
                   "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 2 of the License",
                "under the terms of the GNU General Public License as published by the Free Software "
                "Foundation, version 2 of the License"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation, either version 2.1 of the License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3",
                 "under the terms of the GNU Affero General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License"],
    "BSD-2-Clause OR BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are "
                                     "permitted provided that the following conditions are met"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission"],
    "ISC": ["Licensed under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["Licensed under the Eclipse Public License, Version 2.0",
                "made available under the terms of the Eclipse Public License 2.0",
                "made available under the terms of the Eclipse Public License v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}
for _name, _texts in NOTICES.items():
    if " " not in _name and not _name.startswith("LicenseRef-"):
        _texts.append(f"SPDX-License-Identifier: {_name}")
SHINGLE = 5
BANDS = 12
CONTAINED = 0.75  # share of a template's shingles that a window must have
NOTHING = np.iinfo(np.uint64).max  # where no shingle starts


def lows(values: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, in rising order, the least value of every window of so many values.

    A window's least value is that of two windows, each half as long at least, that cover it.
    """
    half, reach = values, 1
    for size in sorted(sizes):
        while 2 * reach <= size:
            half, reach = np.minimum(half[:-reach], half[reach:]), 2 * reach
        yield size, np.minimum(half[:len(half) - size + reach], half[size - reach:])


class Templates:
    """Shingles of all notices and, by their number, the MinHash value of each in every band."""

    def __init__(self, notices: dict[str, list[str]]):
        rng = np.random.default_rng(4)
        self.factors = rng.integers(0, 2**63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
        self.by_size: dict[tuple[int, int], list[tuple[str, np.ndarray, np.ndarray]]] = {}  # by words in a shingle, and shingles
        for name, texts in notices.items():
            for text in texts:
                words = plain_words(text.encode())
                hashes = word_hashes(words)
                width = min(SHINGLE, len(hashes))
                if width:
                    own = window_hashes(hashes, width)
                    numbers = [at for at, word in enumerate(words) if word.isdigit()]
                    telling = [k for k in range(len(own)) if numbers and k <= numbers[0] and numbers[-1] < k + width]
                    self.by_size.setdefault((width, len(own)), []).append((name, own, own[telling]))
        with np.errstate(over="ignore"):
            self.low = {size: np.array([[(own * f).min() for f in self.factors] for _, own, _ in same])
                        for size, same in self.by_size.items()}
        self.widths: dict[int, list[int]] = {}  # the sizes of windows, by words in a shingle
        for width, size in self.by_size:
            self.widths.setdefault(width, []).append(size)
        self.longest = max((size + width for width, size in self.by_size), default=1)

    def find(self, texts: list[bytes | None]) -> list[list[dict]]:
        """The notices in each text: name, first word, word after the last, and the share of the template found."""
        words = [plain_words(t) for t in texts]
        lengths = np.array(list(map(len, words)), np.int64)
        # Documents stand apart by the longest window, so that no window reaches from one into the next.
        firsts = np.cumsum([0, *(lengths + self.longest)])
        hashes = word_hashes([w for own in words for w in own])
        places = np.arange(len(hashes)) + self.longest * np.repeat(np.arange(len(words)), lengths)
        left = np.repeat(firsts[:-1] + lengths, lengths) - places  # words from here to the document's end
        found: list[list[dict]] = [[] for _ in texts]
        for width, sizes in self.widths.items():
            shingles = window_hashes(hashes, width)
            whole = left[:len(shingles)] >= width
            shingles, at = shingles[whole], places[:len(whole)][whole]
            row = np.full(firsts[-1], NOTHING)
            row[at] = shingles
            hits: set[tuple[int, int, int]] = set()
            for band, factor in enumerate(self.factors):
                values = np.full(firsts[-1], NOTHING)
                with np.errstate(over="ignore"):
                    values[at] = shingles * factor
                for size, least in lows(values, sizes if band == 0 else [n for n in sizes if n > 1]):  # one shingle needs one band
                    for k, own in enumerate(self.low[width, size][:, band]):
                        hits.update((size, k, start) for start in np.flatnonzero(least == own).tolist())
            for size, k, start in sorted(hits):
                doc = int(np.searchsorted(firsts, start, side="right")) - 1
                first = start - int(firsts[doc])
                if first < 0 or first >= lengths[doc]:
                    continue
                name, template, telling = self.by_size[width, size][k]
                window = row[start:start + size]
                share = np.isin(template, window).mean()
                if share >= CONTAINED and (not len(telling) or np.isin(telling, window).any()):
                    found[doc].append({"name": name, "start": first, "end": min(first + size + width - 1, int(lengths[doc])),
                                       "share": float(share)})
        return [best(own, len(w)) for own, w in zip(found, words)]


def best(spans: list[dict], n_words: int) -> list[dict]:
    """The best spans, in order: each has half of its words, at least, in no better one. Of equal shares the longer is better."""
    taken, kept = np.zeros(n_words if spans else 0, bool), []
    for span in sorted(spans, key=lambda x: (-x["share"], x["start"] - x["end"], x["start"], x["name"])):
        own = taken[span["start"]:span["end"]]
        if 2 * own.sum() <= len(own):
            own[:] = True
            kept.append(span)
    return sorted(kept, key=lambda x: (x["start"], x["name"]))


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, licenses) of every row: each notice found, with its span of words and the share of the
    template that is there. A null text has no words and no notice."""
    known = docs.sparkSession.sparkContext.broadcast(notices or NOTICES)
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("name", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("share", pa.float64())]))

    def run(batches):
        templates = Templates(known.value)
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(templates.find(texts), spans)], ["doc_id", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, licenses array<struct<name:string,start:int,end:int,share:double>>")


def run_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    found = scan_licenses(documents(spark, root))
    return found.select("doc_id", F.array_distinct("licenses.name").alias("names"), "licenses")
