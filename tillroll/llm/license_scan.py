"""Finds license texts and notices in documents.

1. Templates and documents are cut into words at everything but letters and digits; case does not count.
2. The templates' word triples are winnowed: of each run of neighbouring triples only the one with the
   smallest hash is kept as a fingerprint.  Runs are longer in longer templates; short notices keep
   every triple, so three equal words in a row are enough to find them.
3. The fingerprints form an inverted index, in which every triple of a document is looked up.  A
   fingerprint found there names a template and a diagonal.  Diagonals near which enough of the
   template's fingerprints lie are candidates.
4. Alignment in a band around such a diagonal tells which words of the template the document has,
   and where.

A license is reported where ``LEAST_COVERAGE`` of a template's words are found; of templates that
overlap in a document, the one with the most words found counts, then the better covered one.  So a
whole license counts rather than the notice it begins with.  Null texts hold none.  Repeated rows are
each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import PUNCTUATION, window_hashes, word_hashes

TRIPLE = 3
LEAST_COVERAGE = 0.8
LONGEST_RUN = 8  # triples of which one is kept as a fingerprint
LEAST_FINGERPRINTS = 0.125  # of a template's, near one diagonal; where a fifth of the words are changed, 0.4 are left

#: Public license notices by SPDX identifier.
NOTICES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

#: The notices and the full license texts, which lie in ``licenses/`` as files named by SPDX identifier.
TEMPLATES = NOTICES + [
    (file.stem, file.read_text(encoding="utf-8")) for file in sorted((Path(__file__).parent / "licenses").glob("*.txt"))
]


def banded_matches(template: np.ndarray, text: np.ndarray, diagonal: int, band: int) -> list[tuple[int, int]]:
    """Pairs (template word, text word) of the longest common subsequence that stays within the band.

    Text word ``i + diagonal + d`` may match template word ``i`` for every d from -band to band.
    """
    shifts = np.arange(-band, band + 1)
    best = np.zeros((len(template) + 1, len(shifts) + 1), dtype=np.int32)  # last column: outside the band
    equal = np.zeros((len(template), len(shifts)), dtype=bool)
    for i in range(len(template) - 1, -1, -1):
        at = i + diagonal + shifts
        inside = (at >= 0) & (at < len(text))
        equal[i] = inside & (text[np.clip(at, 0, len(text) - 1)] == template[i])
        # skipping a template word moves one shift down in the next row; skipping a text word, one up in this row
        skip = np.append(0, best[i + 1, :-2])
        own = np.maximum(np.where(equal[i], best[i + 1, :-1] + 1, best[i + 1, :-1]), skip)
        best[i, :-1] = np.maximum.accumulate(own[::-1])[::-1]
    pairs, i, d = [], 0, 0
    while i < len(template) and best[i, d]:
        if best[i, d] == best[i, d + 1]:
            d += 1
        elif equal[i, d] and best[i, d] == best[i + 1, d] + 1:
            pairs.append((i, i + diagonal + int(shifts[d])))
            i += 1
        elif best[i, d] == best[i + 1, d]:
            i += 1
        else:
            i, d = i + 1, d - 1
    return pairs


def winnowed(marks: np.ndarray, run: int) -> np.ndarray:
    """Places of the smallest mark of each ``run`` neighbouring ones, the last of equal ones."""
    if len(marks) <= run or run == 1:
        return np.arange(len(marks)) if run == 1 else np.flatnonzero(marks == marks.min())[-1:]
    runs = np.lib.stride_tricks.sliding_window_view(marks, run)
    return np.unique(np.arange(len(runs)) + run - 1 - np.argmin(runs[:, ::-1], axis=1))


def band_of(n_words: int) -> int:
    """How many words may be inserted or left out before a template's words no longer align."""
    return 2 + n_words // 8


class TemplateIndex:
    """The templates' words, and the places of their fingerprints sorted by hash."""

    def __init__(self, templates: list[tuple[str, str]]):
        hashes, firsts = word_hashes(pa.array([text for _, text in templates], pa.string()), PUNCTUATION)
        self.names = [name for name, _ in templates]
        self.words = [hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        triples = [window_hashes(words, TRIPLE) for words in self.words]
        kept = [winnowed(marks, min(LONGEST_RUN, 1 + len(marks) // 32)) for marks in triples]
        self.least = [max(1, int(LEAST_FINGERPRINTS * len(places))) for places in kept]
        marks = np.concatenate([marks[places] for marks, places in zip(triples, kept)])
        order = np.argsort(marks, kind="stable")
        self.marks = marks[order]
        self.template = np.repeat(np.arange(len(kept)), [len(places) for places in kept])[order]
        self.place = np.concatenate(kept)[order]

    def candidates(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """(template, diagonal) pairs near which enough fingerprints lie; of diagonals within half a band, the first."""
        triples = window_hashes(text, TRIPLE)
        left = np.searchsorted(self.marks, triples, side="left")
        places = np.flatnonzero(self.marks[np.minimum(left, len(self.marks) - 1)] == triples)
        left = left[places]
        n_entries = np.searchsorted(self.marks, triples[places], side="right") - left
        # one row for each entry of the index under each triple found
        entry = np.arange(n_entries.sum()) + np.repeat(left - np.cumsum(n_entries) + n_entries, n_entries)
        templates, diagonals = self.template[entry], np.repeat(places, n_entries) - self.place[entry]
        for template in np.unique(templates).tolist():
            near = np.sort(diagonals[templates == template])
            band = band_of(len(self.words[template]))
            hits = np.searchsorted(near, near + band, side="right") - np.searchsorted(near, near - band, side="left")
            last = None
            for diagonal in np.unique(near[hits >= self.least[template]]).tolist():
                if last is None or diagonal - last > band // 2:
                    last = diagonal
                    yield template, diagonal

    def licenses(self, text: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
        """(license, coverage, first word, last word) of each license text found."""
        found = []
        for template, diagonal in self.candidates(text):
            words = self.words[template]
            pairs = banded_matches(words, text, diagonal, band_of(len(words)))
            if len(pairs) >= LEAST_COVERAGE * len(words):
                found.append((len(pairs), len(pairs) / len(words), template, pairs[0][1], pairs[-1][1]))
        taken: list[tuple[int, int]] = []
        for _, coverage, template, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                yield self.names[template], coverage, first, last


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, license, coverage, first_word, last_word)`` for each license text in each document."""
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))
    names = ["license", "coverage", "first_word", "last_word"]
    types = [pa.string(), pa.float64(), pa.int64(), pa.int64()]

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                words, firsts = word_hashes(batch.column(1), PUNCTUATION)
                found = [
                    (row, *match)
                    for row, (a, b) in enumerate(zip(firsts[:-1], firsts[1:]))
                    for match in index.value.licenses(words[a:b])
                ]
                rows, *columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                    names=[id_col, *names],
                )

    source = docs.select(F.col(id_col), F.col(text_col))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"{id_col} {kind}, license string, coverage double, first_word long, last_word long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License texts and notices in the documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
