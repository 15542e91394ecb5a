"""Find licence notices in texts and say how much of each is there, and where.

Every template's word triples are winnowed to a few fingerprints, which form an inverted
index. A text that has one of them is a candidate at that place; there its words are
aligned with the template's within a band, so missing, added and changed words are
tolerated, and the matched share and span are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.arrow_text import PUNCTUATION, flat_bytes, mix, slices, word_hashes

GRAM, WINDOW = 3, 2

_GNU = {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization. ")
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction')
_MIT_REST = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
    'portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE.")
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted")
_ISC_KEEP = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE "
    "OF THIS SOFTWARE.")
# Month of publication and copyright years at the head of the GNU licences that name a postal address.
_GNU_DATES = {"GPL-2.0": ("June 1991", "1989, 1991"), "LGPL-2.0": ("June 1991", "1991"),
              "LGPL-2.1": ("February 1999", "1991, 1999")}


def _named(*names: str) -> list[str]:
    """Sentences that put a work under a licence of these names. A long name says enough by itself."""
    leads = {True: ("Licensed under the", "the"),
             False: ("Licensed under the", "Released under the", "Distributed under the", "or the", "and the")}
    return [f"{lead} {name}" for name in names for lead in leads[len(name.replace(".", " ").split()) > 4]]


def _notices() -> dict[str, list[str]]:
    found = {
        "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", *_named("Apache License 2.0"),
                       "the Apache License, Version 2.0"],
        "Apache-2.0 header": [
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License. You may obtain a copy of the License at "
            "http://www.apache.org/licenses/LICENSE-2.0"],
        "Apache-2.0 text": [
            "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
            "REPRODUCTION, AND DISTRIBUTION"],
        "MIT": ["Released under the MIT License.", *_named("MIT License")],
        "MIT text": [_MIT, _MIT + _MIT_REST],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                    *_named("Mozilla Public License, version 2.0", "MPL 2.0")],
        "MPL-1.1": _named("Mozilla Public License, version 1.1", "MPL 1.1"),
        "MPL-2.0 text": [
            "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity "
            "that creates, contributes to the creation of, or owns Covered Software."],
        "BSD": _named("BSD License"),
        "BSD-2-Clause": _named("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
        "BSD-3-Clause": _named("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
        "BSD-2-Clause text": [_BSD, _BSD + _BSD_DISCLAIMER],
        "BSD-3-Clause text": [_BSD + _BSD_NAMES, _BSD + _BSD_NAMES + _BSD_DISCLAIMER],
        "BSD-4-Clause text": [_BSD + _BSD_ADVERTISING + _BSD_NAMES, _BSD + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER],
        "ISC": _named("ISC License"),
        "ISC text": [_ISC + _ISC_KEEP, _ISC + _ISC_KEEP + _ISC_DISCLAIMER],
        "0BSD text": [f'{_ISC}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES',
                      f"{_ISC}.{_ISC_DISCLAIMER}"],
        "EPL-2.0": _named("Eclipse Public License, version 2.0", "EPL 2.0"),
        "EPL-1.0": _named("Eclipse Public License, version 1.0", "EPL 1.0"),
        "BSL-1.0": _named("Boost Software License, version 1.0"),
        "Unlicense": ["This is free and unencumbered software released into the public domain."],
        "CC0-1.0": [
            "Licensed under CC0 1.0", "Released under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication",
            "Creative Commons Zero v1.0 Universal",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
            "this work."],
    }
    for short, kind in _GNU.items():
        for version in _GNU_VERSIONS[short]:
            v = version.removesuffix(".0")
            library = "Library " if (short, v) == ("LGPL", "2") else kind
            name = f"GNU {library}General Public License"
            found[f"{short}-{version}"] = [
                f"This work is licensed under the {name}, version {v}.",
                *_named(f"{name}, version {v}", f"{name} v{v}", f"{short} version {v}", f"{short} {v}", f"{short}v{v}")]
            found[f"{short}-{version} header"] = [
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"{name} as published by the Free Software Foundation, either version {v} of the License, or (at your "
                "option) any later version."]
            found[f"{short}-{version} text"] = [
                f"{name} Version {v} Copyright Free Software Foundation, Inc. Everyone is permitted to copy and "
                "distribute verbatim copies of this license document, but changing it is not allowed."]
            if dates := _GNU_DATES.get(f"{short}-{version}"):
                found[f"{short}-{version} text"].append(
                    f"{name} Version {v}, {dates[0]} Copyright (C) {dates[1]} Free Software Foundation, Inc., 51 Franklin "
                    "Street, Fifth Floor, Boston, MA 02110-1301 USA Everyone is permitted to copy and distribute verbatim "
                    "copies of this license document, but changing it is not allowed.")
    for short, kind in _CC.items():
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            found[f"CC-{short}-{version}"] = [
                f"This work is licensed under a Creative Commons {kind} {version} International License.",
                f"Licensed under CC {short} {version}.", f"Licensed under a Creative Commons {kind} {version} License",
                f"Creative Commons {kind} {version}"]
    for name in list(found):
        if " " not in name:
            found[name].append(f"SPDX-License-Identifier: {name}")
    return {name: [t for t in texts if len(t.replace("-", " ").replace(".", " ").split()) > 3]
            for name, texts in found.items()}


#: Usual notices, as authors put them in their works, and licence texts: the MIT, BSD and ISC
#: ones whole, of the long ones the start.
NOTICES = _notices()

#: Words that tell licences apart, in their spellings; a digit is a part of a version.
_TELLING = {
    "gpl": "general gpl", "lesser": "lesser library", "affero": "affero", "apache": "apache", "mit": "mit", "bsd": "bsd",
    "isc": "isc", "mozilla": "mozilla mpl", "eclipse": "eclipse epl", "boost": "boost bsl", "cc": "creative cc",
    "cc0": "cc0 zero", "nc": "noncommercial nc commercial", "sa": "sharealike sa share",
    "nd": "noderivatives noderivs nd derivatives derivs", "1": "1 v1", "2": "2 v2 two", "3": "3 v3 three", "4": "4 v4 four",
    "5": "5",
}


def _telling() -> dict[int, tuple[str, ...]]:
    """What each telling word says, by the word's hash."""
    says = {word: (what,) for what, words in _TELLING.items() for word in words.split()}
    says |= {"lgpl": ("lesser", "gpl"), "agpl": ("affero", "gpl")}
    says |= {f"{gnu}{v}{n}": (*says[gnu], n) for gnu in ("gpl", "lgpl", "agpl") for v in ("", "v") for n in "123"}
    data, offsets = flat_bytes(pa.array(says, pa.string()))
    return dict(zip(word_hashes(data, offsets, PUNCTUATION)[0].tolist(), says.values()))


TELLING = _telling()


def told(words: list[int]) -> tuple[frozenset[str], list[str]]:
    """(kinds of licence named, digits of versions in order) in a run of words. Zeros don't
    count, so version 3 is version 3.0."""
    said = [what for word in words if word in TELLING for what in TELLING[word]]
    return frozenset(w for w in said if not w.isdigit()), [w for w in said if w.isdigit()]


def gram_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of :data:`GRAM` words."""
    n = max(0, len(words) - GRAM + 1)
    total = np.zeros(n, np.uint64)
    for j in range(GRAM):
        total = mix(total + words[j:j + n])
    return total


def winnow(grams: np.ndarray) -> list[int]:
    """Positions of the smallest gram of every window of :data:`WINDOW` grams."""
    if len(grams) <= WINDOW:
        return [int(np.argmin(grams))] if len(grams) else []
    return sorted({i + int(np.argmin(grams[i:i + WINDOW])) for i in range(len(grams) - WINDOW + 1)})


def align(template: list[int], words: list[int], band: int) -> tuple[int, int, int]:
    """(matched words, first, last position in ``words``) of the best alignment in which a
    word of the template lies at most ``2 * band`` places on in ``words``. Of equal
    alignments the shortest, then the earliest, is taken."""
    none = (0, 0)  # matched words, place of the first
    best = (0, 0, 1)
    row = [none] * (2 * band + 2)
    for i, word in enumerate(template):
        new = [none] * (2 * band + 2)
        for d in range(2 * band + 1):
            j = i + d
            cell = max(row[d + 1], new[d - 1] if d else none)
            if j < len(words) and words[j] == word:
                count, first = row[d]
                match = (count + 1, first if count else j)
                cell = max(cell, match)
                best = max(best, (match[0], match[1] - j, -j))
            new[d] = cell
        new[-1] = new[-2]
        row = new
    count, span, last = best
    return count, span - last, -last


class Index:
    """Winnowed fingerprints of all templates, sorted for search."""

    def __init__(self, templates: dict[str, str | list[str]]):
        pairs = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.names = [name for name, _ in pairs]
        data, offsets = flat_bytes(pa.array([text for _, text in pairs], pa.string()))
        words, _, _, first = word_hashes(data, offsets, PUNCTUATION)
        self.words = [words[a:b] for a, b in zip(first, first[1:])]
        self.told = [told(w.tolist()) for w in self.words]
        found = [(g[i], t, i) for t, w in enumerate(self.words) for g in [gram_hashes(w)] for i in winnow(g)]
        self.grams = np.array([f[0] for f in found], np.uint64)
        order = np.argsort(self.grams)
        self.grams = self.grams[order]
        self.template, self.place = (np.array([f[k] for f in found], np.int64)[order] for k in (1, 2))

    def find(self, words: np.ndarray) -> np.ndarray:
        """(template, place of its start) rows for every fingerprint found in ``words``."""
        grams = gram_hashes(words)
        low, high = (np.searchsorted(self.grams, grams, side) for side in ("left", "right"))
        at = np.flatnonzero(high > low)
        rows = np.repeat(at, high[at] - low[at])
        entry = np.concatenate([np.arange(low[i], high[i]) for i in at]) if len(at) else at
        return np.column_stack((self.template[entry], rows - self.place[entry]))


def find_licences(texts: DataFrame, id_col: str, text_col: str, templates: dict[str, str | list[str]] | None = None,
                  min_coverage: float = 0.8, band: int = 8) -> DataFrame:
    """[id_col, licence, coverage, start, end]: every place where at least
    ``min_coverage`` of a template's words occur in order.

    ``start`` and ``end`` are character positions in the whole text. Case, punctuation and
    white space don't matter; up to ``band`` words may be added or missing, but none of those
    that tell licences apart (:data:`TELLING`), such as a version or "NonCommercial". Of templates
    that match at overlapping places the one with most words is reported. Texts that are
    NULL, empty or without notices give no row; repeated rows each give their own. Other
    columns are not read. ``templates`` (:data:`NOTICES` by default) gives one text
    or several for each name; they should have four words or more each.
    """
    index = Index(templates or NOTICES)
    source = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def matches(column: pa.Array) -> Iterator[tuple[int, str, float, int, int]]:
        """(text, licence, coverage, start, end) of the notices in a slice of texts."""
        data, offsets = flat_bytes(column)
        words, start, end, first = word_hashes(data, offsets, PUNCTUATION)
        hits = index.find(words)

        def same_licence(template: int, a: int, b: int) -> bool:
            # The last number may go on: 2 is not 2.1.
            while b + 1 < len(words) and start[b + 1] == end[b] + 1 and data[end[b]] == ord(".") and 48 <= data[start[b + 1]] < 58:
                b += 1
            kinds, version = told(words[a:b + 1].tolist())
            return kinds == index.told[template][0] and (not index.told[template][1] or version == index.told[template][1])

        # A fingerprint that runs over the end of a text belongs to no text.
        seen: dict[tuple[int, int], int] = {}
        found = []
        for template, place in np.unique(hits, axis=0).tolist():
            own = index.words[template]
            middle = min(max(place + len(own) // 2, 0), len(words) - 1)
            text = int(np.searchsorted(first, middle, side="right")) - 1
            done = seen.get((template, text), -1)
            if place <= done:
                continue
            begin = place - band
            pad = max(0, max(int(first[text]), done + 1) - begin)
            window = [-1] * pad + words[begin + pad:min(int(first[text + 1]), place + len(own) + band)].tolist()
            kinds, version = index.told[template]
            near = told(window)
            if not (kinds <= near[0] and set(version) <= set(near[1])):
                continue
            count, a, b = align(own.tolist(), window, band)
            if count >= min_coverage * len(own) and same_licence(template, begin + a, begin + b):
                seen[template, text] = begin + b
                found.append((count, -template, text, begin + a, begin + b))
        taken: list[tuple[int, int]] = []
        for count, template, text, a, b in sorted(found, reverse=True):
            if any(a <= d and c <= b for c, d in taken):
                continue
            taken.append((a, b))
            at = len(bytes(data[offsets[text]:start[a]]).decode())
            yield (text, index.names[-template], count / len(index.words[-template]), at,
                   at + len(bytes(data[start[a]:end[b]]).decode()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                found = list(matches(batch.column("text")[a:b]))
                if found:
                    text, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id")[a:b].take(pa.array(text)), *map(pa.array, rest)],
                        ["id", "licence", "coverage", "start", "end"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, licence string, coverage double, start bigint, end bigint"
                             ).withColumnRenamed("id", id_col)
