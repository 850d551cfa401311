"""Licence notices in documents, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bytesets import flat, slices, split_words

#: Share of a template's words that a passage must have in the template's order.
COVERAGE = 0.8
#: Up to this many words, a template's coverage also falls with every word inserted into the passage.
SHORT = 20
#: Such words may be inserted anywhere: "under the terms of the MIT License" says what "under the MIT License" does.
NEUTRAL = "a an and conditions licence license of terms the version".split()
#: Words that tell licences apart. With numbers, they must all be in the passage, and no others of them.
NAMES = "affero apache artistic boost bsd cc cc0 clause eclipse gnu gpl isc lesser lgpl agpl library mit mozilla mpl nc nd sa noncommercial noderivatives sharealike zlib epl bsl gplv2 gplv3 lgplv3 agplv3 v2 v3".split()
NUMBERS = [str(n) for n in range(10)]
#: Names as they follow "Licensed under". A name without a version stands for the family.
NAMED = (
    ("MIT", "the MIT License"), ("BSD", "the BSD License"), ("ISC", "the ISC License"), ("Zlib", "the zlib License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-2-Clause", "the 2-Clause BSD License"), ("BSD-3-Clause", "the 3-Clause BSD License"),
    ("Apache", "the Apache License"), ("MPL", "the Mozilla Public License"), ("EPL", "the Eclipse Public License"),
    *((f"Apache-{v}", f"the Apache License, Version {v}") for v in ("1.0", "1.1", "2.0")),
    *((f"MPL-{v}", f"the Mozilla Public License, version {v}") for v in ("1.0", "1.1", "2.0")),
    *((f"EPL-{v}", f"the Eclipse Public License, version {v}") for v in ("1.0", "2.0")),
    ("BSL-1.0", "the Boost Software License, Version 1.0"), ("Artistic-2.0", "the Artistic License 2.0"),
    *((short, f"the GNU {name}General Public License") for short, name in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))),
    *((f"{short}-{v}", f"the GNU {name}General Public License, version {said}") for short, name, v, said in (
        ("GPL", "", "1.0", "1"), ("GPL", "", "2.0", "2"), ("GPL", "", "2.0", "2.0"), ("GPL", "", "3.0", "3"), ("GPL", "", "3.0", "3.0"),
        ("LGPL", "Library ", "2.0", "2"), ("LGPL", "Lesser ", "2.1", "2.1"), ("LGPL", "Lesser ", "3.0", "3"), ("LGPL", "Lesser ", "3.0", "3.0"),
        ("AGPL", "Affero ", "3.0", "3"), ("AGPL", "Affero ", "3.0", "3.0"),
    )),
    *((f"{short}-{v}.0", f"the {short}{gap}v{v}") for short, v in (("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3)) for gap in ("", " ")),
    *((f"{short}-{v}.0", f"the GNU {short}{gap}v{v}") for short, v in (("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3)) for gap in ("", " ")),
    ("CC0-1.0", "CC0 1.0"),
    *((f"CC-{kind}-{v}", f"CC {kind} {v}") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    *((f"CC-{kind}-{v}", f"a Creative Commons Attribution{name} {v} {scope} License")
      for kind, name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"), ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives"))
      for v, scope in (("3.0", "Unported"), ("4.0", "International"))),
)
_AS_IS = "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_LATER = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Notices as projects write them, by SPDX identifier, and licence texts: short ones whole, long ones by their headings.
#: A template between line feeds must have its lines to itself.
NOTICES = (
    *((license, form.format(license)) for license in dict.fromkeys(n for n, _ in NAMED) for form in ("Licensed under the {} license", "is {} licensed")),
    ("MIT", "\nMIT License\n"), ("MIT", "\nThe MIT License\n"), ("ISC", "\nISC License\n"), ("BSD-2-Clause", "\nBSD 2-Clause License\n"),
    ("BSD-3-Clause", "\nBSD 3-Clause License\n"),
    *((license, f"Licensed under {name}") for license, name in NAMED),
    *((license, f"Licensed under {re.sub(', version', '', name, flags=re.I)}") for license, name in NAMED if ", version" in name.lower()),
    *((license, f"SPDX-License-Identifier: {license}") for license in dict.fromkeys(n for n, _ in NAMED)),
    *((f"{short}-{v}", _LATER.format(name, said)) for short, name, v, said in (
        ("GPL", "", "2.0", "2"), ("LGPL", "Lesser ", "2.1", "2.1"), ("LGPL", "Lesser ", "3.0", "3"), ("AGPL", "Affero ", "3.0", "3"))),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("MIT", _AS_IS),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Words are runs of letters and digits; every other ASCII character separates them.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Matching positions, rising in both: equal ends first, then words unique to both sides, then the gaps.

    Of the unique words, the longest run that rises in both texts is kept. The
    gaps between them are aligned in the same way.
    """
    out, work = [], [(0, len(text), 0, len(template))]
    while work:
        a, b, c, d = work.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        left, right = Counter(text[a:b]), Counter(template[c:d])
        where = {w: i for i, w in enumerate(template[c:d], c) if right[w] == 1}
        pairs = [(i, where[w]) for i, w in enumerate(text[a:b], a) if left[w] == 1 and w in where]
        chain = _rising(pairs)
        if chain:
            out += chain
            edges = [(a - 1, c - 1), *chain, (b, d)]
            work += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(out)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


class Templates:
    """Templates as word hashes, and which templates each word belongs to."""

    def __init__(self, notices: list[tuple[str, str]]):
        words, _ = split_words(pa.array([t for _, t in notices], pa.string()), between=_BETWEEN)
        self.names = [n for n, _ in notices]
        self.alone = [t.startswith("\n") for _, t in notices]
        self.words = [words.hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        self.known = np.unique(words.hashes)
        self.times = np.zeros((len(self.words), len(self.known) + 1), np.int32)
        for k, own in enumerate(self.words):
            np.add.at(self.times[k], np.searchsorted(self.known, np.array(own, np.uint64)), 1)
        self.member = (self.times > 0).astype(np.int32)
        self.need = np.array([int(np.ceil(COVERAGE * len(w))) for w in self.words])
        names, numbers, self.neutral = (
            set(split_words(pa.array([" ".join(x)]), between=_BETWEEN)[0].hashes.tolist()) for x in (NAMES, NUMBERS, NEUTRAL)
        )
        self.telling = [names | numbers if len(w) <= SHORT else names for w in self.words]
        self.required = [{i for i, x in enumerate(w) if x in names | numbers} for w in self.words]
        self.must = np.stack([np.isin(np.append(self.known, np.uint64(0)), np.array([w[i] for i in own], np.uint64)) for w, own in zip(self.words, self.required)])

    def coverage(self, k: int, passage: list[int], chain: list[tuple[int, int]]) -> float:
        """Share of the template in the passage, 0 if a telling word is missing or another one is inserted."""
        first, end = chain[0][0], chain[-1][0] + 1
        inserted = set(range(first, end)) - {i for i, _ in chain}
        if not self.required[k] <= {j for _, j in chain} or any(passage[i] in self.telling[k] for i in inserted):
            return 0.0
        size = len(self.words[k])
        charged = sum(passage[i] not in self.neutral for i in inserted)
        return len(chain) / (size if size > SHORT else max(size, len(chain) + charged))

    def find(self, hashes: np.ndarray, breaks: Callable[[int], bool]) -> list[tuple[int, int, int, float]]:
        """(first word, end, template, coverage) of the passages in one text, the best where several overlap.

        ``breaks`` tells whether a line begins at a word; it is asked for the text's end too.
        """
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        at = np.where(self.known[at] == hashes, at, len(self.known))
        hits = []
        if not (at < len(self.known)).any():
            return hits
        present = np.zeros(len(self.known) + 1, np.int32)
        present[at] = 1
        present[-1] = 0
        possible = (self.times @ present >= self.need) & ~(self.must & (present == 0)).any(1)
        for k in np.flatnonzero(possible).tolist():
            template, need = self.words[k], int(self.need[k])
            room = len(template) * 3 // 2 + (len(NEUTRAL) // 2 if len(template) <= SHORT else 0)
            sums = np.concatenate([[0], np.cumsum(self.member[k][at])])
            starts = np.arange(len(hashes))
            dense = np.flatnonzero((sums[np.minimum(starts + room, len(hashes))] - sums[:-1] >= need) & (self.member[k][at] == 1))
            after = 0
            for a in dense.tolist():
                if a < after:
                    continue
                passage = hashes[a : a + room].tolist()
                chain = align(passage, template)
                coverage = self.coverage(k, passage, chain) if len(chain) >= need else 0.0
                if coverage >= COVERAGE:
                    begin, end = a + chain[0][0], a + chain[-1][0] + 1
                    if not self.alone[k] or (breaks(begin) and breaks(end)):
                        hits.append((begin, end, k, coverage))
                        after = end
        best: list[tuple[int, int, int, float]] = []
        for hit in sorted(hits, key=lambda h: (-len(self.required[h[2]]), -h[3], -len(self.words[h[2]]), h[0], h[2])):
            if all(hit[1] <= b[0] or hit[0] >= b[1] for b in best):
                best.append(hit)
        return sorted(best)


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] | tuple = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per notice found: id, license, coverage, and its place (start, end) in code points.

    A passage matches a template if it has at least ``COVERAGE`` of its words
    in order, within one and a half times its length, among them all names and
    numbers that tell licences apart, and no others of these in between. Case
    and punctuation don't count. Of overlapping matches the one with the most
    such words stays, then the one with the highest coverage, then the one of
    the longest template. Repeated rows are searched each on their own. NULL, empty and blank texts have none. Each text is
    scanned whole; alignment runs only where a template's words are dense.
    """
    templates = Templates(list(notices))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, data = split_words(part.column("text"), between=_BETWEEN)
                offsets, _ = flat(part.column("text"))
                place = lambda a, b: int(np.count_nonzero(data[a:b] & 0xC0 != 0x80))
                out = []
                for row, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    breaks = lambda i: i in (0, b - a) or 10 in data[words.ends[a + i - 1] : words.starts[a + i]]
                    for begin, end, k, coverage in templates.find(words.hashes[a:b], breaks) if b > a else ():
                        start, stop = words.starts[a + begin], words.ends[a + end - 1]
                        first = place(offsets[row], start)
                        out.append((row, templates.names[k], coverage, first, first + place(start, stop)))
                if out:
                    rows, *columns = zip(*out)
                    yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows)), *map(pa.array, columns)], names=["id", "license", "coverage", "start", "end"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, "id long, license string, coverage double, start long, end long").withColumnRenamed("id", id_col)


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
