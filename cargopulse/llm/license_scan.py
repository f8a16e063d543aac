"""Find license texts and notices in documents, also altered ones.

An inverted index from the hashes of word n-grams to template positions picks
the candidates. Short templates are indexed whole, so one n-gram shared with a
document is enough. Long ones are winnowed: of their hashes, the smallest of
every window is kept. The longest common subsequence of template and document around
the shared hash then tells how much of the template is there, and where.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from importlib import resources
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from cargopulse.llm.common import texts

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
    COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
    USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED
    OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
    INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
    ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
    THIS SOFTWARE."""


def _gnu_notice(name: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
        by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""


#: Notices and short licenses by name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-header": _gnu_notice("General Public License", "3"),
    "GPL-2.0-header": _gnu_notice("General Public License", "2"),
    "AGPL-3.0-header": _gnu_notice("Affero General Public License", "3"),
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0-header": _gnu_notice("Lesser General Public License", "3"),
    "LGPL-2.1-header": _gnu_notice("Lesser General Public License", "2.1"),
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0-header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    **{f"CC-{kind}-4.0": f"Licensed under CC {kind} 4.0." for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")},
    **{
        f"CC-{kind}-4.0-notice": f"This work is licensed under a Creative Commons {name} 4.0 International License."
        for kind, name in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
    "MIT-notice": "Released under the MIT License.",
    "MIT": _MIT_GRANT,
    "MIT-text": f"{_MIT_GRANT} {_MIT_WARRANTY}",
    "BSD-notice": "Released under the BSD License.",
    "BSD-2-Clause": f"{_BSD_GRANT} {_BSD_WARRANTY}",
    "BSD-3-Clause": f"{_BSD_GRANT} {_BSD_NAMES} {_BSD_WARRANTY}",
    "ISC": _ISC_GRANT,
    "ISC-text": f"{_ISC_GRANT} {_ISC_WARRANTY}",
    "all-rights-reserved": "All rights reserved.",
}
#: Whole texts of the longer licenses, from the files beside this module.
LICENSES = {
    f"{file.name.removesuffix('.txt')}-text": file.read_text("utf-8")
    for file in sorted(resources.files("cargopulse.llm").joinpath("licenses").iterdir(), key=lambda f: f.name)
    if file.name.endswith(".txt")
}
TEMPLATES = NOTICES | LICENSES
#: Bytes that part words; letters are lower-cased. Length and positions stay.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")
#: Templates of up to so many words have all their n-grams indexed.
SHORT = 200
#: The name of a license, and the first number after it in the same sentence, its version.
NAMED = re.compile(
    r"""\b(Apache|MIT|BSD|GNU(?:\s+\w+)?\s+General\s+Public|Mozilla\s+Public|CC\W+BY(?:\W+(?:NC|ND|SA))*
    |Creative\s+Commons\s+Attribution(?:\W+(?:NonCommercial|NoDerivatives|ShareAlike))*)\b
    (?:(?:(?!\.\s+[a-z])[^0-9]){0,150}?([0-9]+(?:\.[0-9]+)*))?""",
    re.IGNORECASE | re.VERBOSE,
)


def named_licenses(text: str, start: int = 0, end: int | None = None) -> set[tuple[str, str | None]]:
    """Name and version of the licenses named between ``start`` and ``end``; 3 and 3.0 are one version."""
    names = NAMED.finditer(text, start)
    inside = takewhile(lambda m: end is None or m.start() < end, names)
    return {(" ".join(re.findall(r"\w+", m[1].lower())), m[2] and re.sub(r"(\.0+)+$", "", m[2])) for m in inside}


class LicenseIndex:
    """Templates by hashes of ``n`` words; of long ones the smallest of each ``window``."""

    def __init__(self, templates: Mapping[str, str], n: int = 3, window: int = 3):
        self.n, self.window = n, window
        self.words = {name: text.encode().translate(PLAIN).split() for name, text in templates.items()}
        self.counts = {name: Counter(words) for name, words in self.words.items()}
        self.named = {name: named_licenses(" ".join(text.split())) for name, text in templates.items() if len(self.words[name]) <= SHORT}
        self.vocabulary = {word: i for i, word in enumerate(sorted({w for words in self.words.values() for w in words}))}
        self.index: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            grams = self.grams([self.vocabulary[w] for w in words])
            for at, value in enumerate(grams) if len(words) <= SHORT else self.winnow(grams):
                self.index[value].append((name, at))

    def grams(self, numbers: list[int]) -> list[int]:
        """Hashes of all n-grams of a run of word numbers; a short run has one."""
        n = min(self.n, len(numbers))
        return [hash(tuple(numbers[i : i + n])) for i in range(len(numbers) - n + 1)]

    def winnow(self, grams: list[int]) -> list[tuple[int, int]]:
        """Positions and values of the hashes kept."""
        starts = range(max(1, len(grams) - self.window + 1))
        return sorted({min((grams[i], i) for i in range(s, min(s + self.window, len(grams))))[::-1] for s in starts if grams})

    def find(self, text: str, least: float) -> list[tuple[str, float, int, int]]:
        """Name, coverage, start and end (code points) of each template found."""
        plain = text.encode().translate(PLAIN)
        words = plain.split()
        numbers = list(map(self.vocabulary.get, words))
        candidates = set()
        at = 0
        while at < len(numbers):
            if numbers[at] is None:
                at += 1
                continue
            end = at
            while end < len(numbers) and numbers[end] is not None:
                end += 1
            if end - at >= self.n:  # only words of templates make up their n-grams
                for place, value in enumerate(self.grams(numbers[at:end])):
                    candidates.update((name, at + place - offset) for name, offset in self.index.get(value, ()))
            at = end
        if not candidates:
            return []
        regions = set()
        spoken = Counter(words)
        enough = {name for name in {c[0] for c in candidates} if (spoken & self.counts[name]).total() >= least * len(self.words[name])}
        for name, offset in candidates:
            if name in enough:
                size = len(self.words[name])
                # Neighbouring places share a region, so a long template is compared a few times only.
                band = 4 + size // 10
                low = offset // band * band
                regions.add((name, max(0, low - band), low + size + 2 * band))
        spans = [m.span() for m in WORD.finditer(plain)] if regions else []
        found = set()
        while regions:
            name, low, high = regions.pop()
            template = self.words[name]
            hits = align(template, words[low:high], least * len(template))
            if not hits:
                continue
            first, last = low + hits[0], low + hits[-1]
            start, end = _code_points(text, spans[first][0]), _code_points(text, spans[last][1])
            if self._is_named(name, text, start, end):
                found.add((name, len(hits), len(template), start, end))
            regions |= {(name, low, first), (name, last + 1, min(high, len(words)))}  # more copies beside this one
        return _best(found)

    def _is_named(self, template: str, text: str, start: int, end: int) -> bool:
        """Whether the text names the license that a short template names, in the same version."""
        named = self.named.get(template)
        if not named:
            return True
        versions = any(version for _, version in named)
        return named <= {(name, version if versions else None) for name, version in named_licenses(text, start, end)}


def _code_points(text: str, n_bytes: int) -> int:
    return n_bytes if text.isascii() else len(text.encode()[:n_bytes].decode())


def align(template: list[bytes], words: list[bytes], least: float) -> list[int]:
    """Positions in ``words`` of a longest common subsequence with ``template``.

    It ends as early as it can, and then starts as late as it can. One of
    fewer than ``least`` words counts as none.
    """
    rows = _common(template, words)
    most = len(template) - rows[-1].bit_count()
    if most < least:
        return []
    end = next(i for i, row in enumerate(rows) if len(template) - row.bit_count() == most)
    rows = _common(template[::-1], words[:end][::-1])
    hits, i, k = [], end, len(template)
    while i and k:
        if rows[i] >> (k - 1) & 1:
            k -= 1
        else:
            i -= 1
            if rows[i] >> (k - 1) & 1:
                hits.append(end - 1 - i)
                k -= 1
    return hits


def _common(template: list[bytes], words: list[bytes]) -> list[int]:
    """For each number of first words, a bit for each template word.

    The zeros among the lowest ``k`` bits count the longest common subsequence
    with the first ``k`` template words.
    """
    places: dict[bytes, int] = defaultdict(int)
    for k, word in enumerate(template):
        places[word] |= 1 << k
    full = (1 << len(template)) - 1
    rows = [full]
    for word in words:
        row = rows[-1]
        match = row & places.get(word, 0)
        rows.append((row + match | row - match) & full if match else row)
    return rows


def _best(found: Iterable[tuple[str, int, int, int, int]]) -> list[tuple[str, float, int, int]]:
    """Of overlapping finds keep the one with the most words found less words missing."""
    kept: list[tuple[str, float, int, int]] = []
    for name, hits, size, start, end in sorted(found, key=lambda f: (f[2] - 2 * f[1], f[4] - f[3], f[0], f[3])):
        if all(end <= other[2] or other[3] <= start for other in kept):
            kept.append((name, hits / size, start, end))
    return sorted(kept, key=lambda f: f[2])


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """One row for each license found: ``doc_id``, ``license``, ``coverage``, ``start``, ``end``.

    ``coverage`` is the share of the template's words that stand in the text
    in order, at least ``least``; the span goes from the first to the last of
    them, in code points, end exclusive. Case and punctuation do not matter.
    Where finds overlap, the one with the most words found less
    words missing counts, so a whole license hides the notices in it. Null and empty texts
    have none. Repeated rows repeat their finds. A text shares at least three
    words in a row with each template found in it. A notice counts only where
    the text has the license's very name and version.
    """
    docs = texts(docs)
    doc_id = dict(docs.dtypes)["doc_id"]
    templates = dict(templates)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates)
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column("text")) for hit in index.find(text.as_py(), least)]
            at, names, coverage, starts, ends = zip(*rows, strict=True) if rows else ((),) * 5
            columns = [pa.array(names, pa.string()), pa.array(coverage, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), *columns], ["doc_id", "license", "coverage", "start", "end"]
            )

    return docs.mapInArrow(scan, f"doc_id {doc_id}, license string, coverage double, start long, end long")
