"""License notices, headers and whole licenses in texts, found by MinHash bands over windows and checked exactly.

Notices are short and stand anywhere in a text, so a text is cut into overlapping windows
about as long as a template. A window's word shingles are min-hashed; a band of minima
that equals one of a template's retrieves the template. The text is then searched for the
template's shingles, and a match is reported wherever enough of them stand together.
Headers and whole license texts are retrieved by short pieces in the same way.

``BANDS`` bands of ``ROWS`` rows retrieve a window that shares half its shingles with the
template with a probability of 1 - (1 - 0.5**ROWS)**BANDS, which is over 0.9999, and one
that shares 0.8 nearly always.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspark.llm.shingles import mixed

SHINGLE_WORDS = 2
BANDS = 32
ROWS = 2
MIN_CONTAINMENT = 0.8
PIECE_WORDS = 16  # of a longer template, retrieved by pieces
PIECES = 12  # of a template at most
WORD = re.compile(r"[^\W_]+(?:[.+-][^\W_]+)*")

# Short notices and standard headers as authors put them into their texts, by SPDX
# identifier. Sentences that several licenses share stand only within whole headers.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the terms of the MIT license."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "Artistic-1.0-Perl": ["Released under the Artistic License.", "it under the same terms as Perl itself."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
                "Released under CC0 1.0 Universal."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
}
APACHE_HEADER = (
    'Licensed under the {} License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at {} Unless required by applicable law or agreed to in writing, software distributed "
    'under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
    "See the License for the specific language governing permissions and limitations under the License."
)
GNU_LICENSES = {
    "GPL-1.0": ("", "GPL", "1"),
    "GPL-2.0": ("", "GPL", "2"),
    "GPL-3.0": ("", "GPL", "3"),
    "LGPL-2.0": ("Library ", "LGPL", "2"),
    "LGPL-2.1": ("Lesser ", "LGPL", "2.1"),
    "LGPL-3.0": ("Lesser ", "LGPL", "3"),
    "AGPL-3.0": ("Affero ", "AGPL", "3"),
}
GNU_NOTICES = (
    "This work is licensed under the GNU {0}General Public License, version {2}.",
    "Released under the GNU {1} version {2} or later.",
    *(
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {{0}}General Public License "
        "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version. "
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details. "
        f"You should have received a copy of the GNU {{0}}General Public License along with this {work}"
        for work in ("program", "library")
    ),
)
GFDL_HEADER = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, "
    "Version {} or any later version published by the Free Software Foundation"
)
# What the Affero license has in place of section 13 of the GNU GPL.
AFFERO_SECTION = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, "
    "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a "
    "computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version "
    "by providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of "
    "facilitating copying of software. "
)
ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the University of California, Berkeley and its contributors."
)


def all_templates() -> dict[str, list[str]]:
    """Notices, standard headers and whole license texts by SPDX identifier."""
    found = defaultdict(list, {name: list(texts) for name, texts in NOTICES.items()})
    for name, words in GNU_LICENSES.items():
        found[name] += [text.format(*words) for text in GNU_NOTICES]
    found["Apache-2.0"].append(APACHE_HEADER.format("Apache", "http://www.apache.org/licenses/LICENSE-2.0"))
    found["ECL-2.0"].append(APACHE_HEADER.format("Educational Community", "http://www.osedu.org/licenses/ECL-2.0"))
    for version in ("1.1", "1.2", "1.3"):
        found[f"GFDL-{version}"].append(GFDL_HEADER.format(version))
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        found[file.name.removesuffix(".txt")].append(" ".join(file.read_text(encoding="utf-8").split()))
    before, _, rest = found["GPL-3.0"][-1].partition("13. Use with the GNU Affero")
    affero = before + AFFERO_SECTION + rest[rest.index("14. Revised Versions") :]
    affero = affero.replace("GNU GENERAL PUBLIC LICENSE Version 3, 29 June", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November")
    found["AGPL-3.0"].append(affero.replace("of the GNU General Public", "of the GNU Affero General Public"))
    found["BSD-4-Clause"].append(found["BSD-3-Clause"][-1].replace("3. Neither", f"3. {ADVERTISING_CLAUSE} 4. Neither"))
    return dict(found)


TEMPLATES = all_templates()

SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


class TemplateIndex:
    """Templates by their MinHash bands; finds the notices of a text."""

    def __init__(self, templates: dict[str, list[str]], min_containment: float = MIN_CONTAINMENT):
        self.min_containment = min_containment
        self.numbers: dict[str, int] = {}
        texts = [(name, WORD.findall(text.lower())) for name, found in templates.items() for text in found]
        for _, words in texts:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        self.templates = [(name, self.numbered(words)) for name, words in texts]
        self.telling: dict[int, list[set[int]]] = {}
        self.bands: dict[bytes, set[int]] = defaultdict(set)
        pieces: dict[int, list[np.ndarray]] = defaultdict(list)
        owners: dict[int, list[int]] = defaultdict(list)
        for k, (_, numbers) in enumerate(self.templates):
            size = min(len(numbers), PIECE_WORDS)
            count = min(-(-len(numbers) // size), PIECES)
            for start in np.linspace(0, len(numbers) - size, count).astype(int):
                pieces[size].append(self.shingles(numbers[start : start + size]))
                owners[size].append(k)
        for size, found in pieces.items():
            for n, band in enumerate(self.signature(np.stack(found))):
                self.bands[band].add(owners[size][n // BANDS])
        self.sizes = sorted(pieces)
        self.known = np.unique(np.concatenate([p for found in pieces.values() for p in found]))
        self.of_size = {size: np.isin(self.known, np.concatenate(found)) for size, found in pieces.items()}
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known & np.uint64(0xFFFF)] = True

    def numbered(self, words: list[str]) -> np.ndarray:
        """Numbers of words; those that no template has are 0."""
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))

    @staticmethod
    def shingles(numbers: np.ndarray) -> np.ndarray:
        """A hash for every ``SHINGLE_WORDS`` words in a row."""
        n = len(numbers) - SHINGLE_WORDS + 1
        total = np.zeros(max(n, 0), np.uint64)
        for k in range(SHINGLE_WORDS if n > 0 else 0):
            total = mixed(total + numbers[k : k + n] + np.uint64(k + 1))
        return total

    @staticmethod
    def signature(windows: np.ndarray) -> list[bytes]:
        """The bands of each row of shingles, with the band's number in front."""
        minima = np.stack([mixed(windows ^ seed).min(axis=1) for seed in SEEDS], axis=1)
        return [bytes([b]) + minima[i, b * ROWS : (b + 1) * ROWS].tobytes() for i in range(len(windows)) for b in range(BANDS)]

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """(license, first character, end, containment) of every notice in a text, in order.

        Of overlapping matches the one with more of its template's shingles stays.
        """
        text = text.replace("İ", "i").lower()  # every character keeps its place
        numbers = self.numbered(WORD.findall(text))
        shingles = self.shingles(numbers)
        known = np.flatnonzero(self.maybe[shingles & np.uint64(0xFFFF)])
        which = np.minimum(np.searchsorted(self.known, shingles[known]), len(self.known) - 1)
        real = self.known[which] == shingles[known]
        every, which = known[real], which[real]
        retrieved: set[int] = set()
        for size in self.sizes:
            # Windows start at every ``step`` shingles; only those where shingles of templates
            # are dense can hold enough of one.
            width = max(size - SHINGLE_WORDS + 1, 1)
            step = max(width // 4, 1)
            least = max(int(np.ceil(self.min_containment * width / 2)), 1)
            known = every[self.of_size[size][which]]
            near = known[: max(len(known) - least + 1, 0)]
            near = near[known[least - 1 :] - near < width]
            if not len(near):
                continue
            starts = np.unique(np.maximum(near[:, None] // step - np.arange(width // step + 1), 0)) * step
            for at in range(0, len(starts), 1000):
                some = starts[at : at + 1000]
                windows = shingles[np.minimum(some[:, None] + np.arange(width), len(shingles) - 1)]
                retrieved.update(k for band in self.signature(windows) for k in self.bands.get(band, ()))
        if not retrieved:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        matches = []
        for k in retrieved:
            for first, last, held, share in self.places(k, shingles):
                words = set(numbers[first : last + SHINGLE_WORDS].tolist())
                if all(2 * len(telling & words) >= len(telling) for telling in self.telling_words(k)):
                    matches.append((held, (self.templates[k][0], spans[first][0], spans[last + SHINGLE_WORDS - 1][1], share)))
        kept: list[tuple[str, int, int, float]] = []
        for _, found in sorted(matches, key=lambda m: (-m[0], -m[1][3], m[1])):
            if all(found[2] <= other[1] or other[2] <= found[1] for other in kept):
                kept.append(found)
        return sorted(kept, key=lambda m: m[1])

    def telling_words(self, k: int) -> list[set[int]]:
        """The words that tell template ``k`` from each similar one of another license.

        A match without half of them could as well be the other license.
        """
        if k not in self.telling:
            name, numbers = self.templates[k]
            own, words = set(self.shingles(numbers).tolist()), set(numbers.tolist())
            self.telling[k] = [
                words - set(other.tolist())
                for rival, other in self.templates
                if rival != name and 2 * len(own.intersection(self.shingles(other).tolist())) >= len(own)
            ]
        return self.telling[k]

    def places(self, k: int, shingles: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(first shingle, last shingle, shingles held, containment) of every match of
        template ``k``.

        A match reaches as far as its shingles stand close together: further ones count only
        if they outweigh the foreign ones before them, so that the common words of a next
        notice stay with that one. Of overlapping places the closest match stays.
        """
        wanted = self.shingles(self.templates[k][1])
        distinct = len(np.unique(wanted))
        least = self.min_containment * distinct
        reach = len(wanted) + len(wanted) // 4 + 2
        places = np.flatnonzero(np.isin(shingles, wanted))
        at, held = places.tolist(), shingles[places].tolist()

        def closest(order: range) -> tuple[int, int, int] | None:
            """(closeness, position, shingles held) where a match that begins with ``order`` ends."""
            seen: set[int] = set()
            best = None
            for j in order:
                length = abs(at[j] - at[order[0]]) + 1
                if length > reach:
                    break
                if held[j] not in seen:
                    seen.add(held[j])
                    if len(seen) >= least and (best is None or 3 * len(seen) - length > best[0]):
                        best = (3 * len(seen) - length, j, len(seen))
            return best

        # Only starts with enough shingles in reach can begin a match. Of a long template's,
        # some are tried, and the match is then measured back from its end.
        starts, inside, stop = [], Counter(), 0
        for i, first in enumerate(at):
            while stop < len(at) and at[stop] < first + reach:
                inside[held[stop]] += 1
                stop += 1
            if len(inside) >= least:
                starts.append(i)
            inside[held[i]] -= 1
            if not inside[held[i]]:
                del inside[held[i]]
        found = set()
        for i in starts[:: len(wanted) // 64 + 1]:
            if end := closest(range(i, len(at))):
                closeness, start, count = closest(range(end[1], -1, -1))
                found.add((-closeness, at[start], at[end[1]], count))
        taken = bytearray(len(shingles) + 1)
        kept = []
        for _, first, last, count in sorted(found):
            if taken.find(1, first, last + 1) < 0:
                taken[first : last + 1] = b"\1" * (last + 1 - first)
                kept.append((first, last, count, count / distinct))
        return kept


def find_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """(id, license, start, end, containment) of every notice in every text.

    ``start`` and ``end`` count characters. Null and empty texts have no notices; rows
    that repeat are searched each. Texts stay where they are; nothing is shuffled.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    types = {"license": pa.string(), "start": pa.int64(), "end": pa.int64(), "containment": pa.float64()}

    def notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, min_containment)
        for batch in batches:
            owners, rows = [], []
            for k, text in enumerate(batch.column(1)):
                for found in index.find(text.as_py() or ""):
                    owners.append(k)
                    rows.append(found)
            columns = [pa.array([r[c] for r in rows], t) for c, t in enumerate(types.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), *columns], names=["id", *types])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(notices, f"id {kind}, license string, start bigint, end bigint, containment double")
