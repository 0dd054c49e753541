"""Licence scans with a suffix automaton of licence texts."""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value

# Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Whole notices by which files state their licence; blank lines part their passages.
TEMPLATES = {
    "apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License");

        you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0

        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.

        See the License for the specific language governing permissions and limitations under the License.
    """,
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:

        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.

        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution.

        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.

        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
        PARTICULAR PURPOSE ARE DISCLAIMED.

        IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
        SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
        GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
        THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
        ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
    """,
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.

        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License
        for more details.

        You should have received a copy of the GNU General Public License along with this program. If not, see
        <https://www.gnu.org/licenses/>.
    """,
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted,

        provided that the above copyright notice and this permission notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.

        IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
        DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
        NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.
    """,
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"),

        to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
        the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.

        IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
    """,
    "mpl-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.

        If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
    """,
}
# Creative Commons notices differ in the name of the licence and in its address.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}
TEMPLATES |= {
    f"cc-{code}": f"""
        This work is licensed under a Creative Commons {name} 4.0 International License.

        To view a copy of this license, visit http://creativecommons.org/licenses/{code}/4.0/ or send a letter to
        Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.
    """
    for code, name in CREATIVE_COMMONS.items()
}
# The notices of the lesser and the Affero licence are worded like that of the general one.
TEMPLATES["lgpl"] = TEMPLATES["gpl"].replace("General", "Lesser General").replace("program", "library")
TEMPLATES["agpl"] = TEMPLATES["gpl"].replace("General", "Affero General")
# Words that make another licence of a notice if they stand in it and it doesn't hold them.
QUALIFIERS = frozenset(
    b"affero lesser library noncommercial nc noderivatives noderivs nd sharealike sa".split()
)
# Words a match must have to count, and words that may lie between two matches of one span.
LEAST_MATCH = 5
WIDEST_GAP = 8
# A span quotes a notice if it covers this share of one of its passages; less is everyday wording.
LEAST_COVERED = 0.5

_WORD_BYTES = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and anything beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_WORD_BYTES).split()


def _passages(text: str) -> list[range]:
    """Places of the words of each passage."""
    found, at = [], 0
    for passage in text.split("\n\n"):
        size = len(words_of(passage))
        if size:
            found.append(range(at, at + size))
        at += size
    return found


@dataclass
class State:
    """Word strings that end at the same places of the licence texts."""

    length: int = 0
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    # One place where the strings end, per text.
    ends: dict[int, int] = field(default_factory=dict)


class LicenseAutomaton:
    """A generalised suffix automaton over words: it follows every string that occurs in any licence text."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        self.texts = [words_of(t) for t in (*phrases, *templates.values())]
        self.labels = [*phrases.values(), *templates]
        self.phrases = len(phrases)
        self.passages = [_passages(t) for t in (*phrases, *templates.values())]
        self.states = [State()]
        for number, words in enumerate(self.texts):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(number, at)
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            for number, at in state.ends.items():
                self.states[state.link].ends.setdefault(number, at)
        self.vocabulary = frozenset(word for words in self.texts for word in words)
        self.phrases_ending = self._phrases_ending()

    def _extend(self, last: int, word: bytes) -> int:
        known = self.states[last].next.get(word)
        if known is not None and self.states[known].length == self.states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = len(self.states)
        self.states.append(State(self.states[last].length + 1))
        at = last
        while at >= 0 and word not in self.states[at].next:
            self.states[at].next[word] = new
            at = self.states[at].link
        if at < 0:
            self.states[new].link = 0
        else:
            target = self.states[at].next[word]
            exact = self.states[target].length == self.states[at].length + 1
            self.states[new].link = target if exact else self._split(at, word, target)
        return new

    def _split(self, at: int, word: bytes, target: int) -> int:
        """Give the strings of ``target`` that continue state ``at`` a state of their own."""
        old = self.states[target]
        part = len(self.states)
        self.states.append(State(self.states[at].length + 1, old.link, dict(old.next), dict(old.ends)))
        old.link = part
        while at >= 0 and self.states[at].next.get(word) == target:
            self.states[at].next[word] = part
            at = self.states[at].link
        return part

    def _phrases_ending(self) -> list[list[int]]:
        """Per state, the phrases that end each of its strings as soon as they are long enough."""
        homes: dict[int, list[int]] = {}
        for number in range(self.phrases):
            at = 0
            for word in self.texts[number]:
                at = self.states[at].next[word]
            homes.setdefault(at, []).append(number)
        ending: list[list[int]] = []
        for number in range(len(self.states)):
            found, at = [], number
            while at >= 0:
                found += homes.get(at, [])
                at = self.states[at].link
            ending.append(found)
        return ending

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Places of phrases as (start, phrase), and long matches as (start, end, text, place in the text).

        Follows the longest string ending at each word that occurs in the
        licence texts; where it can't grow, the match so far is maximal.
        """
        states, vocabulary = self.states, self.vocabulary
        places: list[tuple[int, int]] = []
        matches: list[tuple[int, int, int, int]] = []
        at = length = 0
        previous = -2

        def close(end: int) -> None:
            if length >= LEAST_MATCH:
                for text, place in states[at].ends.items():
                    if text >= self.phrases:
                        matches.append((end - length + 1, end, text, place - length + 1))

        for i in [i for i, word in enumerate(words) if word in vocabulary]:
            word = words[i]
            if i != previous + 1:
                close(previous)
                at = length = 0
            elif word not in states[at].next:
                close(previous)
                while at and word not in states[at].next:
                    at = states[at].link
                    length = states[at].length
            at = states[at].next[word]
            length += 1
            previous = i
            for phrase in self.phrases_ending[at]:
                size = len(self.texts[phrase])
                if length >= size:
                    places.append((i - size + 1, phrase))
        close(previous)
        return places, matches

    def spans(self, matches: list[tuple[int, int, int, int]], words: list[bytes]) -> list[tuple[int, int, str, float]]:
        """Quotes of notices in ``words``, as (start, end, label, share of the notice covered).

        A quote joins matches of one notice that lie in order and near each
        other, and covers at least ``LEAST_COVERED`` of one of its passages. A
        notice of another licence or version isn't quoted, however much of the
        wording is the same. Where quotes overlap, the one of most words counts.
        """
        chains: list[tuple[list[int], set[int]]] = []
        open_chains: dict[int, tuple[list[int], set[int]]] = {}
        changed: set[int] = set()
        for start, end, text, place in sorted(matches):
            places = range(place, place + end - start + 1)
            chain, covered = open_chains.get(text, (None, set()))
            if chain and start - chain[1] <= WIDEST_GAP + 1 and places.stop > chain[3]:
                if self._changes(text, chain[3], words[chain[1] + 1 : start]):
                    changed.add(id(chain))
                covered.update(places)
                chain[1], chain[3] = max(end, chain[1]), places.stop
            else:
                open_chains[text] = [start, end, text, places.stop], set(places)
                chains.append(open_chains[text])
        quotes = [
            (len(covered), len(covered) / len(self.texts[text]), start, end, self.labels[text])
            for chain, covered in chains
            for start, end, text, stop in [chain]
            if id(chain) not in changed and not self._changes(text, stop, words[end + 1 : end + 2])
            and any(len(covered.intersection(p)) >= LEAST_COVERED * len(p) for p in self.passages[text])
        ]
        kept: list[tuple[int, int, str, float]] = []
        for _, share, start, end, label in sorted(quotes, key=lambda q: (-q[0], -q[1], q[2:])):
            if all(end < other[0] or other[1] < start for other in kept):
                kept.append((start, end, label, share))
        return sorted(kept)

    def _changes(self, text: int, place: int, found: list[bytes]) -> bool:
        """Whether ``found``, where a notice goes on at ``place``, names another licence, or another version if its label has one."""
        if not found:
            return False
        wanted = self.texts[text][place : place + 1]
        versioned = any(c.isdigit() for c in self.labels[text])
        other_version = versioned and wanted and wanted[0].isdigit() and found[0].isdigit() and found[0] != wanted[0]
        return bool(other_version) or not QUALIFIERS.isdisjoint(found)


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None
) -> DataFrame:
    """Find licence phrases and notices in every text.

    ``docs`` has ``text``; its rows and columns stay and a struct ``licenses``
    is added, replacing a column of that name: ``n_words``; ``phrases``, every
    place where a phrase stands (``start`` in words from 0, ``end``, ``label``);
    ``spans``, the parts that quote a licence notice (the same, and ``covered``,
    the share of the notice found there). A quote holds at least half the words
    of one passage of the notice; ``templates`` part passages by blank lines. Null and empty texts have no words
    and empty lists. Texts are scanned whole, each on its own.
    """
    ship_by_value(__name__)
    automaton = LicenseAutomaton(phrases or PHRASES, templates or TEMPLATES)
    place = "start: bigint, end: bigint, label: string"

    @F.pandas_udf(
        f"struct<n_words: bigint, phrases: array<struct<{place}>>, spans: array<struct<{place}, covered: double>>>"
    )
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            places, matches = automaton.scan(words)
            found = [(at, at + len(automaton.texts[p]) - 1, automaton.labels[p]) for at, p in places]
            rows.append((len(words), found, automaton.spans(matches, words)))
        return pd.DataFrame(rows, columns=["n_words", "phrases", "spans"])

    return docs.withColumn("licenses", scan("text"))
