"""Find license texts and mentions in documents with a suffix automaton of license words.

One automaton holds every run of words of all templates.  A document is
streamed through it word by word, which gives, for each place, the longest run
ending there that some template contains (matching statistics).  Long runs
from the same template are then chained into spans, and a template counts as
present when its chained runs cover enough of it.  Short fixed phrases are
templates too: one is found wherever a run that ends in it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketflow.llm.text import batches, texts

# Phrases that name a license wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices by which projects declare these widely used licenses.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
        the GNU General Public License for more details.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "cc-by-sa": """This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.
        To view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/""",
    "cc-by": """This work is licensed under the Creative Commons Attribution 4.0 International License.
        To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/""",
}

# Runs of at least this many words are chained; what parts two of them in the
# text may be at most GAP_WORDS long.
RUN_WORDS = 4
GAP_WORDS = 12
# A template is present when this share of its words is covered.
COVERED = 0.5

# Digits, letters (as lower case) and all non-ASCII bytes make words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def license_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class _State:
    length: int = 0
    link: int = -1
    following: dict[int, int] = field(default_factory=dict)
    # Where the state's runs end: (template, position) of its first occurrence in each template.
    ends: dict[int, int] = field(default_factory=dict)


class SuffixAutomaton:
    """Generalised suffix automaton over numbered words of several templates."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [_State()]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, word in enumerate(sequence):
                last = self._extend(last, word)
                at = last
                while at > 0 and number not in self.states[at].ends:
                    self.states[at].ends[number] = position
                    at = self.states[at].link

    def _split(self, before: int, word: int, target: int) -> int:
        """A state for the runs of ``target`` that are short enough to follow ``before``."""
        old, new = self.states[target], len(self.states)
        self.states.append(_State(self.states[before].length + 1, old.link, dict(old.following), dict(old.ends)))
        old.link = new
        while before >= 0 and self.states[before].following.get(word) == target:
            self.states[before].following[word] = new
            before = self.states[before].link
        return new

    def _extend(self, last: int, word: int) -> int:
        target = self.states[last].following.get(word)
        if target is not None:
            exact = self.states[target].length == self.states[last].length + 1
            return target if exact else self._split(last, word, target)
        new = len(self.states)
        self.states.append(_State(self.states[last].length + 1))
        while last >= 0 and word not in self.states[last].following:
            self.states[last].following[word] = new
            last = self.states[last].link
        if last < 0:
            self.states[new].link = 0
        else:
            target = self.states[last].following[word]
            exact = self.states[target].length == self.states[last].length + 1
            self.states[new].link = target if exact else self._split(last, word, target)
        return new

    def follow(self, words: list[int | None]) -> Iterator[tuple[int, int, int]]:
        """``(position, state, length)`` of the longest known run ending at each place that has one."""
        states, at, length = self.states, 0, 0
        for position, word in enumerate(words):
            if word is None:
                at = length = 0
                continue
            while at and word not in states[at].following:
                at = states[at].link
                length = states[at].length
            at = states[at].following.get(word, 0)
            length = length + 1 if at else 0
            if at:
                yield position, at, length


class LicenseScanner:
    """Finds phrases, and spans of templates, in lists of words."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        self.labels = [*templates, *phrases.values()]
        self.long = len(templates)
        split = [license_words(t.encode()) for t in (*templates.values(), *phrases)]
        self.number = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words))}
        self.sizes = [len(words) for words in split]
        self.automaton = SuffixAutomaton([[self.number[w] for w in words] for words in split])
        # Which whole phrases end in each state, found by following the links to shorter runs.
        whole = {}
        for i in range(self.long, len(split)):
            *_, (_, state, _) = self.automaton.follow([self.number[w] for w in split[i]])
            whole.setdefault(state, []).append(i)
        self.phrases_of = []
        for at in range(len(self.automaton.states)):
            found = []
            while at > 0:
                found += whole.get(at, [])
                at = self.automaton.states[at].link
            self.phrases_of.append(found)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[str, int, int, float]]]:
        """Phrases as ``(first word, label)`` and template spans as ``(label, first word, end, share covered)``."""
        phrases: list[tuple[int, str]] = []
        # A run is complete where the next place does not prolong it.
        runs: list[tuple[int, int, int]] = []
        for position, state, length in self.automaton.follow(list(map(self.number.get, words))):
            if length < 2:
                continue
            for phrase in self.phrases_of[state]:
                if length >= self.sizes[phrase]:
                    phrases.append((position - self.sizes[phrase] + 1, self.labels[phrase]))
            if length >= RUN_WORDS:
                if runs and runs[-1][0] == position - 1 and runs[-1][2] == length - 1:
                    runs.pop()
                runs.append((position, state, length))
        return phrases, self._chain(runs) if runs else []

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        open_chains: dict[int, tuple[int, int, set[int]]] = {}
        spans = []

        def close(template: int) -> None:
            first, end, covered = open_chains.pop(template)
            share = len(covered) / self.sizes[template]
            if share >= COVERED:
                spans.append((self.labels[template], first, end, share))

        for position, state, length in runs:
            for template, last in self.automaton.states[state].ends.items():
                if template >= self.long:
                    continue
                start = position - length + 1
                if template in open_chains and start - open_chains[template][1] > GAP_WORDS:
                    close(template)
                first, _, covered = open_chains.get(template, (start, 0, set()))
                covered.update(range(last - length + 1, last + 1))
                open_chains[template] = (first, position + 1, covered)
        for template in list(open_chains):
            close(template)
        return sorted(spans, key=lambda s: s[1:3])


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None
) -> DataFrame:
    """Licenses in every row of ``docs``: ``doc_id, n_words, phrases, spans``.

    ``phrases`` lists ``first_word, label`` of each place where a phrase
    stands; ``spans`` lists ``label, first_word, end_word, covered`` of each
    stretch that follows a template, with the share of its words covered.
    Words are counted from 0.  Null texts count as empty; other columns are
    ignored; repeated rows are scanned alike.
    """
    scanner = LicenseScanner(TEMPLATES if templates is None else templates, PHRASES if phrases is None else phrases)
    found = pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string())]))
    spans = pa.list_(
        pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())])
    )

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            split = [license_words(t) for t in texts(batch["text"])]
            results = [scanner.scan(w) for w in split]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.array([len(w) for w in split], np.int64)),
                    pa.array([[dict(zip(("first_word", "label"), p)) for p in own] for own, _ in results], found),
                    pa.array(
                        [[dict(zip(("label", "first_word", "end_word", "covered"), s)) for s in own] for _, own in results],
                        spans,
                    ),
                ],
                ["doc_id", "n_words", "phrases", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_words long, phrases array<struct<first_word: long, label: string>>, "
        "spans array<struct<label: string, first_word: long, end_word: long, covered: double>>",
    )
