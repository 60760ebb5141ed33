"""License notices found by matching template markup.

A template is the wording of a notice with two kinds of regions: <<optional>> ... <<end>> may be missing, and
<<any m n>> stands for m to n words of any kind, such as a holder's name. Each template becomes an automaton over
words; a text carries the license if, from some word on, it follows the template and all mandatory words are there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from plateqc.llm.text import map_columns

#: Words of a text in lower case (A-Z only): letters, digits and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Notices that are counted and located, and their labels.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: The texts of short licenses and the recommended notices of long ones. Names of holders may be anything.
TEMPLATES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files <<optional>>(the "Software")<<end>>, to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
        the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice <<optional>>(including the next
        paragraph)<<end>> shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<any 1 12>> BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
        OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""),
    ("isc", """Permission to use, copy, modify, <<optional>>and/or<<end>> <<optional>>and<<end>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<any 1 12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS"""),
    *((label, f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<optional>>1<<end>> Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. <<optional>>2<<end>> Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. {third} THIS SOFTWARE IS PROVIDED BY
        <<any 1 12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED""") for label, third in (
        ("bsd-2", ""),
        ("bsd-3", """<<optional>>3<<end>> Neither the name of <<any 1 12>> nor the names of its contributors may be used to endorse
            or promote products derived from this software without specific prior written permission."""),
    )),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache-2", "licensed under the apache license <<optional>>version<<end>> 2 <<optional>>0<<end>>"),
    ("gpl", "gnu general public license"),
    ("gpl-2", "gnu general public license <<any 0 8>> version 2"),
    ("gpl-3", "gnu general public license <<any 0 8>> version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("lgpl", "gnu library general public license"),
    ("agpl", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license <<optional>>v<<end>> <<optional>>version<<end>> 2 0"),
    *((label, f"creative commons attribution {terms} <<optional>>4 0<<end>> <<optional>>3 0<<end>> <<optional>>international<<end>> <<optional>>unported<<end>> <<optional>>public<<end>> license") for label, terms in (
        ("cc-by", ""), ("cc-by-sa", "sharealike"), ("cc-by-sa", "share alike"), ("cc-by-nd", "noderivatives"), ("cc-by-nd", "no derivatives"),
        ("cc-by-nc", "noncommercial"), ("cc-by-nc", "non commercial"), ("cc-by-nc-sa", "noncommercial sharealike"),
        ("cc-by-nc-sa", "non commercial share alike"), ("cc-by-nc-nd", "noncommercial noderivatives"), ("cc-by-nc-nd", "non commercial no derivatives"),
    )),
    ("cc0", "cc0 1 0 universal"),
    ("mit", "spdx license identifier mit"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("all-rights-reserved", "all rights reserved"),
)


@dataclass
class Automaton:
    """Templates compiled together. Sets of steps are the states; moves between them are worked out when first taken."""

    edges: list[dict[str | None, set[int]]] = field(default_factory=list)  # by step: word, or None for any word, to steps
    skips: list[set[int]] = field(default_factory=list)  # by step: steps reached without a word
    ends: dict[int, tuple[int, int]] = field(default_factory=dict)  # step: template and its mandatory words
    moves: dict[tuple[frozenset[int], bytes], frozenset[int]] = field(default_factory=dict)
    starts: list[int] = field(default_factory=list)
    words: set[bytes] = field(default_factory=set)  # all words of the templates; any other word moves like b""
    first: set[bytes] = field(default_factory=set)
    start: frozenset[int] = frozenset()

    def step(self) -> int:
        self.edges.append({})
        self.skips.append(set())
        return len(self.edges) - 1

    def add(self, number: int, template: str) -> None:
        at = self.step()
        self.starts.append(at)
        openings, mandatory = [], 0
        for token in re.findall(r"<<[^>]*>>|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", template.lower()):
            if token == "<<optional>>":
                openings.append(at)
            elif token == "<<end>>":
                self.skips[openings.pop()].add(at)
            elif token.startswith("<<any"):
                least, most = map(int, token[2:-2].split()[1:])
                before = [at]
                for _ in range(most):
                    following = self.step()
                    self.edges[at].setdefault(None, set()).add(following)
                    at = following
                    before.append(at)
                for skipped in before[least:-1]:
                    self.skips[skipped].add(at)
            else:
                following = self.step()
                self.edges[at].setdefault(token, set()).add(following)
                at = following
                mandatory += not openings
        self.ends[at] = (number, mandatory)

    def closure(self, steps: set[int]) -> frozenset[int]:
        found, todo = set(steps), list(steps)
        while todo:
            new = self.skips[todo.pop()] - found
            found |= new
            todo += new
        return frozenset(found)

    def move(self, state: frozenset[int], word: bytes) -> frozenset[int]:
        key = (state, word if word in self.words else b"")
        if key not in self.moves:
            text = word.decode("utf-8", "replace")
            self.moves[key] = self.closure({s for step in state for way in (text, None) for s in self.edges[step].get(way, ())})
        return self.moves[key]

    def finish(self) -> Automaton:
        self.words = {word.encode() for edges in self.edges for word in edges if word}
        self.start = self.closure(set(self.starts))
        self.first = {word.encode() for step in self.start for word in self.edges[step] if word}
        return self

    def matches(self, words: list[bytes]) -> list[tuple[int, int, int, int]]:
        """(template, start, end, mandatory words) of each place where a template stands, with its shortest end."""
        found = []
        for start in [i for i, word in enumerate(words) if word in self.first]:
            state, at, done = self.start, start, set()
            while state and at < len(words):
                state, at = self.move(state, words[at]), at + 1
                for step in state & self.ends.keys():
                    number, mandatory = self.ends[step]
                    if number not in done:
                        done.add(number)
                        found.append((number, start, at, mandatory))
        return found


def compile_templates(templates: list[str]) -> Automaton:
    """One automaton for all templates. A template starts with a mandatory word."""
    automaton = Automaton()
    for number, template in enumerate(templates):
        automaton.add(number, template)
    return automaton.finish()


def scan(docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of PHRASES, first_word and last_word are the smallest and largest word at which one
    starts. labels also has those of TEMPLATES. score grows with the mandatory words m of the longest notice found,
    as m / (m + 1); it is 0 without one. A null text has no words.
    """
    rules = [*PHRASES, *TEMPLATES]

    def compute(ids: list, texts: list) -> dict[str, list]:
        automaton = compile_templates([wording for _, wording in rules])
        out: dict[str, list] = {"doc_id": ids, **{c: [] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")}}
        for text in texts:
            words = WORD.findall((text or "").encode("utf-8", "replace").lower())
            found = automaton.matches(words)
            places = [start for number, start, _, _ in found if number < len(PHRASES)]
            listed = lambda numbers: ",".join(sorted({rules[n][0] for n in numbers}))
            longest = max((m for *_, m in found), default=0)
            out["n_words"].append(len(words))
            out["n_base"].append(len(places))
            out["first_word"].append(min(places, default=None))
            out["last_word"].append(max(places, default=None))
            out["base_labels"].append(listed(f[0] for f in found if f[0] < len(PHRASES)))
            out["labels"].append(listed(f[0] for f in found))
            out["score"].append(longest / (longest + 1))
        return out

    return map_columns(docs.select("doc_id", "text"), "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double", compute)
