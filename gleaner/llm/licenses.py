"""Find licence notices in texts.

The words of all licence templates form one generalised suffix automaton.
Reading a text through it gives, at every word, the longest run of words ending there that occurs in
any template (the matching statistics).  A fixed phrase is found where
its state lies on the suffix path of the state reached.  Long runs of one template that
follow each other are chained, gaps allowed; a template covered for the most
part gives its label, even if words were changed, added or left out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that alone prove a licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Usual notices of public licences, and the words with which their full texts begin.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "Released under the MIT License",
    ),
    "apache-2": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0",
    ),
    "gpl-3": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "mpl-2": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License",
    ),
    "cc-by-nc": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",),
    "gpl-2": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
        "This work is licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc.",
    ),
    "lgpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc.",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    ),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",),
    "cc-by-sa": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License",
    ),
    "cc-by-nc-sa": ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",),
    "cc-by-nc-nd": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License",
    ),
}
#: Words that tell a licence from its relatives; a notice without one of each group does not get its label.
_LESSER, _NC, _SA, _ND = (b"lesser", b"library"), (b"noncommercial",), (b"sharealike",), (b"noderivatives", b"noderivs")
MARKS = {
    "gpl-2": [(b"2",)], "gpl-3": [(b"3",)], "lgpl": [_LESSER], "agpl": [(b"affero",)],
    "cc-by-nc": [_NC], "cc-by-sa": [_SA], "cc-by-nd": [_ND], "cc-by-nc-sa": [_NC, _SA], "cc-by-nc-nd": [_NC, _ND],
}
#: Fewest words of a run that counts towards a template, most words between two runs, and least covered part.
RUN, GAP, COVERED = 3, 12, 0.7

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_TO_SPACE = bytes(0x20 if b in _SEPARATORS else b for b in range(256))
_PIECE = 1 << 22


def word_list(text: str) -> list[bytes]:
    """Runs of digits, lower-cased letters and characters above 127."""
    return text.encode().lower().translate(_TO_SPACE).split()


class LicenseAutomaton:
    """Suffix automaton of the words of ``phrases`` and ``notices``."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, tuple[str, ...]] = NOTICES):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        self.words: dict[bytes, int] = {}
        self.templates = [(label, len(word_list(t))) for label, texts in notices.items() for t in texts]
        texts = [t for texts in notices.values() for t in texts]
        for number, text in enumerate([*texts, *phrases]):
            last = 0
            for at, word in enumerate(word_list(text)):
                last = self._extend(last, self.words.setdefault(word, len(self.words)))
                if number < len(texts):
                    self.ends[last].add((number, at))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]
        #: Fewest words in a row that can hold a phrase or count towards a template.
        self.shortest = min([RUN, *(len(word_list(phrase)) for phrase in phrases)])
        own = {}
        for phrase, label in phrases.items():
            state = 0
            for word in word_list(phrase):
                state = self.next[state][self.words[word]]
            own.setdefault(state, []).append((len(word_list(phrase)), label))
        self.phrases: list[list[tuple[int, str]]] = []
        for state in range(len(self.next)):
            found, up = [], state
            while up > 0:
                found += own.get(up, [])
                up = self.link[up]
            self.phrases.append(found)

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` behind the template prefix that ends in state ``last``; returns the new prefix's state."""
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            copy = self._copy(known, self.length[last] + 1)
            self.link[known] = copy
            self._redirect(last, word, known, copy)
            return copy
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        self.ends.append(set())
        new, at = len(self.next) - 1, last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            old = self.next[at][word]
            if self.length[old] != self.length[at] + 1:
                copy = self._copy(old, self.length[at] + 1)
                self.link[old] = copy
                self._redirect(at, word, old, copy)
                old = copy
            self.link[new] = old
        return new

    def matching_statistics(self, ids: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the automaton's state, and how many of the last words it stands for."""
        state = size = 0
        for word in ids:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield state, size

    def word_ids(self, text: str) -> np.ndarray:
        """The automaton's number of each word, -1 for words in no template."""
        data = text.encode().lower().translate(_TO_SPACE)
        get, parts, at = self.words.get, [], 0
        while at < len(data):
            end = data.find(b" ", at + _PIECE)
            end = len(data) if end < 0 else end
            parts.append(np.array([get(w, -1) for w in data[at:end].split()], np.int32))
            at = end
        return np.concatenate(parts) if parts else np.empty(0, np.int32)

    def scan(self, text: str) -> dict:
        """Phrases and covered templates of one text; see ``licenses``."""
        ids = self.word_ids(text)
        known = np.concatenate([[0], ids >= 0, [0]]).astype(np.int8)
        edges = np.diff(known)
        places, runs = [], defaultdict(list)
        for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
            if b - a < self.shortest:
                continue
            steps = list(self.matching_statistics(ids[a:b].tolist()))
            for k, (state, size) in enumerate(steps):
                places += [(a + k - n + 1, label) for n, label in self.phrases[state] if n <= size]
                if size >= RUN and (k + 1 == len(steps) or steps[k + 1][1] != size + 1):
                    for template, end in self.ends[state]:
                        runs[template].append((a + k - size + 1, a + k + 1, end - size + 1, end + 1))
        spans = [s for template, found in runs.items() for s in self._chains(template, found)]
        covered = self._best(ids, [s for s in spans if s["share"] >= COVERED])
        return {
            "n_words": len(ids),
            "places": sorted(places),
            "spans": sorted(({k: v for k, v in s.items() if k != "words"} for s in covered), key=lambda s: (s["first"], s["last"], s["label"])),
            "score": 1.0 if places else max((s["share"] for s in spans), default=0.0),
        }

    def _best(self, ids: np.ndarray, spans: list[dict]) -> list[dict]:
        """Of spans that overlap, the best covered one that holds its licence's own words."""
        taken: list[dict] = []
        ends: list[tuple[int, int]] = []
        for s in sorted(spans, key=lambda s: (-s["share"], -s["words"], s["first"], s["label"])):
            at = bisect_left(ends, (s["first"], 0))
            free = (at == 0 or ends[at - 1][1] < s["first"]) and (at == len(ends) or ends[at][0] > s["last"])
            own = ids[s["first"] : s["last"] + 1]
            if free and all(any(self.words.get(w, -2) in own for w in group) for group in MARKS.get(s["label"], ())):
                ends.insert(at, (s["first"], s["last"]))
                taken.append(s)
        return taken

    def _chains(self, template: int, found: list[tuple[int, int, int, int]]) -> list[dict]:
        """The covered spans of a template, apart from each other: runs in order in both text and template."""
        label, length = self.templates[template]
        best: list[tuple[int, int]] = []  # words covered by the chain that ends in each run, and where it starts
        found.sort()
        for i, (a, b, c, d) in enumerate(found):
            chain = (b - a, a)
            for j in range(i - 1, -1, -1):
                e, f, g, h = found[j]
                if a - e > GAP + length:
                    break
                if e < a and f < b and g < c and h < d and a - f <= GAP:
                    new = min(b - max(a, f), d - max(c, h))
                    chain = max(chain, (best[j][0] + new, best[j][1]))
            best.append(chain)
        spans: list[dict] = []
        ends: list[tuple[int, int]] = []
        for words, first, last in sorted(((n, a, found[i][1] - 1) for i, (n, a) in enumerate(best)), key=lambda c: (-c[0], c[1], c[2])):
            at = bisect_left(ends, (first, 0))
            if (at == 0 or ends[at - 1][1] < first) and (at == len(ends) or ends[at][0] > last):
                ends.insert(at, (first, last))
                spans.append({"label": label, "first": first, "last": last, "share": min(1.0, words / length), "words": words})
        return spans


_SCHEMA = "doc_id long, n_words long, places array<struct<first:long,label:string>>, spans array<struct<first:long,last:long,label:string,share:double>>, score double"


def licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``places`` (word
    where a phrase starts, and its label), ``spans`` (templates covered for the
    most part, in words) and ``score`` (1 with a phrase, else the best covered share).

    A null or empty text has no words and a score of 0.  Repeated rows are scanned each.
    """

    def run(batches):
        automaton = LicenseAutomaton(phrases, notices)
        for batch in batches:
            found = [automaton.scan(t or "") for t in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array([f["n_words"] for f in found], pa.int64()),
                    "places": pa.array([[{"first": a, "label": b} for a, b in f["places"]] for f in found], pa.list_(pa.struct([("first", pa.int64()), ("label", pa.string())]))),
                    "spans": pa.array([f["spans"] for f in found], pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))),
                    "score": pa.array([f["score"] for f in found], pa.float64()),
                }
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, _SCHEMA)
