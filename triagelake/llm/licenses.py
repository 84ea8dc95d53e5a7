"""Find licence notices in documents: known phrases, and an exact set-similarity join with templates.

A text matches a template if some window of its words, up to ``SLACK`` times as long as the
template, contains at least ``THRESHOLD`` of the template's distinct words, and among them every one that names the licence.  Windows overlap and
go on across line breaks, since notices wrap.  Words are ordered by how many documents hold them,
rarest first.  A matching window must then hold one of a template's first few words (its prefix),
must have enough known words, and enough of them from the first shared one on (its position);
only places that pass are compared in full.  The filters never lose a match.

Templates are a short list that goes to every task, so that texts are never shuffled.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.llm.text import ALPHANUMERIC, map_texts, plain_words

THRESHOLD = 0.8
#: Leaves room for words between those of a template, such as "under the terms of the".
SLACK = 1.5
#: Words that tell a licence apart from others whose notices read alike.
TELLING = frozenset([b"mit", b"apache", b"nc", b"mozilla"])
#: Phrases that name a licence wherever they stand, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening words of common notices, and the label of each.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def word_order(docs: DataFrame, templates: list[tuple[str, str]]) -> dict[bytes, int]:
    """How many documents hold each template word, over all documents."""
    known = sorted({w for _, t in templates for w in plain_words(t.encode())})

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for text in batch.columns[0].to_pylist():
                if text:
                    total.update(set(known).intersection(text.translate(ALPHANUMERIC).split()))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in total], pa.string()),
                                          pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    rows = (docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return dict.fromkeys(known, 0) | {r.word.encode(): r.n for r in rows}


class Matcher:
    """The templates, indexed by the words of their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[bytes, int], threshold: float = THRESHOLD):
        ranked = sorted(counts, key=lambda w: (counts[w], w))
        self.rank = {w: i for i, w in enumerate(ranked)}
        self.templates, self.index = [], {}
        for label, text in templates:
            words = sorted({self.rank[w] for w in plain_words(text.encode())})
            if not words:
                continue
            telling = frozenset(self.rank[w] for w in TELLING.intersection(plain_words(text.encode())))
            need = max(1, math.ceil(threshold * len(words) - 1e-9))
            for place, w in enumerate(words[:len(words) - need + 1]):
                self.index.setdefault(w, []).append((len(self.templates), place))
            self.templates.append((label, frozenset(words), telling, need, int(SLACK * len(plain_words(text.encode())))))
        self.rare = frozenset(ranked[w] for w in self.index)

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates that a window of the words contains, and the largest share of their words in one."""
        if self.rare.isdisjoint(words):
            return {}
        own = [(at, self.rank[w]) for at, w in enumerate(words) if w in self.rank]
        found: dict[str, float] = {}
        for i, (at, w) in enumerate(own):
            for t, place in self.index.get(w, ()):
                label, whole, telling, need, width = self.templates[t]
                # every window that holds this word lies within these places
                first, last = bisect_left(own, (at - width + 1,)), bisect_left(own, (at + width,), i)
                if last - first < need:
                    continue
                # as the first shared word, it bounds the overlap by what is left on either side
                later = [x for x in own[first:last] if x[1] >= w]
                if min(len({r for _, r in later}), len(whole) - place) >= need:
                    both = self._largest([x for x in later if x[1] in whole], telling, width)
                    if both >= need:
                        found[label] = max(found.get(label, 0.0), both / len(whole))
        return found

    @staticmethod
    def _largest(shared: list[tuple[int, int]], telling: frozenset[int], width: int) -> int:
        """The most distinct words in any window of ``width`` places that has all ``telling`` ones."""
        inside: Counter = Counter()
        most = start = 0
        for at, w in shared:
            inside[w] += 1
            while shared[start][0] <= at - width:
                gone = shared[start][1]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
                start += 1
            if len(inside) > most and telling <= inside.keys():
                most = len(inside)
        return most


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
         threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its licences.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often and where phrases stand;
    ``base_labels`` and ``labels``: those of phrases, and those of phrases and templates, distinct,
    sorted and joined by commas; ``score``: 1 for a phrase, else the largest share of a template
    found in a window.  Null and empty texts have no words and no labels.
    """
    matcher = Matcher(templates, word_order(docs, templates), threshold)
    patterns = [(re.compile(b"(?<= )" + re.escape(p.encode()) + b"(?= )"), label) for p, label in phrases.items()]

    def measure(texts: list) -> list:
        rows = []
        for text in texts:
            words = plain_words(text)
            spaced = b" %s " % b" ".join(words)
            starts, labels = [], set()
            for pattern, label in patterns:
                if places := [m.start() for m in pattern.finditer(spaced)]:
                    labels.add(label)
                    starts += places
            found = matcher.match(words)
            first, last = (spaced.count(b" ", 0, p) - 1 if starts else None for p in (
                (min(starts), max(starts)) if starts else (0, 0)))
            rows.append((len(words), len(starts), first, last, ",".join(sorted(labels)), ",".join(sorted(labels | set(found))),
                         1.0 if labels else max(found.values(), default=0.0)))
        return list(map(list, zip(*rows, strict=True)))

    return map_texts(docs, ["doc_id"], F.col("text").cast("binary"),
                     "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                     "labels string, score double", measure)
