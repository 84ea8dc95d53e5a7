"""Score documents for toxicity: misspelled lexicon terms, weighed by what stands around them.

The lexicon is a trie.  A word is read through all terms' Levenshtein automata at once: a state
is the set of trie nodes that are still within the allowed edits, so the words of a corpus are
matched in one step per letter, whatever the number of terms.  Steps are worked out when first
needed and kept.

A term counts by its context.  Quotation marks and words of reporting around it speak for a
quotation, words that address somebody speak for abuse.  The weights are fitted by logistic
regression on labelled documents.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagelake.llm.text import map_texts, plain_words, text_key

#: Labelled documents to learn from at most; a word's documents are marked in a bitmap, which holds 32,768.
LABELLED_DOCUMENTS = 20_000
#: Terms that are known beforehand; others come from labelled documents.
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
REPORTING = [b"said", b"says", b"called", b"wrote", b"word", b"term", b"quote", b"quoted", b"means"]
ADDRESS = [b"you", b"your", b"youre", b"u", b"ur"]
CONTEXT = 5
#: Words, blank lines, and quotation marks; an apostrophe within a word is neither an opening nor a closing one.
TOKENS = re.compile(rb"""[0-9A-Za-z\x80-\xff]+|(?P<opens>(?<![^\s(\[{,:-])["'](?=\S))|["'](?![0-9A-Za-z\x80-\xff])|\n\s*\n""")
MIN_SUPPORT = 3
#: Terms to learn at most; of more, those that mark the most toxic documents not yet marked are kept.
LEARNED_TERMS = 400


class Lexicon:
    """Finds the words within one edit of any term; short terms must match exactly.

    Two swapped neighbouring letters are one edit.  A state's nodes come with the letter that must
    follow to complete a swap, or with ``ANY``.
    """

    ANY = -1

    def __init__(self, terms: list[str], edits: int = 1, exact_below: int = 5):
        self.children, self.ends = [{}], [None]
        for term in sorted({t.encode() for t in terms if t}):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = term
        self.edits, self.exact_below = edits, exact_below
        self.steps: dict = {}
        self.start = self._closed({(0, self.ANY): 0})

    def _closed(self, nodes: dict[tuple[int, int], int]) -> tuple:
        """Trie nodes with their fewest edits, and those reached by leaving letters of a term out."""
        waiting = list(nodes.items())
        while waiting:
            (node, due), edits = waiting.pop()
            if due == self.ANY and edits < self.edits and edits == nodes[node, due]:
                for child in self.children[node].values():
                    if edits + 1 < nodes.get((child, due), self.edits + 1):
                        nodes[child, due] = edits + 1
                        waiting.append(((child, due), edits + 1))
        return tuple(sorted(nodes.items()))

    def _step(self, state: tuple, letter: int) -> tuple:
        nodes: dict[tuple[int, int], int] = {}
        for (node, due), edits in state:
            if due != self.ANY:
                reached = [((node, self.ANY), edits)] if due == letter else []
            else:
                reached = [((node, due), edits + 1)] + [((c, due), edits + (x != letter)) for x, c in self.children[node].items()]
                reached += [((self.children[c][letter], x), edits + 1) for x, c in self.children[node].items()
                            if x != letter and letter in self.children[c]]
            for to, cost in reached:
                if cost <= self.edits and cost < nodes.get(to, self.edits + 1):
                    nodes[to] = cost
        return self._closed(nodes)

    def find(self, word: bytes) -> int | None:
        """Edits to the nearest term, or None."""
        state, steps = self.start, self.steps
        for letter in word:
            key = (state, letter)
            state = steps.get(key)
            if state is None:
                state = steps[key] = self._step(*key)
            if not state:
                return None
        return min((edits for (node, due), edits in state if due == self.ANY and (term := self.ends[node]) and (
            edits == 0 or len(term) >= self.exact_below)), default=None)


def _quoted(text: bytes) -> set[int]:
    """Numbers of the words between an opening quotation mark and the closing one of its paragraph."""
    opened: dict[bytes, int] = {}
    found: set[int] = set()
    at = 0
    for m in TOKENS.finditer(text):
        token = m[0]
        if token[0] == 10:
            opened.clear()
        elif m["opens"]:
            opened[token] = at
        elif token not in (b'"', b"'"):
            at += 1
        elif token in opened:
            found.update(range(opened.pop(token), at))
    return found


def _features(text: bytes | None, lexicon: Lexicon, seen: dict) -> list[float]:
    """Exact terms, misspelled terms, quoted terms, terms at somebody, and terms per word."""
    words = plain_words(text)
    found: dict[bytes, int] = {}  # not looked up in ``seen`` again, which may be emptied meanwhile
    for word in set(words):
        if word not in seen:
            if len(seen) > 500_000:
                seen.clear()
            seen[word] = lexicon.find(word)
        if seen[word] is not None:
            found[word] = seen[word]
    if not found:
        return [0.0] * 5
    totals = np.zeros(4)
    in_marks = _quoted(text) if b'"' in text or b"'" in text else set()
    for at, word in enumerate(words):
        if word in found:
            around = words[max(0, at - CONTEXT):at + CONTEXT + 1]
            quoted = at in in_marks or any(w in around for w in REPORTING)
            totals += [found[word] == 0, found[word] > 0, quoted, any(w in around for w in ADDRESS)]
    return [*np.log1p(totals), float(np.log1p(100 * totals[:2].sum() / len(words)))]


def learn_terms(docs: DataFrame, labels: DataFrame, known: list[str] = INSULTS, most: int = LEARNED_TERMS) -> list[str]:
    """The known terms and those that tell toxic documents from others in the labelled ones.

    A term must stand in at least ``MIN_SUPPORT`` toxic documents and in next to no others.  A
    document counts half as much for each term chosen from it, so a group of copies can't fill
    the lexicon with its own words.  Beyond ``most`` terms, and beyond the 20 times as many candidates
    that stand in the most toxic texts, rarer ones are left out.  Of each candidate, only a bitmap
    of 4 kB leaves the tasks.  ``labels`` has each document once.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    labelled = docs.join(F.broadcast(labels), "doc_id").select("doc_id", "toxic", "text")
    held = labelled.select("doc_id", "toxic", F.explode(words).alias("word"))
    texts = labelled.groupBy(text_key(F.col("text")), "toxic").agg(F.count("*").alias("n"), F.first("text").alias("text"))
    counts = texts.select("toxic", "n", F.explode(words).alias("word")).where("length(word) >= 4").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum("n").alias("all"),
        F.count_if(F.col("toxic") == 1).alias("texts"))
    telling = counts.where((F.col("toxic") >= MIN_SUPPORT) & (F.col("toxic") >= 0.95 * F.col("all")))
    telling = telling.orderBy(F.desc("texts"), F.desc("toxic"), "word").limit(20 * most)
    place = F.row_number().over(Window.orderBy("doc_id")) - 1  # of at most LABELLED_DOCUMENTS rows
    places = labels.where("toxic = 1").select("doc_id", place.cast("long").alias("place"))
    marked = (held.where("toxic = 1").join(F.broadcast(telling.select("word")), "word").join(F.broadcast(places), "doc_id")
              .groupBy("word").agg(F.bitmap_construct_agg("place").alias("marks")).orderBy(F.desc("word")).collect())
    marks = [np.frombuffer(r.marks, np.uint8) for r in marked]
    votes = np.ones(8 * len(marks[0]) if marks else 0)
    gain = lambda i: float(votes[np.unpackbits(marks[i]).view(bool)].sum())
    # gains only fall, so a word whose gain still is what it was when last worked out is the best one
    waiting = [(-gain(i), i) for i in range(len(marks))]
    heapify(waiting)
    terms: list[str] = []
    while waiting and len(terms) < most:
        before, i = heappop(waiting)
        now = gain(i)
        if now < MIN_SUPPORT - 1:
            continue
        if now < -before:
            heappush(waiting, (-now, i))
        else:
            terms.append(marked[i].word)
            votes[np.unpackbits(marks[i]).view(bool)] /= 2
    return sorted({*known, *terms})


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[float]]:
    """The lexicon and the weights of a document's features, the constant first.

    ``labels`` has ``doc_id`` and ``toxic``; of more than ``LABELLED_DOCUMENTS`` rows the same
    ones are used in each run.  A document with several labels is toxic if one of them says so.  Without labels a document with any term counts as toxic.
    """
    docs = docs.select("doc_id", "text")
    some = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS))
    terms = learn_terms(docs, some)
    rows = features(docs.join(F.broadcast(some), "doc_id"), terms, ["doc_id", "toxic"]).select("toxic", "features").collect()
    x = np.array([[1.0, *r.features] for r in rows]).reshape(-1, 6)
    y = np.array([r.toxic for r in rows], float)
    weights = np.array([-3.0, 4.0, 0.5, -0.5, 0.5, 0.5])
    if len(set(y)) == 2:
        prior, precision = weights.copy(), np.full(6, 0.5)
        for _ in range(25):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - y) + precision * (weights - prior)
            weights = weights - np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(precision), slope)
    return terms, weights.tolist()


def features(docs: DataFrame, terms: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the features of each document."""
    lexicon, seen = Lexicon(terms), {}
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return map_texts(docs, keep, F.col("text").cast("binary"), f"{kept}, features array<double>",
                     lambda texts: [[_features(t, lexicon, seen) for t in texts]])


def score(docs: DataFrame, terms: list[str], weights: list[float]) -> DataFrame:
    """``doc_id`` and ``score`` of each document, from 0 to 1, higher where it is likelier toxic.

    Null and empty texts hold no term and get the lowest score.  Repeated rows get equal scores.
    """
    total = F.lit(weights[0])
    for i, w in enumerate(weights[1:]):
        total = total + F.lit(w) * F.get("features", F.lit(i))
    return features(docs, terms, ["doc_id"]).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
