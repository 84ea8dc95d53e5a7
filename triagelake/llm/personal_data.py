"""Find and mask personal data: fixed patterns, and a character tagger for other ways of writing it.

The tagger learns from spans that the patterns find in the corpus, also written with other
separators.  It reads overlapping windows; a place's scores are averaged over its windows and
the tags of the whole stretch are then decoded at once.  Each kind of data holds a digit or an @,
so stretches without either are never read.  Only an e-mail address can lack both, with its @
written "(at)" or "[at]"; a rule finds these, whatever the tagger learned.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelake.llm.tagger import PADDING, Tagger, classes
from triagelake.llm.text import map_texts

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STRIDE, REACH = 64, 32, 20
#: Labelled windows to learn from at most.
LABELLED_WINDOWS = 4_000

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNS = re.compile(r"[0-9@]")
WRITTEN_AT = re.compile(r"[(\[](?:(?<=\()at\)|(?<=\[)at\])", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * int(d) - 9 * (d > "4") if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a span can be what it looks like."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        numbers = [n.lstrip("0") for n in re.findall("[0-9]+", text)]
        return len(numbers) == 4 and all(len(n) <= 3 and int(n or 0) <= 255 for n in numbers)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return True


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, from each @ outwards, so that long runs of letters cost no more."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - (len(before) - len(before.rstrip(LOCAL)))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    return found


def written_emails(text: str) -> list[tuple[str, int, int]]:
    """Leftmost addresses with "(at)" or "[at]" for the @, with or without a space on either side."""
    found, done = [], 0
    for m in WRITTEN_AT.finditer(text):
        before = text[done:m.start()].removesuffix(" ")
        start, end = done + len(before.rstrip(LOCAL)), done + len(before)
        domain = DOMAIN.match(text, m.end() + text.startswith(" ", m.end()))
        right = start < end and domain and re.search("[A-Za-z]", domain[0].rpartition(".")[2])  # no price or other number
        if right:
            found.append(("email", start, domain.end()))
        done = domain.end() if right else m.end()
    return found


def patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans that the fixed patterns find: kind, start and end, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text around digits and @."""
    found: list[tuple[int, int]] = []
    for m in SIGNS.finditer(text):
        start, end = max(0, m.start() - REACH), min(len(text), m.end() + REACH)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def _other_writing(kind: str, text: str, r: random.Random) -> str:
    """A span as people also write it, unlike the patterns expect."""
    if kind == "email":
        return text.replace("@", r.choice([" @ ", " (at) ", "[at]"]))
    if kind == "card":
        digits = re.sub("[^0-9]", "", text)
        return r.choice(["/", ".", "_"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "phone":
        return r.choice([text[1:], text.replace("+", "00"), re.sub("[^0-9]+", ".", text).strip("."), re.sub("[^0-9]+", "/", text).strip("/")])
    return text.replace(".", r.choice([" . ", "[.]"]))


def labelled_windows(docs: DataFrame) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Parts of texts with their spans: up to ``LABELLED_WINDOWS``, the same ones in each run."""
    def cut(batches):
        for batch in batches:
            parts = []
            for text in batch.columns[0].to_pylist():
                spans = patterns(text)
                for start, end in _stretches(text):
                    while start < end:
                        stop = min(end, start + WINDOW)
                        # a window ends before a span that it can't hold whole, unless the span is longer than a window
                        stop = min((a for _, a, b in spans if start < a < stop < b), default=stop)
                        inside = [f"{k}:{a - start}:{b - start}" for k, a, b in spans if start <= a and b <= stop]
                        parts.append({"part": text[start:stop], "spans": inside})
                        start = stop
            yield pa.RecordBatch.from_pylist(parts, schema=pa.schema([("part", pa.string()), ("spans", pa.list_(pa.string()))]))

    rows = (docs.where(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(cut, "part string, spans array<string>")
            .groupBy("part").agg(F.first("spans").alias("spans")).orderBy(F.xxhash64("part"), "part").limit(LABELLED_WINDOWS).collect())
    return [(r.part, [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in r.spans)]) for r in rows]


def fit(windows: list[tuple[str, list[tuple[str, int, int]]]], steps: int = 500) -> Tagger | None:
    """A tagger for labelled parts of texts; None if there is no span to learn from."""
    if not any(spans for _, spans in windows):
        return None
    r, rows, tags = random.Random(5), [], []
    for text, spans in windows:
        for other in (False, True) if spans else (False,):
            written, marks, done = "", [], 0
            for kind, start, end in sorted(spans, key=lambda s: s[1]):
                if start < done:
                    continue
                span = _other_writing(kind, text[start:end], r) if other else text[start:end]
                written += text[done:start]
                marks.append((len(written), len(written) + len(span), KINDS.index(kind) + 1))
                written, done = written + span, end
            written += text[done:]
            row, tag = np.full(WINDOW, PADDING), np.zeros(WINDOW, np.int64)
            row[:len(written)] = classes(written)[:WINDOW]
            for start, end, kind in marks:
                tag[start:end] = kind
            rows.append(row)
            tags.append(tag)
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(np.array(rows), np.array(tags), steps)
    return tagger


def tagged(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Valid spans that the tagger finds in each text."""
    places, rows = [], []
    for k, text in enumerate(texts):
        for start, end in _stretches(text):
            codes = classes(text[start:end])
            for at in range(0, max(1, len(codes) - WINDOW + STRIDE), STRIDE):
                row = np.full(WINDOW, PADDING)
                row[:len(codes) - at] = codes[at:at + WINDOW]
                rows.append(row)
                places.append((k, start, end, at))
    scores = [s for i in range(0, len(rows), 1024) for s in tagger.scores(np.array(rows[i:i + 1024]))]
    sums: dict = {}
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None]  # the middle of a window knows most
    for (k, start, end, at), s in zip(places, scores, strict=True):
        total = sums.setdefault((k, start, end), np.zeros((end - start, len(KINDS) + 2)))
        n = min(WINDOW, end - start - at)
        total[at:at + n, :-1] += (s * weight)[:n]
        total[at:at + n, -1:] += weight[:n]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (k, start, _), total in sums.items():
        tags = tagger.decode(total[:, :-1] / total[:, -1:])
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if tags[a]:
                kind, part = KINDS[tags[a] - 1], texts[k][start + a:start + b]
                left = len(part) - len(part.lstrip(" ,;:"))
                part = part.strip(" ,;:")
                if SIGNS.search(part) and valid(kind, part):
                    found[k].append((kind, int(start + a + left), int(start + a + left + len(part))))
    return found


def _apart(spans: list[tuple[str, int, int]], others: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The spans that overlap none of the others."""
    return [s for s in spans if all(s[2] <= o[1] or s[1] >= o[2] for o in others)]


def find(texts: list[str | None], tagger: Tagger | None) -> list[tuple[list, list]]:
    """For each text the spans of the patterns, and further ones that overlap none of them.

    Those are addresses with a written @, and what the tagger finds besides.
    """
    whole = [t or "" for t in texts]
    more = tagged(whole, tagger) if tagger else [[] for _ in texts]
    result = []
    for text, own in zip(whole, more, strict=True):
        base = patterns(text)
        written = _apart(written_emails(text), base)
        result.append((base, written + _apart(own, base + written)))
    return result


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with the kind of data in place of each span; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def spans(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id`` and the spans of each document as ``kind:start:end``: ``base``, and ``added`` in other writing.

    Places count characters from 0 and the end is exclusive.  Null and empty texts have none.
    """
    def measure(texts: list) -> list:
        found = find(texts, tagger)
        return [[[f"{k}:{a}:{b}" for k, a, b in part] for part in column] for column in zip(*found, strict=True)]

    return map_texts(docs, ["doc_id"], F.col("text"), "doc_id long, base array<string>, added array<string>", measure)


def mask(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The documents, all columns kept, with personal data masked in ``text``; nulls stay null."""
    others = [f for f in docs.schema if f.name != "text"]

    def measure(texts: list) -> list:
        return [[None if t is None else masked(t, base + added) for t, (base, added) in zip(texts, find(texts, tagger), strict=True)]]

    schema = T.StructType([*others, T.StructField("text", T.StringType())])
    return map_texts(docs, [F.col(f"`{f.name}`") for f in others], F.col("text"), schema, measure).select(
        *[f"`{c}`" for c in docs.columns])
