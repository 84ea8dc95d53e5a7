"""Sampled SentencePiece segmentations that decode to the very same text.

All ways to cut a text into pieces of a vocabulary form a lattice.  A forward pass sums the
weights of the ways that lead to each place, and a backward pass then draws one way, each with
its due probability.  Draws depend on the row's key and the place in the text alone, so that
every run and every retry gives the same pieces.

No piece holds a blank after another character, so a text falls into units, a word with the
blanks before it.  The lattices of all different units of some documents are built together, one
byte further at a time.  Characters that no piece covers are written as bytes.  Nothing is
normalised, so decoding is exact.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import count, pairwise

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.llm.text import map_texts

UNIT = re.compile(rb" *[^ \n]+| +|\n")
#: Bytes of text whose lattices are built together; a longer document stands alone.
TOGETHER = 2_000_000
#: As many units or fewer are taken one at a time, since arrays of them cost more than they save.
FEW = 8
#: Weight of a character written as bytes, below that of any piece.
AS_BYTES = 1e-5
MODEL_FILE = "piece_bpe_32k.model"


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Segmenter:
    """Samples segmentations of texts, given as UTF-8, by the vocabulary of a model."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of, self.byte_ids, ids = [b""] * len(pieces), np.zeros(256, np.int32), {}
        for i in range(len(pieces)):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                piece = piece.replace("▁", " ")
                if "\n" in piece or " " in piece.lstrip(" "):
                    raise ValueError(f"piece {i} goes over the end of a word")
                self.bytes_of[i] = piece.encode()
                ids[self.bytes_of[i]] = i
        # a state for each beginning of a piece; those that go on come first and have a row of next states
        going_on = sorted({piece[:n] for piece in ids for n in range(len(piece))})
        states = {piece: k for k, piece in enumerate(dict.fromkeys([*going_on, *ids]))}
        self.next_state = np.full((len(going_on), 256), -1, np.int32)
        self.piece_of = np.array([ids.get(piece, -1) for piece in states], np.int32)
        for piece, k in states.items():
            if piece:
                self.next_state[states[piece[:-1]], piece[-1]] = k
        self.reach = max(map(len, ids))

    def _edges(self, data: np.ndarray, left: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where each lattice edge starts, its length, piece and weight.

        ``left`` counts the bytes from each place to its unit's end, and ``first`` marks where units start.
        """
        starts = first | (data & 0xC0 != 0x80)
        character = np.cumsum(starts) - 1
        size, covered = np.bincount(character), np.zeros(character[-1] + 1, bool)
        at, state, found = np.arange(len(data)), np.zeros(len(data), np.int32), []
        for length in count(1):
            state = self.next_state[state, data[at + length - 1]]
            at, state = at[state >= 0], state[state >= 0]
            piece = self.piece_of[state]
            whole = piece >= 0
            found.append((at[whole], np.full(whole.sum(), length), piece[whole]))
            inside = character[found[-1][0]]
            covered[inside[size[inside] == length]] = True
            more = (state < len(self.next_state)) & (left[at] > length)
            at, state = at[more], state[more]
            if not len(at):
                break
        at, length, piece = map(np.concatenate, zip(*found, strict=True))
        # pieces are listed by falling frequency, which follows Zipf's law
        single = np.flatnonzero(~covered[character])
        return (np.concatenate([at, single]), np.concatenate([length, np.ones(len(single), np.int64)]),
                np.concatenate([piece, self.byte_ids[data[single]]]),
                np.concatenate([1 / (piece + 10), np.where(starts[single], AS_BYTES, 1.0)]))

    def _lattices(self, units: list[bytes]) -> tuple[np.ndarray, ...]:
        """The last node of each unit's lattice, each node's first edge, and each edge's share, source and piece.

        ``units`` come longest first.  Node 0 starts every unit; then come the nodes after the
        first byte of each unit, after the second byte, and so on.  The share of an edge is its
        probability among those that end at the same node.
        """
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        data, unit = np.frombuffer(b"".join(units), np.uint8), np.repeat(np.arange(len(units)), sizes)
        place = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[unit]
        going_on = np.bincount(place)
        base = np.concatenate([[1], 1 + np.cumsum(going_on)])
        node = base[place] + unit
        at, length, piece, weight = self._edges(data, sizes[unit] - place, place == 0)
        target, source = node[at + length - 1], np.where(place[at] > 0, node[at - 1], 0)
        # the longest piece first, which is most often the one drawn
        order = np.argsort(target * (self.reach + 1) - length, kind="stable")
        target, source, piece, weight = target[order], source[order], piece[order], weight[order]
        ways, share = np.zeros(len(data) + 1), np.empty(len(target))
        ways[0] = 1.0
        few = max(self.reach, int(np.searchsorted(-going_on, -FEW)))
        for k, (a, b) in enumerate(pairwise(np.searchsorted(target, base[:few + 1]).tolist())):
            to, way = target[a:b] - base[k], ways[source[a:b]] * weight[a:b]
            total = np.bincount(to, way, going_on[k])
            share[a:b], ways[base[k]:base[k + 1]] = way / total[to], total
            if k >= self.reach and k % 8 == 0:  # keep very long units within the range of numbers
                recent = base[k - self.reach + 1:k + 1, None] + np.arange(going_on[k])
                ways[recent] /= ways[recent].max(axis=0)
        if few < len(going_on):
            self._go_on(ways, share, target, source, weight, base.tolist(), few)
        share[np.flatnonzero(np.diff(target, append=-1))] = 2.0  # the last edge takes what is left
        return base[sizes - 1] + np.arange(len(units)), np.searchsorted(target, np.arange(len(data) + 1)), share, source, piece

    def _go_on(self, ways: np.ndarray, share: np.ndarray, target: np.ndarray, source: np.ndarray, weight: np.ndarray,
               base: list[int], step: int) -> None:
        """Fills in the shares of all edges from ``step`` on, a node at a time."""
        first = int(np.searchsorted(target, base[step]))
        targets, sources, weights = (x[first:].tolist() for x in (target, source, weight))
        way, shares, at = ways.tolist(), [], 0
        while at < len(targets):
            node, own = targets[at], []
            while at < len(targets) and targets[at] == node:
                own.append(way[sources[at]] * weights[at])
                at += 1
            total = sum(own)
            if total < 1e-150:  # keep within the range of numbers all that later nodes of the unit can start from
                while base[step + 1] <= node:
                    step += 1
                for back in range(1, self.reach + 1):
                    way[base[step - back] + node - base[step]] *= 1e150
                total, own = total * 1e150, [w * 1e150 for w in own]
            way[node] = total
            shares += [w / total for w in own]
        share[first:] = shares

    def _sample(self, texts: list[bytes], keys: list[int]) -> list[np.ndarray]:
        split = list(map(UNIT.findall, texts))
        numbers = np.fromiter(map(len, split), np.int64, len(split))
        units = [u for x in split for u in x]
        if not units:
            return [np.zeros(0, np.int32)] * len(texts)
        different = sorted(set(units), key=len, reverse=True)
        index = dict(zip(different, range(len(different)), strict=True))
        last, first, share, source, piece = self._lattices(different)
        node = last[np.fromiter(map(index.__getitem__, units), np.int64, len(units))]
        place = np.arange(len(units)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
        key = np.repeat(np.array([k % (1 << 64) for k in keys], np.uint64), numbers)
        unit, steps, sizes = np.arange(len(units)), [], np.zeros(len(units), np.int64)
        while len(unit) > FEW:
            edge, draw = first[node], _uniform(key[unit], place[unit], np.uint64(len(steps)))
            on = np.flatnonzero(share[edge] <= draw)
            while len(on):
                draw[on] -= share[edge[on]]
                edge[on] += 1
                on = on[share[edge[on]] <= draw[on]]
            steps.append((unit, piece[edge]))
            sizes[unit] += 1
            node = source[edge]
            unit, node = unit[node > 0], node[node > 0]
        rest = [(u, _walk(int(n), first, share, source, piece, key[u], place[u], len(steps))) for u, n in zip(unit, node, strict=True)]
        for u, drawn in rest:
            sizes[u] += len(drawn)
        ends = np.cumsum(sizes)
        ids = np.empty(ends[-1], np.int32)
        for back, (unit, drawn) in enumerate(steps, 1):
            ids[ends[unit] - back] = drawn
        for u, drawn in rest:
            ids[ends[u] - len(steps) - len(drawn):ends[u] - len(steps)] = drawn[::-1]
        return np.split(ids, np.concatenate([[0], ends])[np.cumsum(numbers)[:-1]])

    def sample(self, texts: list[bytes | None], keys: list[int]) -> list[np.ndarray]:
        """For each text the ids of one segmentation, drawn by its key; none for a null."""
        texts = [t or b"" for t in texts]
        group = np.cumsum([len(t) for t in texts]) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        return [ids for a, b in pairwise(cuts) for ids in self._sample(texts[a:b], keys[a:b])]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a segmentation."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def _walk(node: int, first: np.ndarray, share: np.ndarray, source: np.ndarray, piece: np.ndarray, key: np.uint64, unit: int,
          step: int) -> list[int]:
    """The pieces drawn for one unit from ``node`` back to its start; ``step`` have been drawn before."""
    found: list[int] = []
    while node > 0:
        for draw in _uniform(key, np.int64(unit), np.arange(step, step + 1024, dtype=np.uint64)).tolist():
            edge = int(first[node])
            while (own := share[edge]) <= draw:
                draw -= own
                edge += 1
            found.append(int(piece[edge]))
            node = int(source[edge])
            if node == 0:
                break
        step += 1024
    return found


def _uniform(key: np.ndarray, unit: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Numbers from 0 to below 1 that depend on the row, the unit and the step alone."""
    x = np.atleast_1d(unit.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + key + np.atleast_1d(step) * np.uint64(0xD1B54A32D192ED03)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(14)) * 2.0**-50


_open: dict[int, Segmenter] = {}


def segment(docs: DataFrame, model: str, keep: list[Column | str], seed: int = 0, digest: bool = False) -> DataFrame:
    """The ``keep`` columns, ``n_pieces``, then ``pieces``; or ``pieces_sha256`` and ``lossless`` with ``digest``.

    ``model`` is the path of a SentencePiece model whose ids follow frequency.  Draws are seeded
    by ``doc_id`` and ``seed``, so repeated rows get the same pieces; a null id is a key of its
    own.  Null and empty texts have no pieces.  ``lossless`` tells whether decoding gives the
    text, with a null as an empty one.
    """
    with open(model, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def measure(rows: list) -> list:
        if id(content) not in _open:
            _open[id(content)] = Segmenter(content.value)
        segmenter = _open[id(content)]
        ids = segmenter.sample([r["text"] for r in rows], [r["key"] for r in rows])
        if not digest:
            return [[len(x) for x in ids], ids]
        return [[len(x) for x in ids], [hashlib.sha256(x.astype("<i4").tobytes()).hexdigest() for x in ids],
                [segmenter.decode(x) == (r["text"] or b"") for x, r in zip(ids, rows, strict=True)]]

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))
    return map_texts(docs, keep, F.struct(F.col("text").cast("binary").alias("text"), key.alias("key")), f"{kept}, n_pieces long, " + (
        "pieces_sha256 string, lossless boolean" if digest else "pieces array<int>"), measure)
