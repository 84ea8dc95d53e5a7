"""Near copies by SimHash: 64-bit fingerprints that differ in few bits, found by segment chains.

A fingerprint has a bit set where over half of the text's shingle hashes have it set.  To find
fingerprints within three bits of each other without comparing all pairs, the 64 bits are cut
into a ring of four segments.  If two fingerprints differ in at most three bits, then from some
segment on the differences add up to at most 0, 1, 2 and 3 over one, two, three and four
segments.  So one segment is equal, and at least half of the next one is equal too: these 24
bits are the key under which candidates meet.  The rest of the chain is checked before the full
distance.

Buckets under one key stay small enough for a task: a larger one is dealt anew, by a further
part of its bits that must be equal.  Within a bucket only the links that hold it together are
returned, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.llm.components import connected_components
from triagelake.llm.text import map_texts, spaced_words, text_key
from triagelake.workspace import write_and_read

SHINGLE = 3
MAX_BITS = 3
SEED = 42
SEGMENT = 16
#: Fingerprints under one key that one task compares.
BUCKET = 20_000


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit fingerprint of a text; zero for one without words."""
    words = spaced_words(text)
    parts = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words] if words else []
    shingles = list(map(b" ".join, parts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 1 << 14):
        part = shingles[at:at + (1 << 14)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` of each document."""
    return map_texts(docs, ["doc_id", text_key(F.col("text")).alias("text_key")], F.col("text").cast("binary"),
                     "doc_id long, text_key long, fingerprint long",
                     lambda texts: [[fingerprint(t, shingle) for t in texts]])


def _parts(free: list[int]) -> list[list[int]]:
    """Bits in four parts of about the same size."""
    return [free[len(free) * k // 4:len(free) * (k + 1) // 4] for k in range(4)]


def _mask(bits: list[int]) -> int:
    return int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))


def _ways() -> list[list[int]]:
    """For each chain start and half of the following segment, the bits that are equal."""
    ring = [[(SEGMENT * s + b) % 64 for b in range(SEGMENT)] for s in range(5)]
    half = SEGMENT // 2
    return [ring[s] + ring[s + 1][h:h + half] for s in range(4) for h in (0, half)]


def _dealt(points: DataFrame, ways: list[list[int]], first: int) -> DataFrame:
    """A row for each point and way, numbered from ``first``, with the bits that must be equal."""
    return points.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(first + k).alias("way"), F.col("fingerprint").bitwiseAND(_mask(bits)).alias("key"))
        for k, bits in enumerate(ways)])).alias("x")).select("fingerprint", "x.*")


def buckets(points: DataFrame, most: int = BUCKET) -> DataFrame:
    """``fingerprint`` under each ``way`` and ``key``; two that are close share at least one.

    Buckets of over ``most`` fingerprints are dealt by a quarter of their free bits, of which
    three differing bits leave one equal.  After four such steps too few free bits remain for
    a large bucket.
    """
    ways, first, done, dealt = _ways(), 0, None, _dealt(points, _ways(), 0)
    for _ in range(4):
        large = dealt.groupBy("way", "key").count().where(F.col("count") > most).drop("count")
        if large.isEmpty():
            break
        large = write_and_read(large, "large_buckets")
        small = dealt.join(large, ["way", "key"], "left_anti").select("fingerprint", "way", "key")
        done = small if done is None else done.union(small)
        finer = [equal + part for equal in ways for part in _parts([b for b in range(64) if b not in equal])]
        masks = F.array(*[F.lit(_mask(bits)) for bits in finer])
        place = lambda k: 4 * (F.col("way") - first) + k
        again = dealt.join(large, ["way", "key"], "left_semi").select("fingerprint", F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(3)), lambda k: F.struct(
                (place(k) + (first + len(ways))).alias("way"), F.col("fingerprint").bitwiseAND(F.get(masks, place(k))).alias("key"))))
            .alias("x")).select("fingerprint", "x.*")
        ways, first, dealt = finer, first + len(ways), write_and_read(again, "finer_buckets")
    return dealt if done is None else done.union(dealt.select("fingerprint", "way", "key"))


def _chained(a: np.ndarray, b: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Which pairs are close: first by chains of segments, then by all bits."""
    differ = np.bitwise_count((a ^ b).view("<u2").reshape(-1, 4))
    sums = np.cumsum(np.concatenate([differ, differ[:, :3]], axis=1, dtype=np.int16), axis=1)
    sums = np.concatenate([np.zeros((len(sums), 1), np.int16), sums], axis=1)
    chain = np.zeros(len(a), bool)
    for s in range(4):
        chain |= np.all([sums[:, s + n] - sums[:, s] <= n * most // 4 for n in (1, 2, 3)], axis=0)
    return chain & (sums[:, 4] <= most)


def _links(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all close points of one bucket: each point leaves once it is reached."""
    left, found = points, []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            point, reached = reached[0], reached[1:]
            near = _chained(left, np.full(len(left), point, np.uint64))
            if near.any():
                found.append((np.full(near.sum(), point, np.uint64), left[near]))
                reached, left = np.concatenate([reached, left[near]]), left[~near]
    return found


def links(points: DataFrame, most: int = BUCKET) -> DataFrame:
    """Pairs ``a``, ``b`` of close fingerprints that connect every group of close ones."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, np.array([np.asarray(c, np.int64) for c in batch.columns])], axis=1)
            starts = np.flatnonzero(np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)) + 1
            whole = starts[-1] if len(starts) else 0  # the last bucket may go on in the next batch
            yield from in_buckets(rows[:, :whole])
            kept = rows[:, whole:]
        yield from in_buckets(kept)

    def in_buckets(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.concatenate([[0], np.flatnonzero(np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)) + 1, [rows.shape[1]]])
        values, sizes, found = rows[2].view(np.uint64), np.diff(edges), []
        for n in range(2, 9):  # small buckets of one size at once
            first = edges[:-1][sizes == n]
            for i in range(n):
                for j in range(i + 1, n):
                    a, b = values[first + i], values[first + j]
                    close = _chained(a, b)
                    found.append((a[close], b[close]))
        for k in np.flatnonzero(sizes > 8):
            found += _links(values[edges[k]:edges[k + 1]])
        if found:
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    dealt = buckets(points, most).select("way", "key", "fingerprint")
    return dealt.repartition("way", "key").sortWithinPartitions("way", "key").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``root``.

    Documents belong together if a chain of close fingerprints joins them; ``component_id`` is
    the smallest document id among them.  Where ids repeat or are null, components can share it;
    ``root``, the smallest fingerprint, always tells them apart.  Null and blank texts share fingerprint zero.  Repeated
    rows keep a row each.  Rows with a null id count as members, but give a component its id only
    when all are null, which leaves it null.
    """
    marked = write_and_read(fingerprints(docs, shingle), "fingerprints")
    classes = write_and_read(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_classes")
    roots = connected_components(links(classes.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(ids, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "root")
