"""Find benchmark passages in a corpus by winnowing.

Of every window of consecutive word runs the smallest hash is kept as a fingerprint.  Equal
passages keep equal fingerprints, so any shared span of ``WINDOW`` words has one in common.
Fingerprints of documents are joined with those of benchmark items, and each hit is extended
word by word, so hash collisions never count.  Items shorter than a window are looked up whole.

Documents hold many more fingerprints than benchmarks do.  A bitmap of fixed size tells which
of them can occur in the benchmark at all, and only those leave the pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.llm.text import map_texts, plain_words, text_key, word_hashes
from triagelake.workspace import write_and_read

WINDOW = 10
RUN = 5
BITMAP_BITS = 22
FACTOR = np.uint64(0x9E3779B97F4A7C15)

SEEDS = "array<struct<hash:long,length:int,at:int,before:string,run:string,after:string>>"


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length):
        total = (total ^ hashes[i:i + len(total)]) * FACTOR
        total ^= total >> np.uint64(29)
    return total


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places that hold the smallest hash of some window of ``window`` neighbours; ties all count."""
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    least = np.min(np.lib.stride_tricks.sliding_window_view(hashes, window), axis=1)
    kept = np.zeros(len(hashes), bool)
    for i in range(window):
        kept[i:i + n] |= hashes[i:i + n] == least
    return np.flatnonzero(kept)


def _seed(words: list[bytes], hashes: np.ndarray, length: int, at: int) -> dict:
    """A run with the words around it that a window may reach.

    Whole items are marked by ``WINDOW`` more than their length and have no surroundings.
    """
    size, reach = (length, WINDOW - length) if length == RUN else (length - WINDOW, 0)
    join = lambda part: b" ".join(part).decode("utf-8", "replace")
    return {"hash": int(hashes[at].astype(np.int64)), "length": length, "at": int(at),
            "before": join(words[max(0, at - reach):at]), "run": join(words[at:at + size]),
            "after": join(words[at + size:at + size + reach])}


def item_seeds(benchmark: DataFrame) -> DataFrame:
    """``item_id`` and a seed for each fingerprint of each benchmark item."""
    def seeds(texts: list) -> list:
        found = []
        for text in texts:
            words = plain_words(text)
            whole = 0 < len(words) < WINDOW
            length = len(words) + WINDOW if whole else RUN
            hashes = run_hashes(word_hashes(words), len(words) if whole else RUN)
            places = [0] if whole else winnow(hashes, WINDOW - RUN + 1)
            found.append([_seed(words, hashes, length, p) for p in places] if words else [])
        return [found]

    items = map_texts(benchmark, ["item_id"], F.col("text").cast("binary"), f"item_id long, seeds {SEEDS}", seeds)
    return write_and_read(items.select("item_id", F.explode("seeds").alias("seed")).select("item_id", "seed.*"), "benchmark_seeds")


def document_seeds(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words`` and the seeds that can occur in an item, for each document."""
    mask = (1 << BITMAP_BITS) - 1
    slots = np.zeros(1 << BITMAP_BITS, bool)
    slots[[r[0] for r in items.select(F.col("hash").bitwiseAND(mask)).distinct().collect()]] = True
    bitmap = docs.sparkSession.sparkContext.broadcast(np.packbits(slots))
    lengths = sorted(r[0] - WINDOW for r in items.where(F.col("length") > WINDOW).select("length").distinct().collect())

    def possible(hashes: np.ndarray) -> np.ndarray:
        slot = (hashes & np.uint64(mask)).astype(np.int64)
        return (bitmap.value[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)

    def seeds(texts: list) -> list:
        counts, found = [], []
        for text in texts:
            words = plain_words(text)
            by_word = word_hashes(words)
            runs = run_hashes(by_word, RUN)
            places = winnow(runs, WINDOW - RUN + 1)
            own = [_seed(words, runs, RUN, p) for p in places[possible(runs[places])]]
            for n in lengths:
                whole = run_hashes(by_word, n)
                own += [_seed(words, whole, n + WINDOW, p) for p in np.flatnonzero(possible(whole))]
            counts.append(len(words))
            found.append(own)
        return [counts, found]

    return map_texts(docs, ["doc_id", text_key(F.col("text")).alias("text_key")], F.col("text").cast("binary"),
                     f"doc_id long, text_key long, n_words long, seeds {SEEDS}", seeds)


def _extend(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each hit as the span of words that the document shares with the item."""
    for batch in rows:
        spans = []
        for r in batch.to_pylist():
            left = right = 0
            before, after = r.pop("before").split(" "), r.pop("after").split(" ")
            own_before, own_after = r.pop("item_before").split(" "), r.pop("item_after").split(" ")
            while left < min(len(before), len(own_before)) and before[-1 - left] == own_before[-1 - left] != "":
                left += 1
            while right < min(len(after), len(own_after)) and after[right] == own_after[right] != "":
                right += 1
            length = r.pop("length")
            at = r.pop("at")
            whole = length > WINDOW
            if whole or left + length + right >= WINDOW:
                spans.append(r | {"start": at - left, "end": at + (length - WINDOW if whole else length + right)})
        yield pa.RecordBatch.from_pylist(spans, schema=HITS)


HITS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any shared window, ``items`` holds the sorted ids, as text,
    of the items that share one.  Null texts have no words and no hits; items without words never
    occur.  Repeated documents and repeated items are all found.  An item with a null id counts
    for ``n_hit`` but isn't listed.
    """
    items = item_seeds(benchmark)
    marked = write_and_read(document_seeds(docs, items), "document_seeds")
    seeds = marked.select("doc_id", "text_key", F.explode("seeds").alias("s")).select("doc_id", "text_key", "s.*").distinct()
    others = items.select("item_id", "hash", "length", "run", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    hits = (seeds.join(others, ["hash", "length", "run"])
            .select("doc_id", "text_key", "item_id", "length", "at", "before", "after", "item_before", "item_after")
            .mapInArrow(_extend, "doc_id long, text_key long, item_id long, start int, end int"))
    hits = write_and_read(hits, "benchmark_hits")
    words = (hits.select("doc_id", "text_key", "start", "end").distinct()
             .select("doc_id", "text_key", F.explode(F.sequence("start", F.col("end") - 1)).alias("word")).distinct()
             .groupBy("doc_id", "text_key").agg(F.count("*").alias("n_hit")))
    found = hits.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    per_text = words.alias("w").join(found.alias("f"), F.col("w.doc_id").eqNullSafe(F.col("f.doc_id")) & (
        F.col("w.text_key") == F.col("f.text_key"))).select("w.*", "f.items").alias("h")
    base = marked.select("doc_id", "text_key", "n_words").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_key") == F.col("h.text_key"))
    return base.join(per_text, same, "left").select(
        "d.*", F.coalesce("h.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items"))
