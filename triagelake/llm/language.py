"""Tell a text's language by its nearest centroid.

A text is a vector of hashed three-byte sequences, weighted by TF-IDF and scaled to length one.
Each language has several centroids, found by clustering, since its texts come in several
kinds.  The language of the most similar centroid wins; a text that is far from all of them is
marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagelake.llm.text import LOWER, map_texts
from triagelake.operators.joins import sized_broadcast

SLOTS = 2048
CENTROIDS = 4
#: Texts per language that are clustered at most.
SAMPLE = 500
UNKNOWN = "und"
#: Lower-cases A-Z and blanks ASCII characters that aren't letters.
LETTERS = bytes(LOWER[c] if c > 127 or chr(c).isalpha() else 32 for c in range(256))


@dataclass
class Model:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    #: Least similarity of each centroid's language that isn't rejected.
    least: np.ndarray


def has_letter(text: bytes | None) -> bool:
    """Whether any character is a letter in any script."""
    if not text:
        return False
    return bool(text.translate(None, bytes(c for c in range(256) if not chr(c).isascii() or not chr(c).isalpha()))) or any(
        map(str.isalpha, text.decode("utf-8", "replace")))


def sequence_counts(text: bytes | None) -> np.ndarray:
    """How often each slot's three-byte sequences occur; words count once more for their ends."""
    letters = np.frombuffer(b" " + b" ".join((text or b"").translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    codes = (letters[:-2] * np.uint32(2654435761) ^ letters[1:-1] * np.uint32(2246822519) ^ letters[2:] * np.uint32(3266489917))
    return np.bincount((codes ^ codes >> np.uint32(15)) & np.uint32(SLOTS - 1), minlength=SLOTS)


def vectors(texts: list, idf: np.ndarray) -> np.ndarray:
    rows = np.log1p(np.array([sequence_counts(t) for t in texts], np.float32)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of unit vectors by cosine; starts from vectors far from each other."""
    chosen = [rows.mean(axis=0)]
    nearest = rows @ chosen[0]
    for _ in range(min(k, len(rows)) - 1):
        chosen.append(rows[nearest.argmin()])
        nearest = np.maximum(nearest, rows @ chosen[-1])
    centroids = np.array(chosen)
    for _ in range(rounds):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        of = (rows @ centroids.T).argmax(axis=1)
        centroids = np.array([rows[of == c].mean(axis=0) if (of == c).any() else centroids[c] for c in range(len(centroids))])
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame) -> Model | None:
    """Learn from ``text`` and ``lang``; None if no text has a language.

    Document frequencies cover all texts.  Centroids are those of up to ``SAMPLE`` texts per
    language, the same ones in each run.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")

    def frequencies(batches):
        total = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for text in batch.columns[0].to_pylist():
                total += np.append(sequence_counts(text) > 0, 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLOTS + 1), pa.int32()), pa.array(total)], names=["slot", "n"])

    counted = (labelled.select(F.col("text").cast("binary")).mapInArrow(frequencies, "slot int, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).collect())
    df = np.zeros(SLOTS + 1)
    for r in counted:
        df[r.slot] = r.n
    if not df[-1]:
        return None
    idf = np.log((1 + df[-1]) / (1 + df[:-1])).astype(np.float32) + 0.1
    # the texts with the smallest hashes: those below a bound that some more than enough texts pass are ranked
    hashed = labelled.select("lang", F.xxhash64("text").alias("hash"))
    texts = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    place = F.col("hash") / 2.0**64 + 0.5
    first = Window.partitionBy("lang").orderBy("hash")
    hashes = (hashed.join(sized_broadcast(texts), "lang").where(place * F.col("texts") <= 2 * SAMPLE).select("lang", "hash").distinct()
              .withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE).select("lang", "hash"))
    rows = (labelled.withColumn("hash", F.xxhash64("text")).join(F.broadcast(hashes), ["lang", "hash"])
            .select("lang", "hash", F.col("text").cast("binary").alias("text"))
            .groupBy("lang", "hash").agg(F.first("text").alias("text")).orderBy("lang", "hash").collect())
    languages, centroids, least = [], [], []
    for lang in sorted({r.lang for r in rows}):
        own = vectors([bytes(r.text) for r in rows if r.lang == lang], idf)
        if own.any():
            found = cluster(own, CENTROIDS)
            languages += [lang] * len(found)
            centroids.append(found)
            least += [float(np.quantile((own @ found.T).max(axis=1), 0.01)) * 0.5] * len(found)
    return Model(idf, languages, np.concatenate(centroids), np.array(least)) if languages else None


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each document.

    ``score`` is the cosine to the nearest centroid.  Texts that are null or have no letter are
    ``und`` with a score of zero, and so is every text if there is no model.  A rejected text
    still names its nearest language.
    """
    def measure(texts: list) -> list:
        known = [model is not None and has_letter(t) for t in texts]
        if not any(known):
            return [[UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        near = vectors(texts, model.idf) @ model.centroids.T
        best = near.argmax(axis=1)
        scores = np.clip(near.max(axis=1), 0, 1)
        return [[model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
                [float(s) if k else 0.0 for s, k in zip(scores, known, strict=True)],
                [not k or bool(s < model.least[b]) for s, b, k in zip(scores, best, known, strict=True)]]

    return map_texts(docs, ["doc_id"], F.col("text").cast("binary"),
                     "doc_id long, lang_pred string, score double, rejected boolean", measure)
