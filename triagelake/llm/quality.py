"""Keep documents that read like trusted text, by a hashed n-gram log-likelihood ratio.

Single words and word pairs are hashed into a fixed number of buckets.  Two multinomials are
counted over the buckets: the trusted documents, and the whole corpus.  A document's score is
the mean log ratio of the two over its n-grams; dividing by their number makes long and short
documents comparable.  Documents below the score that best parts labelled good documents from
bad ones go, and so do those that fail the plain rules (too short, or mostly repeated three-word
runs).

Everything is DataFrame functions, and each text is measured within its own row, so that the
only shuffle is that of the bucket counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.operators.joins import sized_broadcast

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
#: The least score is never below this one, which also holds where no labels are known.
MIN_SCORE = -0.25
#: A good document lost counts as much as so many bad ones kept.
LOSS = 50
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _spaced(text: str) -> Column:
    """The text with every kind of white space as a blank; empty for a null."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", F.coalesce(F.col(text), F.lit("")))


def _fixed(value: Column) -> Column:
    """The value, computed once per row.

    Spark would otherwise move filters on later columns below this step, and work the value out
    anew for each element of an array.  It leaves expressions with a row number where they are;
    the number is never negative.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def _hashes(text: str) -> Column:
    """A hash for each word."""
    return _fixed(F.transform(F.array_remove(F.split(_spaced(text), " "), ""), lambda w: F.xxhash64(w)))


def _grams(hashes: str) -> Column:
    """The buckets of all words, then of all pairs of neighbouring words."""
    pairs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
                        lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + 1)))
    return F.transform(F.concat(F.col(hashes), pairs), lambda h: F.shiftrightunsigned(h, 64 - BUCKET_BITS).cast("int"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()


def fit_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """The log ratio of each bucket: trusted documents against the whole corpus.

    The trusted side is smoothed towards the corpus by one count per bucket, so a bucket that
    it has hardly seen weighs about nothing.  Without trusted documents all weights are zero.
    """
    marked = (docs.select("doc_id", "text").join(sized_broadcast(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
              .select("trusted", _hashes("text").alias("hashes")))
    counts = (marked.select("trusted", _grams("hashes").alias("grams"))
              .select("trusted", F.explode_outer("grams").alias("bucket")).where("bucket is not null")
              .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted")).collect())
    corpus, chosen = sum(r.corpus for r in counts), sum(r.trusted for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts:
        share = r.corpus / corpus
        weights[r.bucket] = math.log((r.trusted + BUCKETS * share) / (chosen + BUCKETS) / share)
    return weights


def least_score(scored: DataFrame) -> float:
    """The score below which documents go, chosen by the labelled documents ``scored``: ``good`` and ``score``.

    Of cuts that part them equally well the lowest is taken, which keeps most.
    """
    steps = (scored.groupBy(F.floor(F.col("score") * 1000).alias("step"))
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("step").collect())
    best = gain = 0
    cut = MIN_SCORE
    for r in steps:
        gain += r.bad - LOSS * r.good
        if gain > best:
            best, cut = gain, (r.step + 1) / 1000
    return max(cut, MIN_SCORE)


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """The weights of :func:`fit_weights` and the least score of documents to keep.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents and 0 for bad ones.  A fifth of
    the good ones don't count as trusted text: their scores tell how good text scores that isn't known.
    The least score is chosen by all of these and all bad ones.
    """
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) == 0
    weights = fit_weights(docs, trusted_ids(labels.where(~held_out)))
    compared = (labels.where("doc_id is not null and quality is not null").where(held_out | (F.col("quality") != 1))
                .groupBy("doc_id").agg((F.min("quality") == 1).alias("good")))
    scored = judge(docs.select("doc_id", "text").join(sized_broadcast(compared), "doc_id"), weights, ["good"])
    return weights, least_score(scored.where("not base_failed"))


def judge(docs: DataFrame, weights: list[float], keep: list[str], min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document: the ``keep`` columns, its counts, ``score``, ``base_failed`` and ``kept``.

    A null or blank text has no words, scores zero and fails.  Documents are judged one by one,
    so repeated rows get equal verdicts.  Other columns are ignored.
    """
    table = F.split(F.lit(",".join(f"{w:.5g}" for w in weights)), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        F.struct(*keep).alias("keep"), _hashes("text").alias("hashes"), lines.alias("lines"),
        F.char_length(F.replace(_spaced("text"), F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    windows = measured.select(
        "keep", F.size("hashes").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.aggregate(_grams("hashes"), F.lit(0.0), lambda s, g: s + F.get(table, g))
         / F.greatest(2 * F.size("hashes") - 1, F.lit(1))).alias("score"),
        F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))),
                    lambda h, i: F.xxhash64(h, F.get(F.col("hashes"), i + 1), F.get(F.col("hashes"), i + 2))).alias("runs"))
    counts = ["keep", "n_words", "word_chars", "n_symbols", "n_dup_lines", "score"]
    ordered = windows.select(*counts, "runs", F.sort_array("runs").alias("ordered"))
    repeats = ordered.select(*counts, "runs", F.array_distinct(F.filter(
        "ordered", lambda r, i: F.get(F.col("ordered"), i + 1) == r)).alias("repeats"))
    # Few repeated runs are looked up one by one.  Many are found by sorting all runs with
    # their places, which takes more memory but stays fast however many there are.
    sorted_places = repeats.select(*counts, "runs", "repeats", F.when(F.size("repeats") > 16, F.sort_array(
        F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))).alias("places"))
    repeated = sorted_places.select(*counts, F.when(F.size("repeats") > 16, F.sort_array(F.transform(
        F.filter("places", lambda r, i: F.get(F.col("places"), i + 1)["run"].eqNullSafe(r["run"])
                 | F.get(F.col("places"), i - 1)["run"].eqNullSafe(r["run"])), lambda r: r["at"])))
        .when(F.size("repeats") > 0, F.array_compact(F.transform(
            "runs", lambda r, i: F.when(F.array_contains("repeats", r), i)))).alias("runs"))
    # a run covers three words, or those up to the next repeated run
    covered = F.aggregate(
        F.transform("runs", lambda at, i: F.least(F.lit(3), F.coalesce(F.get(F.col("runs"), i + 1), at + 3) - at)),
        F.lit(0), lambda s, n: s + n)
    counted = repeated.withColumn("n_repeat_words", _fixed(F.coalesce(covered, F.lit(0)).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.select(
        "keep.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= min_score)).alias("kept"), "score")
