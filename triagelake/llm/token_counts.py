"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Each change to a document is a row with the difference it makes: an insert adds its tokens, a
delete takes them away, and a revised text or count does both.  Totals are sums, so a batch is
first summed by itself and only these few rows are stored.  A batch is committed under its id,
once: running it again after a success changes nothing, and one that was stopped half way is
not counted.  A ledger of many batches can be compacted into a new one.
"""

from __future__ import annotations

import base64
import os
import posixpath
import uuid

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.llm.text import map_texts
from triagelake.sources import fs

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]

#: Where a compacted ledger keeps the ids of the batches that its first one stands for.
COMPACTED = "compacted_batches"

_encodings: dict[int, tiktoken.Encoding] = {}


def ranks_path(folder: str | None = None) -> str:
    """The merge ranks in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def count_tokens(docs: DataFrame, ranks: str, version: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer``, ``text_sha256`` and ``n_tokens`` for each document.

    ``version`` names the tokenizer, by default by its file.  Null and empty texts have no tokens.
    """
    with open(ranks, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def measure(texts: list) -> list:
        if id(content) not in _encodings:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.value.splitlines())}
            _encodings[id(content)] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        encode = _encodings[id(content)].encode_ordinary
        return [[len(encode(t)) if t else 0 for t in texts]]

    version = version or posixpath.basename(ranks)
    keep = ["doc_id", "source", "lang", F.lit(version).alias("tokenizer"), F.sha2("text", 256).alias("text_sha256")]
    schema = "doc_id long, source string, lang string, tokenizer string, text_sha256 string, n_tokens long"
    return map_texts(docs, keep, F.col("text"), schema, measure)


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that lead from the counted documents ``before`` to those ``after``.

    Only ``before`` deletes, only ``after`` inserts; a document in both is revised.
    """
    signed = [df.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.coalesce("n_tokens", F.lit(0))).alias("tokens"))
              for df, sign in ((before, -1), (after, 1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].union(signed[1])


def first_of_each_text(counted: DataFrame) -> DataFrame:
    """One counted document per distinct text: that with the smallest id, if any has one.  Nulls are no text."""
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *KEYS, "n_tokens")
    return counted.where("text_sha256 is not null").groupBy("text_sha256").agg(F.min(order).alias("x")).select("text_sha256", "x.*")


def _batches(spark: SparkSession, ledger: str) -> list[str]:
    """Ids of the batches with a folder in the ledger, complete or not."""
    return [name.removeprefix("batch=") for name in fs.list_names(spark, ledger) if name.startswith("batch=")]


def _complete(spark: SparkSession, ledger: str, batch: str) -> str | None:
    """The folder that counts for a batch: the first whose write was completed."""
    attempts = fs.list_dirs(spark, posixpath.join(ledger, f"batch={batch}"))
    return next((a for a in attempts if fs.exists(spark, posixpath.join(a, "_SUCCESS"))), None)


def _compacted(spark: SparkSession, ledger: str) -> DataFrame:
    """Ids, as ``batch``, of the batches that were compacted into this ledger."""
    folder = posixpath.join(ledger, COMPACTED)
    return spark.read.schema("batch string").parquet(folder) if fs.exists(spark, folder) else spark.createDataFrame([], "batch string")


def commit(signed: DataFrame, ledger: str, batch: str) -> None:
    """Add a batch of signed changes to the ledger, unless one with this id is there already."""
    spark = signed.sparkSession
    if _complete(spark, ledger, batch) is None and _compacted(spark, ledger).where(F.col("batch") == batch).isEmpty():
        totals = signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        totals.write.parquet(posixpath.join(ledger, f"batch={batch}", f"attempt-{uuid.uuid4().hex}"))


def _summed(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The sums of some batches, without groups that have no document left."""
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    summed = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents != 0 or tokens != 0")


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` over all committed batches.

    Groups that have no document left are gone.  Null sources and languages form groups of their own.
    """
    folders = [f for b in _batches(spark, ledger) if (f := _complete(spark, ledger, b))]
    return _summed(spark, folders)


def compact(spark: SparkSession, ledger: str, into: str) -> None:
    """Write the totals as one batch of a new ledger, so that later reads needn't list all past batches.

    The new ledger knows the batches it stands for: committing one of them again changes nothing.
    One that was committed to the old ledger meanwhile can so be committed to the new one too.
    The old ledger stays as it is.  After a stop, start again with another new folder.
    """
    if fs.exists(spark, into):
        raise FileExistsError(f"{into} exists already")
    folders = {b: f for b in _batches(spark, ledger) if (f := _complete(spark, ledger, b))}
    known = spark.createDataFrame([(b,) for b in folders], "batch string").union(_compacted(spark, ledger))
    known.write.parquet(posixpath.join(into, COMPACTED))
    commit(_summed(spark, list(folders.values())), into, f"compacted-{uuid.uuid4().hex}")
