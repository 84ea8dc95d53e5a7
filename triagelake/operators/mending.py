"""Mending what was stored: documents of cut-off files, lost answers, and sessions of people to be erased."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelake.operators.joins import sized_broadcast
from triagelake.operators.refine import CONTACT, DAYS, object_id
from triagelake.schemas import DOCUMENT_SCHEMA
from triagelake.sources.documents import parse_bodies, parsed_documents
from triagelake.sources.json_arrays import filter_arrays, fitted, read_arrays
from triagelake.workspace import write_and_read


def whole_documents(files: DataFrame) -> DataFrame:
    """``file_name`` and ``element`` of each unreadable array: its whole documents before the first fault.

    ``element`` holds the ``document`` in the declared shape and its ``text`` with all fields.  A file
    without whole documents has one row, whose ``element`` is null.
    """
    read = fitted(DOCUMENT_SCHEMA)
    kind = T.StructType([T.StructField("document", DOCUMENT_SCHEMA), T.StructField("text", T.StringType())])
    arrays = files.where(F.ltrim("body", F.lit(" \t\n\r")).startswith("[")).select("file_name", "body")
    found = read_arrays(arrays, "body", kind, lambda value, text: {"document": read(value), "text": text} if isinstance(value, dict) else None,
                        cut_off=True)
    return found.where(~F.col("readable")).drop("readable")


def with_source_answers(gold: DataFrame, docs: DataFrame) -> DataFrame:
    """Gold rows with each missing answer taken from the session's documents, if they agree on one.

    ``restored_days`` and ``restored_contact`` tell which answers were.  Only ids that lack an answer
    are looked up, so that gold itself isn't shuffled.
    """
    lacking = gold.where(F.col(DAYS).isNull() | F.col(CONTACT).isNull()).select("mongo_id").distinct()
    given = docs.select(object_id().alias("mongo_id"), *[f(F.col("questions")[answer]).alias(f"{name}_{answer}")
                                                         for answer in (DAYS, CONTACT) for name, f in (("min", F.array_min), ("max", F.array_max))])
    ends = given.groupBy("mongo_id").agg(*[f(f"{name}_{answer}").alias(f"{name}_{answer}")
                                           for answer in (DAYS, CONTACT) for name, f in (("min", F.min), ("max", F.max))])
    only = lambda answer: F.when(F.col(f"min_{answer}") == F.col(f"max_{answer}"), F.col(f"min_{answer}")).alias(f"source_{answer}")
    answers = ends.select("mongo_id", only(DAYS), only(CONTACT)).join(lacking, "mongo_id", "left_semi")
    answers = write_and_read(answers.where(f"source_{DAYS} is not null or source_{CONTACT} is not null"), "source_answers")
    joined = gold.join(sized_broadcast(answers), "mongo_id", "left")
    restored: dict[str, Column] = {name: F.col(answer).isNull() & F.col(f"source_{answer}").isNotNull()
                                   for name, answer in (("restored_days", DAYS), ("restored_contact", CONTACT))}
    return joined.select(*[F.coalesce(c, f"source_{c}").alias(c) if c in (DAYS, CONTACT) else c for c in gold.columns],
                         *[flag.alias(name) for name, flag in restored.items()])


def busiest_users(gold: DataFrame, k: int) -> list[str]:
    """The ``k`` users with most rows; the smaller id wins a tie."""
    counted = gold.where(F.col("user_ID").isNotNull()).groupBy("user_ID").count()
    return [r.user_ID for r in counted.orderBy(F.desc("count"), "user_ID").limit(k).collect()]


def without_users(gold: DataFrame, files: DataFrame, users: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Gold and the landed files without the users' sessions and all that share an id with one of these.

    Other documents keep their text as it is.  Unreadable files that mention a user go as a whole.
    """
    theirs = F.coalesce(F.col("user_ID").isin(*users), F.lit(False))
    parsed = write_and_read(parse_bodies(files.drop("landed_at"), ["_id", "user_ID"]), "landed_users")
    documents = parsed_documents(parsed, "file_name").select("file_name", object_id().alias("mongo_id"), "user_ID")
    ids = gold.where(theirs).select("mongo_id").union(documents.where(theirs).select("mongo_id"))
    ids = sized_broadcast(write_and_read(ids.where("mongo_id is not null").distinct(), "erased_sessions"))
    kept = gold.where(~theirs).join(ids, "mongo_id", "left_anti").select(*gold.columns)

    marked = documents.where(theirs).union(documents.join(ids, "mongo_id", "left_semi").select(*documents.columns))
    touched = marked.groupBy("file_name").agg(F.collect_set("mongo_id").alias("gone"))
    touched = sized_broadcast(write_and_read(touched, "files_to_rewrite"))
    names = set(users)

    def stays(value: object, gone: object) -> bool:
        if not isinstance(value, dict):
            return True
        user, own = value.get("user_ID"), value.get("_id")
        own = own.get("$oid") if isinstance(own, dict) else None
        return not (isinstance(user, str) and user in names or isinstance(own, str) and own in gone)

    mentions = F.lit(False)
    for user in users:
        mentions = mentions | F.contains("body", F.lit(user))
    unreadable = sized_broadcast(parsed.where(~F.col("readable")).select("file_name"))
    named = files.where(mentions).join(unreadable, "file_name", "left_semi").select("file_name")
    rest = files.join(touched, "file_name", "left_anti").join(sized_broadcast(named), "file_name", "left_anti")
    rewritten = filter_arrays(files.join(touched, "file_name"), "body", stays, "gone")
    return kept, rest.select(*files.columns).unionByName(rewritten)
