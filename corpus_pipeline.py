"""From raw documents to training pieces, in five stages.

Documents that read badly go, one of each group of near copies stays, documents with benchmark
passages go, personal data is masked, and what is left is cut into pieces of a vocabulary.
Each stage works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.llm import decontamination, personal_data, quality, segmentation, simhash
from triagelake.llm.text import text_key
from triagelake.tables import read_table
from triagelake.workspace import write_and_read


def _without(docs: DataFrame, gone: DataFrame, how: str = "left_anti") -> DataFrame:
    """The documents but for those that ``gone`` names by ``doc_id`` and ``text_key``; only those with ``left_semi``."""
    mark = max(map(len, docs.columns)) * "_"  # longer than any column's name
    named = gone.select(F.col("doc_id").alias(mark + "id"), F.col("text_key").alias(mark + "key")).distinct()
    return docs.join(named, F.col("doc_id").eqNullSafe(F.col(mark + "id")) & (text_key(F.col("text")) == F.col(mark + "key")), how)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    weights, least = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    judged = quality.judge(docs.withColumn("document", F.struct(*[f"`{c}`" for c in docs.columns])), weights, ["document"], least)
    return judged.where("kept").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, if any has one.

    The smallest text key decides between equal ids.  Rows that repeat a document exactly count
    as copies too.
    """
    rows = simhash.near_duplicates(docs).groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("n"))
    rows = write_and_read(rows, "near_duplicates")
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key", "n")
    first = write_and_read(rows.groupBy("root").agg(F.min(order).alias("x")).select("x.*"), "first_copies")
    gone = rows.join(first.select(F.col("doc_id").alias("first_id"), F.col("text_key").alias("first_key")),
                     F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")), "left_anti")
    same = first.where("n > 1")
    if same.isEmpty():
        return _without(docs, gone)
    repeated = _without(docs, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, gone.select("doc_id", "text_key").union(same.select("doc_id", "text_key"))).union(repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, write_and_read(found.where("n_hit > 0").select("doc_id", "text_key"), "contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data masked."""
    masked = personal_data.mask(docs, personal_data.fit(personal_data.labelled_windows(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*[f"`{c}`" for c in docs.columns])


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces for training."""
    return segmentation.segment(docs, segmentation.model_path(), ["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
