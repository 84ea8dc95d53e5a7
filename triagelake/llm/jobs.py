"""One job per corpus operator, each over whole tables of a tables directory.

``documents`` holds the corpus, ``labels`` marks some documents as good or toxic, ``benchmark``
holds test items, ``pages`` URLs and ``embeddings`` vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.llm import (archives, conversations, decontamination, language, licenses, personal_data, quality, segmentation,
                            simhash, token_counts, toxicity, url_filter, whitening)
from triagelake.operators.joins import sized_broadcast
from triagelake.tables import read_table
from triagelake.workspace import new_run_dir, write_and_read


def _fold(parts: int) -> Column:
    """A part number for each document, the same wherever it is computed."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, score and verdict of each document against the trusted ones."""
    docs = read_table(spark, tables, "documents")
    weights, least = quality.fit(docs, read_table(spark, tables, "labels"))
    return quality.judge(docs, weights, ["doc_id"], least)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def corpus_token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals by source, language and tokenizer, of distinct texts and of all documents.

    The first batch inserts every document, which gives ``all_documents`` and ``all_tokens``.  The
    second one leaves one document of each text, so that ``documents`` and ``tokens`` are those of
    distinct texts; they are zero where every text has an earlier document elsewhere.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "lang", "text")
    counted = write_and_read(token_counts.count_tokens(docs, token_counts.ranks_path()), "token_counts")
    ledger = new_run_dir(spark, "token_ledger")
    token_counts.commit(token_counts.changes(None, counted), ledger, "inserts")
    whole = token_counts.totals(spark, ledger)
    token_counts.commit(token_counts.changes(counted, token_counts.first_of_each_text(counted)), ledger, "copies")
    parts = [whole.select(*token_counts.KEYS, F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens"),
                          F.col("documents").alias("all_documents"), F.col("tokens").alias("all_tokens")),
             token_counts.totals(spark, ledger).withColumns({c: F.lit(0).cast("long") for c in ("all_documents", "all_tokens")})]
    sums = [F.sum(c).alias(c) for c in ("documents", "tokens", "all_documents", "all_tokens")]
    return parts[0].union(parts[1]).groupBy(*token_counts.KEYS).agg(*sums)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    docs = read_table(spark, tables, "documents")
    found = personal_data.spans(docs, personal_data.fit(personal_data.labelled_windows(docs)))
    number = lambda kind: F.size(F.filter("base", lambda s: s.startswith(kind + ":"))).cast("long").alias(f"n_{kind}")
    place = lambda s: F.struct(F.array_position(F.array(*map(F.lit, personal_data.KINDS)), F.split_part(s, F.lit(":"), F.lit(1))),
                               F.split_part(s, F.lit(":"), F.lit(2)).cast("long"), s.alias("span"))
    ordered = F.transform(F.array_sort(F.transform(F.concat("base", "added"), place)), lambda x: x["span"])
    return found.select("doc_id", *map(number, personal_data.KINDS), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join(ordered, ",").alias("spans"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, tables, "documents")
    found = language.predict(docs, language.fit(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = decontamination.contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to allow or block each page's URL."""
    return url_filter.judge(read_table(spark, tables, "pages"))


def sampled_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Size and digest of each document's sampled pieces, and whether they decode to its text."""
    return segmentation.segment(read_table(spark, tables, "documents"), segmentation.model_path(), ["doc_id"], digest=True)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of each document, learned from four fifths of the labels."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(_fold(5) != 0)
    scored = toxicity.score(docs, *toxicity.fit(docs, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.scan(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, arcs: str, warcs: str) -> DataFrame:
    """Convert ARC archives of pages to WARC, and tell how each page is stored there.

    A page's id is the header ``X-Page-Id`` of its HTTP response.  Of pages with equal content that
    with the smallest id keeps it; ``refers_to`` names it for the others.
    """
    page = F.regexp_extract(F.col("http").cast("string"), r"\r\nX-Page-Id: ([0-9-]+)\r\n", 1).try_cast("long")
    archives.convert(spark, arcs, warcs, first=page)
    stored = archives.read_warc(spark, warcs).select("record_id", "type", "refers_to", "payload_bytes", "payload_digest", page.alias("page_id"))
    stored = write_and_read(stored, "archived_pages")
    kept = stored.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("kept_page")).join(
        stored.select("refers_to").distinct(), "refers_to", "left_semi")
    return stored.join(sized_broadcast(kept), "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("kept_page").alias("refers_to"))


def repaired_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair costs; those of ``ids`` without turns have nothing wrong."""
    found = conversations.report(turns)
    nothing = {f.name: F.lit(0).cast("long") for f in found.schema if f.dataType.typeName() == "long"}
    nothing |= {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    every = ids.select(F.col("conv_id").alias("id")).distinct()
    return every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, nothing[c]).alias(c) for c in found.columns if c != "conv_id"])


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's place along the main directions of all vectors."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", whitening.in_steps(F.col("embedding")).alias("x"))
    return whitening.whiten(vectors, whitening.fit(vectors))
