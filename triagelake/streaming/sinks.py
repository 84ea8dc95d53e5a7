"""Streaming sinks and how to run a query to completion."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triagelake.operators.dedup import deduplicate
from triagelake.sources import versioned


def unique_name(name: str) -> str:
    """A query name for one start: Spark refuses two active queries of the same name."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def with_trigger(writer, trigger: dict | None):
    """``trigger=None`` drains what is available and stops; otherwise e.g. ``{"processingTime": "10 seconds"}``."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def append_to_files(stream: DataFrame, path: str, checkpoint: str, name: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a Parquet file sink: exactly once across restarts via its metadata log."""
    writer = (stream.writeStream.queryName(unique_name(name)).format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    return with_trigger(writer, trigger).start()


def publish_complete(spark: SparkSession, aggregate: DataFrame, root: str, checkpoint: str,
                     name: str, trigger: dict | None = None, shape=None, keep: int = 3) -> StreamingQuery:
    """Run a complete-mode aggregate and publish every result as a new version of a table.

    The whole (small) result replaces the table atomically, which is
    idempotent, so a replayed batch does no harm; the aggregation state
    itself lives in the checkpoint.  ``shape`` may reshape the result (a
    top-k, for example) before it is published.  Versions written by this
    query beyond the newest ``keep`` are retired.
    """
    publisher = versioned.Publisher(spark, root, keep)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publisher.replace(shape(batch) if shape else batch)

    writer = (aggregate.writeStream.queryName(unique_name(name)).outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return with_trigger(writer, trigger).start()


def upsert_updates(spark: SparkSession, aggregate: DataFrame, root: str, keys: Sequence[str],
                   checkpoint: str, name: str, trigger: dict | None = None, keep: int = 3) -> StreamingQuery:
    """Run an update-mode aggregate and merge each batch's changed rows into a keyed table.

    Update mode emits the full current value of every changed key, so the
    merge (changed rows replace stored ones) is idempotent under replay.
    Meant for results that stay small, such as one row per hour.  Versions
    written by this query beyond the newest ``keep`` are retired.
    """
    publisher = versioned.Publisher(spark, root, keep)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = versioned.current_version_path(spark, root)
        updates = batch.select(F.lit(0).alias("__src"), *batch.columns)
        if current is not None:
            stored = spark.read.schema(batch.schema).parquet(current)
            updates = updates.unionByName(stored.select(F.lit(1).alias("__src"), *batch.columns))
        merged = deduplicate(updates, list(keys), order_by=["__src"]).drop("__src")
        publisher.replace(merged)

    writer = (aggregate.writeStream.queryName(unique_name(name)).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    return with_trigger(writer, trigger).start()


def drain(query: StreamingQuery) -> None:
    """Wait until a query started with the default trigger has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
