"""Waits for a human while sessions and hand-offs stream in: who answered after how long, and who got no answer."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triagelake.operators.refine import created_instant, object_id
from triagelake.streaming.sinks import append_to_files

if TYPE_CHECKING:
    import pandas as pd
    from pyspark.sql.streaming.state import GroupState

#: Documents arrive up to this long after their creation.
LATENESS = "30 days"
WAITS_SCHEMA = "mongo_id string, client_id string, started_at timestamp, handed_at timestamp, wait_seconds double"
ALERTS_SCHEMA = "mongo_id string, started_at timestamp, due_at timestamp"
#: Stands for a time that isn't known.
NEVER = 2**62
_DAY = 86_400_000_000  # microseconds


def start_handoff_waits(docs: DataFrame, handoffs: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a row per session start and answer, once each, whichever arrives first.

    An answer counts from a minute before the start, since the desk's clock may run behind, to a day
    after it.  Both sides wait in the join's state until the watermark shows that no partner can come.
    """
    starts = docs.select(object_id().alias("mongo_id"), "client_id", created_instant().alias("started_at")).dropna(subset=["mongo_id", "started_at"])
    answers = handoffs.select(F.col("mongo_id").alias("answered_id"), "handed_at").dropna()
    matches = starts.withWatermark("started_at", LATENESS).join(answers.withWatermark("handed_at", LATENESS), F.expr(
        "mongo_id = answered_id and handed_at >= started_at - interval 1 minute and handed_at <= started_at + interval 24 hours"))
    # repeated rows are dropped while the start, the stream's only event time from here on, can still come again
    once = matches.select("mongo_id", "client_id", "started_at", F.unix_micros("handed_at").alias("handed_us")).dropDuplicates()
    waited = (F.col("handed_us") - F.unix_micros("started_at")) / 1e6
    return append_to_files(once.select("mongo_id", "client_id", "started_at", F.timestamp_micros("handed_us").alias("handed_at"),
                                       waited.alias("wait_seconds")), path, checkpoint, "handoff_waits", trigger)


def _watch(minutes: int):
    """Follows the sessions of a bucket, whose state holds for each its id, whether it was handed over, its start and first answer."""
    def watch(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import pandas as pd

        columns = ["mongo_id", "handed", "start", "answer"]
        # a timer comes with an empty frame of untyped columns, which would have pandas reduce the state's groups one by one in Python
        parts = [part[columns] for part in rows if len(part)]
        if state.exists:
            parts.append(pd.DataFrame(dict(zip(columns, state.get, strict=True))))
        own = pd.concat(parts).groupby("mongo_id", as_index=False).agg({"handed": "max", "start": "min", "answer": "min"})
        watermark = state.getCurrentWatermarkMs()
        due = own["start"].where(own["start"] == NEVER, own["start"] + minutes * 60_000_000)
        waits = own["handed"].astype(bool) & (own["start"] < NEVER) & (own["answer"] > due)
        # a session without an open deadline is kept for a day longer, in case that more of it comes
        known = own[["start", "answer"]].replace(NEVER, 0).max(axis=1)
        ends = due.where(waits, known + _DAY) // 1000
        over = ends < watermark
        alerts = own[over & waits]
        yield pd.DataFrame({"mongo_id": alerts["mongo_id"], "started_us": alerts["start"], "due_us": due[alerts.index]})
        # copies of these are older than the watermark from here on, so none can raise an alert again
        if over.all():
            if state.exists:
                state.remove()
            return
        state.update(tuple(own.loc[~over, c].tolist() for c in columns))
        state.setTimeoutTimestamp(max(int(ends[~over].min()), watermark) + 1)

    return watch


def start_unanswered_alerts(docs: DataFrame, handoffs: DataFrame, clock: DataFrame, path: str, checkpoint: str, minutes: int = 30,
                            buckets: int = 200, trigger: dict | None = None) -> StreamingQuery:
    """Append an alert for each session that was handed over and has had no answer ``minutes`` after its start.

    Deadlines have timers, so an alert needs no further row of its session, only that time goes on: with
    rows of other sessions, or with those of ``clock``, a stream of plain times (``at``).  Sessions
    share a state and a timer in ``buckets``; take more of them the more sessions start within ``LATENESS``.
    """
    never = F.lit(NEVER)
    created = created_instant()
    rows = (docs.select(object_id().alias("mongo_id"), created.alias("at"), F.coalesce("atendimento_humano", F.lit(False)).alias("handed"),
                        F.coalesce(F.unix_micros(created), never).alias("start"), never.alias("answer"))
            .union(handoffs.select("mongo_id", "handed_at", F.lit(False), never, F.coalesce(F.unix_micros("handed_at"), never)))
            .where(F.col("mongo_id").isNotNull())
            .union(clock.select(F.lit(None).cast("string"), "at", F.lit(False), never, never)))
    known = F.col("at").between("1700-01-01", "2250-01-01")  # times that pandas can hold
    alerts = (rows.withColumn("at", F.when(known, F.col("at"))).withWatermark("at", LATENESS)
                  .withColumn("bucket", F.pmod(F.xxhash64("mongo_id"), F.lit(buckets))).groupBy("bucket")
                  .applyInPandasWithState(_watch(minutes), "mongo_id string, started_us long, due_us long",
                                          "ids array<string>, handed array<boolean>, start array<long>, answer array<long>",
                                          "append", "EventTimeTimeout"))
    return append_to_files(alerts.select("mongo_id", F.timestamp_micros("started_us").alias("started_at"), F.timestamp_micros("due_us").alias("due_at")),
                           path, checkpoint, "unanswered_handoffs", trigger)


def tick(spark: SparkSession, clock_path: str, at: str) -> None:
    """Tell a clock folder the time."""
    spark.sql(f"select timestamp'{at}' as at").write.mode("append").parquet(clock_path)
