"""Streams equal their batch counterparts across several micro-batches and a restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from triagelake.operators import reports
from triagelake.streaming.sinks import drain


def stage(src_dir, name, folder, parts):
    """Copy a table into ``folder`` as ``parts`` files, returning a function that adds the next ones."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    slices = [table.slice(i * step, step) for i in range(parts)]
    state = {"next": 0}

    def add(n=1):
        for _ in range(n):
            i = state["next"]
            if i < len(slices):
                pq.write_table(slices[i], os.path.join(folder, f"part-{i:03d}.parquet"))
                state["next"] += 1
    return add


def run_twice(start, add):
    """Drain once over the first file, add the rest, then restart from the same checkpoint."""
    add(1)
    drain(start())
    add(10)
    drain(start())


def test_a_timer_keeps_the_types_of_the_waiting_sessions():
    import pandas as pd
    from pyspark.sql.streaming.state import GroupState
    from triagelake.streaming import waits
    start, hour = 1_700_000_000_000_000, 3_600_000_000
    known = [("late", True, start, waits.NEVER), ("answered", True, start, start + 1), ("bot", False, start, waits.NEVER),
             ("open", True, start + 48 * hour, waits.NEVER), ("undated", True, waits.NEVER, waits.NEVER)]
    state = GroupState(optionalValue=tuple(map(list, zip(*known))), batchProcessingTimeMs=0, eventTimeWatermarkMs=(start + hour) // 1000,
                       timeoutConf="EventTimeTimeout", hasTimedOut=True, watermarkPresent=True, defined=True, updated=False, removed=False,
                       timeoutTimestamp=-1, keyAsUnsafe=b"", valueSchema=None)
    # Spark gives a timer's call a frame without rows, whose columns have no type
    nothing = pd.DataFrame(columns=["mongo_id", "at", "handed", "start", "answer", "bucket"])
    alerts, = waits._watch(30)((0,), iter([nothing]), state)
    assert alerts.values.tolist() == [["late", start, start + hour // 2]]
    assert alerts.dtypes["started_us"] == alerts.dtypes["due_us"] == "int64"
    assert sorted(state.get[0]) == ["answered", "bot", "open"]


STREAMS = ["live_gold_mirror", "live_top_clients", "live_sql_report", "streaming_channel_counts", "streaming_client_ratings",
           "streaming_hourly_volume", "streaming_dedup_documents", "streaming_quality_monitor", "streaming_gold_load"]
