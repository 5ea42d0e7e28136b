"""Timer-driven alerts on keyed readings, in event time.

Rules shared by all three operators: a key's rows are processed in
``(ts_ms, seq)`` order; a pending timer whose time is at or before a row's
``ts_ms`` fires before that row; after a key's last row its pending timer fires.

The state machines are sequential, but their state resets at points that can be
found with window arithmetic.  Each operator cuts a key's rows at those points
into independent segments, settles the common segments with column expressions,
and streams only the segments that really need a sequential scan through one
Python pass per partition (``mapInPandas`` over rows sorted by segment and time).
No key is ever gathered whole.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.rules import keyed_values
from streamkeel.operators.sequence import (DEFAULT_SLICE_MS, Tasks, deal, partition_columns, tasks_for,
                                           with_neighbors, with_running)

ORDER = ["ts_ms", "seq"]


def _sorted_scan(rows: DataFrame, segment: list[str], machine, schema: str, tasks: Tasks | None) -> DataFrame:
    """Run a per-segment state machine over rows streamed in segment and time order.

    Rows are hash-partitioned by segment and sorted inside each partition, then
    one Python pass per partition walks them in Arrow batches, resetting state
    at every segment change and carrying it across batch boundaries.  Memory is
    one batch plus one segment's state, whatever the partition size, and there
    is no per-group call overhead.  ``tasks`` bounds the rows that one task sorts.
    """
    dealt = rows.repartition(*segment) if tasks is None else deal(rows, tasks, *segment)
    ordered = dealt.sortWithinPartitions(*segment, "ts_ms", "seq")
    return ordered.mapInPandas(machine, schema)


def _rows(readings: DataFrame) -> DataFrame:
    return keyed_values(readings).select("seq", "sensor_id", "ts_ms", "temperature")


def adjacent(readings: DataFrame, slice_ms: int = DEFAULT_SLICE_MS, tasks: Tasks | None = None) -> DataFrame:
    """Usable readings with their key's previous value and time and next time.

    One sliced neighbour pass; the timer operators accept its output, so several
    detectors over the same readings share it (Spark reuses the identical shuffle).
    """
    rows = with_neighbors(_rows(readings), "sensor_id", ORDER, ["ts_ms", "temperature"],
                          before=1, after=1, slice_ms=slice_ms, keep=True, tasks=tasks or tasks_for(readings))
    prev, nxt = F.get(F.col("prev_rows"), 0), F.get(F.col("next_rows"), 0)
    return rows.select("seq", "sensor_id", "ts_ms", "temperature",
                       prev["ts_ms"].alias("prev_ts"), prev["temperature"].alias("prev_temp"),
                       nxt["ts_ms"].alias("next_ts"), *partition_columns(rows))


def _adjacent(readings: DataFrame, slice_ms: int, prepared: DataFrame | None, tasks: Tasks | None = None) -> DataFrame:
    return prepared if prepared is not None else adjacent(readings, slice_ms, tasks)


def inactivity_timeout(readings: DataFrame, timeout_ms: int = 10_000,
                       slice_ms: int = DEFAULT_SLICE_MS, prepared: DataFrame | None = None) -> DataFrame:
    """Echo every reading (kind 'data') and a 'timeout' row whenever a key falls silent.

    Each row resets the key's timer to ``ts_ms + timeout_ms``; it fires when the
    next row comes at least ``timeout_ms`` later, or after the key's last row.
    ``prepared`` is the output of :func:`adjacent`, when already computed.
    """
    rows = _adjacent(readings, slice_ms, prepared)
    next_ts = F.col("next_ts")
    fires = next_ts.isNull() | (next_ts >= F.col("ts_ms") + timeout_ms)
    data = rows.select("sensor_id", F.lit("data").alias("kind"), "seq", "ts_ms")
    timeouts = rows.where(fires).select("sensor_id", F.lit("timeout").alias("kind"),
                                        F.lit(None).cast("long").alias("seq"),
                                        (F.col("ts_ms") + timeout_ms).alias("ts_ms"))
    return data.unionByName(timeouts)


SUSTAINED_RISE_SCHEMA = "sensor_id string, alert_ts_ms long, value double"


def sustained_rise(readings: DataFrame, interval_ms: int = 10_000,
                   slice_ms: int = DEFAULT_SLICE_MS, prepared: DataFrame | None = None,
                   tasks: Tasks | None = None) -> DataFrame:
    """Alert when a rise is not followed by an equal or lower reading within ``interval_ms``.

    A strict rise with no pending timer sets one at ``ts_ms + interval_ms``; an
    equal or lower value clears it; firing reports the last value.  Every
    non-rise row clears all state except the previous value, so a key's rows
    split into runs: one non-rise row followed by rises.  The row after the
    non-rise row sets a run's first timer, which column expressions settle.  Only
    rises after that timer chain further ones and are scanned in Python.
    Give ``tasks`` along with ``prepared``, for the readings that it was made from.
    """
    if prepared is None:
        tasks = tasks or tasks_for(readings)
    rows = _adjacent(readings, slice_ms, prepared, tasks)
    prev_t = F.col("prev_temp")
    rows = rows.select("seq", "sensor_id", "ts_ms", "temperature",
                       (prev_t.isNotNull() & (F.col("temperature") > prev_t)).alias("_rise"),
                       F.col("next_ts").alias("_next_ts"), *partition_columns(rows))
    head = F.when(~F.col("_rise"), F.struct("ts_ms", "seq", "_next_ts"))
    rows = with_running(rows, "sensor_id", ORDER, {"_head": ("max", head)}, slice_ms)
    due = F.col("_head._next_ts") + interval_ms
    rises = rows.where(F.col("_rise"))
    first = rises.where((F.col("ts_ms") < due) & (F.col("_next_ts").isNull() | (F.col("_next_ts") >= due))) \
        .select("sensor_id", due.alias("alert_ts_ms"), F.col("temperature").alias("value"))
    chained = _sorted_scan(
        rises.where(F.col("ts_ms") >= due)
        .select("sensor_id", F.col("_head.seq").alias("_run"), "ts_ms", "seq", "temperature", "_next_ts"),
        ["sensor_id", "_run"], _rise_chain(interval_ms), SUSTAINED_RISE_SCHEMA, tasks)
    return first.unionByName(chained)


def _rise_chain(interval_ms: int):
    """Chained sustained-rise timers over runs, rows sorted by (key, run, ts, seq)."""
    def scan(batches):
        seg, timer, last_v, after = None, None, None, None

        def close():
            if timer is not None and (after is None or after >= timer):
                return [(seg[0], timer, last_v)]
            return []

        for pdf in batches:
            out = []
            keys = pdf["sensor_id"].tolist()
            runs = pdf["_run"].tolist()
            nexts = pdf["_next_ts"].tolist()
            for k, r, t, v, nx in zip(keys, runs, pdf["ts_ms"].tolist(), pdf["temperature"].tolist(), nexts):
                if (k, r) != seg:
                    if seg is not None:
                        out.extend(close())
                    seg, timer, last_v = (k, r), None, None
                if timer is not None and t >= timer:
                    out.append((k, timer, last_v))
                    timer = None
                if timer is None:
                    timer = int(t) + interval_ms
                last_v = v
                after = None if nx is None or nx != nx else nx
            if out:
                yield pd.DataFrame(out, columns=["sensor_id", "alert_ts_ms", "value"])
        if seg is not None:
            tail = close()
            if tail:
                yield pd.DataFrame(tail, columns=["sensor_id", "alert_ts_ms", "value"])
    return scan


SPIKE_SCHEMA = "sensor_id string, event string, event_ts_ms long, value double"


def spike_recovery(readings: DataFrame, threshold: float = 5.0, persist_ms: int = 60_000,
                   slice_ms: int = DEFAULT_SLICE_MS, prepared: DataFrame | None = None,
                   tasks: Tasks | None = None) -> DataFrame:
    """Spike, recovered and persistent events per key.

    When idle, a rise of more than ``threshold`` over the previous value emits
    'spike' and starts a timer ``persist_ms`` later.  While active, a value
    within ``threshold / 2`` of the spike value emits 'recovered' and ends the
    episode; the timer firing emits 'persistent' with the spike value.

    Only rows that rise by more than ``threshold`` (candidates) can start an
    episode, and an episode lasts at most ``persist_ms``.  So a candidate with no
    other in the preceding ``persist_ms`` always starts idle: such leaders cut
    each key into independent segments.  Rows that are no candidate and have none
    in the preceding ``persist_ms`` emit nothing and are left out of the scan.
    Give ``tasks`` along with ``prepared``, for the readings that it was made from.
    """
    if prepared is None:
        tasks = tasks or tasks_for(readings)
    rows = _adjacent(readings, slice_ms, prepared, tasks)
    prev_t = F.col("prev_temp")
    cand = prev_t.isNotNull() & (F.col("temperature") - prev_t > threshold)
    rows = rows.select("seq", "sensor_id", "ts_ms", "temperature", prev_t.alias("_prev_t"),
                       cand.alias("_cand"), *partition_columns(rows))
    # Latest candidate strictly before each row.
    rows = with_running(rows, "sensor_id", ORDER,
                        {"_before": ("max", F.when(F.col("_cand"), F.col("ts_ms")))}, slice_ms,
                        exclusive=True, keep=True)
    near = F.coalesce(F.col("ts_ms") < F.col("_before") + persist_ms, F.lit(False))
    active = rows.where(F.col("_cand") | near).withColumn("_leader", F.when(~near, F.col("ts_ms")))
    active = with_running(active, "sensor_id", ORDER, {"_segment": ("max", F.col("_leader"))}, slice_ms)
    return _sorted_scan(active.select("sensor_id", "_segment", "ts_ms", "seq", "temperature", "_prev_t"),
                        ["sensor_id", "_segment"], _spike_scan(threshold, persist_ms), SPIKE_SCHEMA, tasks)


def _spike_scan(threshold: float, persist_ms: int):
    """Spike / recovered / persistent over segments, rows sorted by (key, segment, ts, seq)."""
    near = threshold / 2.0
    cols = ["sensor_id", "event", "event_ts_ms", "value"]

    def scan(batches):
        seg, spike_v, timer = None, None, None
        for pdf in batches:
            out = []
            for k, sg, t, v, prev in zip(pdf["sensor_id"].tolist(), pdf["_segment"].tolist(),
                                          pdf["ts_ms"].tolist(), pdf["temperature"].tolist(),
                                          pdf["_prev_t"].tolist()):
                if (k, sg) != seg:
                    if timer is not None:
                        out.append((seg[0], "persistent", timer, spike_v))
                    seg, spike_v, timer = (k, sg), None, None
                if timer is not None and t >= timer:
                    out.append((k, "persistent", timer, spike_v))
                    spike_v, timer = None, None
                if timer is None:
                    # False too where there is no previous value (NaN).
                    if v - prev > threshold:
                        out.append((k, "spike", int(t), v))
                        spike_v, timer = v, int(t) + persist_ms
                elif abs(v - spike_v) < near:
                    out.append((k, "recovered", int(t), v))
                    spike_v, timer = None, None
            if out:
                yield pd.DataFrame(out, columns=cols)
        if timer is not None:
            yield pd.DataFrame([(seg[0], "persistent", timer, spike_v)], columns=cols)
    return scan
