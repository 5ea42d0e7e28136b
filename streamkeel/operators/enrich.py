"""Joins with sensor metadata and calls to external lookup services.

Dimension joins are plain equi-joins: Catalyst and adaptive execution pick a
broadcast when the dimension's measured size is under the broadcast threshold,
and a shuffle join otherwise, so nothing is broadcast on trust.
"""

from __future__ import annotations

import concurrent.futures as cf
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def join_metadata(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Readings that have metadata, with workshop and area (inner join on the exact key)."""
    dim = meta.select("sensor_id", "workshop", "area")
    return readings.join(dim, "sensor_id", "inner") \
        .select("seq", "sensor_id", "temperature", "workshop", "area")


def lookup_with_default(readings: DataFrame, meta: DataFrame,
                        default: str = "unknown sensor") -> DataFrame:
    """Every reading with its sensor's display name, or ``default`` when unknown."""
    dim = meta.select("sensor_id", F.col("sensor_name").alias("_name"))
    return readings.join(dim, "sensor_id", "left") \
        .select("seq", "sensor_id", "temperature",
                F.coalesce(F.col("_name"), F.lit(default)).alias("sensor_name"))


def dimension_lookup(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Every reading with name, location and install date from the dimension, misses kept."""
    dim = meta.select("sensor_id", "sensor_name", "location", "install_date")
    return readings.join(dim, "sensor_id", "left") \
        .select("seq", "sensor_id", "temperature", "sensor_name", "location", "install_date")


class DimensionCache:
    """Holds a dimension frame and reloads it once it is older than ``ttl_s``.

    Used by stream enrichment inside ``foreachBatch``: each micro-batch joins
    against the cached copy, which is refreshed from its source (a database
    table or files) at least every ``ttl_s`` seconds.
    """

    def __init__(self, load: Callable[[], DataFrame], ttl_s: float = 600.0):
        self._load = load
        self._ttl = ttl_s
        self._frame: DataFrame | None = None
        self._loaded_at = 0.0

    def get(self) -> DataFrame:
        now = time.monotonic()
        if self._frame is None or now - self._loaded_at >= self._ttl:
            if self._frame is not None:
                self._frame.unpersist()
            self._frame = self._load().cache()
            self._loaded_at = now
        return self._frame


def enrich_stream_batches(readings_stream: DataFrame, cache: DimensionCache,
                          write_batch: Callable[[DataFrame, int], None], checkpoint: str):
    """Start a stream that enriches every micro-batch against a refreshed dimension."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(dimension_lookup(batch, cache.get()), batch_id)
    return readings_stream.writeStream.foreachBatch(per_batch) \
        .option("checkpointLocation", checkpoint).start()


ENRICH_FIELDS = T.StructType([
    T.StructField("enrich_value", T.StringType()),
    T.StructField("enrich_status", T.StringType()),
])


def async_enrich(df: DataFrame, lookup: Callable[[dict], str] | None, key_cols: list[str],
                 fallback: str | None = None, timeout_s: float = 5.0, capacity: int = 100,
                 ordered: bool = False) -> DataFrame:
    """Call a slow external ``lookup`` for every row, at most ``capacity`` calls in flight per task.

    Every input row gives exactly one output row with ``enrich_value`` and
    ``enrich_status``: 'ok', 'error' (the call raised) or 'timeout' (no answer
    ``timeout_s`` after the call started); errors and timeouts give ``fallback``.
    With ``ordered`` each task emits its rows in input order; otherwise in the
    order the calls finish.  A task retry repeats its calls, so lookups must be
    idempotent; total concurrency is ``capacity`` times the running tasks.
    Without a ``lookup`` (no service configured) every row gets the fallback.
    """
    if lookup is None:
        # No service to call: every row takes the fallback, without a Python step.
        return df.withColumn("enrich_value", F.lit(fallback).cast("string")) \
            .withColumn("enrich_status", F.lit("error"))
    out_schema = T.StructType(list(df.schema.fields) + list(ENRICH_FIELDS.fields))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = cf.ThreadPoolExecutor(max_workers=capacity)
        try:
            for pdf in batches:
                yield _enrich_batch(pdf, pool, lookup, key_cols, fallback, timeout_s, capacity, ordered)
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    return df.mapInPandas(run, out_schema)


def _enrich_batch(pdf: pd.DataFrame, pool: cf.ThreadPoolExecutor, lookup, key_cols, fallback,
                  timeout_s: float, capacity: int, ordered: bool) -> pd.DataFrame:
    records = pdf[key_cols].to_dict("records")
    n = len(records)
    values, statuses = [fallback] * n, ["timeout"] * n
    started: dict[int, float] = {}
    finished: list[int] = []

    def call(i: int):
        started[i] = time.monotonic()
        return lookup(records[i])

    inflight: dict[cf.Future, int] = {}
    nxt = 0
    while nxt < n or inflight:
        while nxt < n and len(inflight) < capacity:
            inflight[pool.submit(call, nxt)] = nxt
            nxt += 1
        deadlines = [started[i] + timeout_s for i in inflight.values() if i in started]
        wait_s = max(0.0, min(deadlines) - time.monotonic()) if deadlines else 0.05
        done, _ = cf.wait(list(inflight), timeout=wait_s, return_when=cf.FIRST_COMPLETED)
        for fut in done:
            i = inflight.pop(fut)
            try:
                values[i], statuses[i] = fut.result(), "ok"
            except Exception:
                values[i], statuses[i] = fallback, "error"
            finished.append(i)
        now = time.monotonic()
        for fut, i in list(inflight.items()):
            if i in started and started[i] + timeout_s <= now and not fut.done():
                inflight.pop(fut)
                fut.cancel()
                values[i], statuses[i] = fallback, "timeout"
                finished.append(i)
    order = list(range(n)) if ordered else finished
    out = pdf.iloc[order].copy()
    out["enrich_value"] = [values[i] for i in order]
    out["enrich_status"] = [statuses[i] for i in order]
    return out


def service_lookup(url_template: str | None, timeout_s: float = 5.0) -> Callable[[dict], str] | None:
    """A lookup calling an HTTP JSON service, e.g. ``https://host/weather?sensor={sensor_id}``.

    Placeholders are filled from the row's key columns (URL-quoted); the reply
    body is returned as text.  Without a URL there is no lookup (``None``), and
    :func:`async_enrich` gives every row the fallback with status 'error'.
    """
    if not url_template:
        return None

    def lookup(row: dict) -> str:
        url = url_template.format(**{k: urllib.parse.quote(str(v)) for k, v in row.items()})
        with urllib.request.urlopen(url, timeout=timeout_s) as reply:
            body = reply.read().decode("utf-8")
        json.loads(body)
        return body
    return lookup
