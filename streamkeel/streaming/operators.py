"""Stream forms of the operators: streaming DataFrame in, streaming DataFrame out.

Event time is ``ts_ms`` turned into a timestamp column ``event_time`` with a
bounded out-of-order watermark.  Filters that drop rows without a key are
written so that the end-of-input marker of a replay still reaches the watermark
(a pushed-down filter would otherwise remove it before the watermark sees it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.rules import has_key
from streamkeel.session import use_state_store
from streamkeel.streaming import processors as P
from streamkeel.streaming.replay import END_OF_INPUT_MS

# Orders and logins must not lose events that arrive late.  Their watermark stays this far
# behind the latest event, so only longer disorder than this can drop one.
LONGEST_DISORDER = "30 days"


def with_event_time(stream: DataFrame, delay: str, ts: str = "ts_ms") -> DataFrame:
    """Add ``event_time`` from epoch ms and a watermark ``delay`` behind the largest seen."""
    return stream.withColumn("event_time", F.timestamp_millis(F.col(ts))) \
        .withWatermark("event_time", delay)


def or_end_marker(cond: Column, ts: str = "ts_ms") -> Column:
    """``cond``, letting the end-of-input marker through as well."""
    return cond | (F.col(ts) == F.lit(END_OF_INPUT_MS))


def before_end(aggregated_ts: str) -> Column:
    """Drop the end-of-input marker's own group after an aggregation.

    The test is on an aggregated column on purpose: a filter on the grouping key
    would be pushed below the aggregate and the watermark and remove the marker
    before it can advance the watermark.
    """
    return F.col(aggregated_ts) < F.lit(END_OF_INPUT_MS)


def usable(stream: DataFrame) -> DataFrame:
    """Readings with a key and a value (and the end-of-input marker)."""
    return stream.where(or_end_marker(has_key() & F.col("temperature").isNotNull()))


def window_stats(readings: DataFrame, size: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """Per key one-minute window count and max, appended once the watermark closes the window."""
    s = usable(with_event_time(readings, delay))
    agg = s.groupBy("sensor_id", F.window("event_time", size).alias("w")) \
        .agg(F.count("temperature").alias("n_rows"), F.max("temperature").alias("max_temp"),
             F.max("ts_ms").alias("_last"))
    return agg.where(before_end("_last")).select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n_rows", "max_temp")


def _stateful(stream: DataFrame, keys: list[str], proc, columns: list[str], mode: str = "append",
              time_mode: str = "EventTime") -> DataFrame:
    use_state_store(stream.sparkSession)
    return stream.select(*keys, *columns).groupBy(*keys).transformWithStateInPandas(
        proc, proc.output_schema, mode, time_mode)


def order_outcomes(order_events: DataFrame, pay_within_ms: int = 900_000,
                   delay: str = LONGEST_DISORDER) -> DataFrame:
    """Per create event: 'paid' (first later pay in time) or 'timeout' once its deadline passes."""
    s = with_event_time(order_events, delay).withColumn("event_type", F.lower(F.trim("event_type")))
    return _stateful(s, ["order_id"], P.OrderTimeoutProcessor(pay_within_ms),
                     ["ts_ms", "event_id", "event_type", "user_id", "amount", "event_time"])


def login_failures(logins: DataFrame, within_ms: int = 300_000,
                   delay: str = LONGEST_DISORDER) -> DataFrame:
    s = with_event_time(logins, delay)
    return _stateful(s, ["user_id"], P.LoginFailureProcessor(within_ms),
                     ["ts_ms", "attempt_id", "status", "event_time"])


def page_views(behavior: DataFrame) -> DataFrame:
    """Updated (item, pv, uv) rows whenever an item's counts change."""
    return _stateful(behavior, ["item_id"], P.PageViewProcessor(), ["user_id", "behavior"],
                     time_mode="None")


def time_context(readings: DataFrame, delay: str = "5 seconds") -> DataFrame:
    s = with_event_time(readings, delay)
    return _stateful(s, ["sensor_id"], P.TimeContextProcessor(), ["seq", "ts_ms"],
                     time_mode="EventTime")


def lateness_labels(batch: DataFrame, watermark_ms, size_ms: int = 10_000,
                    lateness_ms: int = 2_000) -> DataFrame:
    """Label a micro-batch's rows against the watermark in force for that batch.

    ``watermark_ms`` is the largest event time of all earlier batches minus the
    delay (null before any); the status rule is the table form's (window end
    ``e``: on time while ``wm < e``, accepted while ``wm < e + lateness_ms``).
    """
    start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(size_ms))
    end = start + size_ms
    wm = F.lit(watermark_ms).cast("long")
    status = (F.when(wm.isNull() | (wm < end), "on_time")
              .when(wm < end + lateness_ms, "late_accepted").otherwise("dropped"))
    return batch.where(has_key() & F.col("temperature").isNotNull()).select(
        "seq", "sensor_id", "ts_ms", "temperature", wm.alias("wm_ms"),
        F.timestamp_millis(start).alias("window_start"), status.alias("status"))
