"""Time windows (tumbling, hopping, sliding, cumulative, session) and count windows.

Time windows use Spark's ``window`` function on the event time, so the same
expression serves tables and streams; grouping by ``(key, window)`` is a hash
aggregate with partial aggregation.  Sessions and count windows need the order
of a key's rows; they use the sliced scans of :mod:`streamkeel.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.rules import keyed_values
from streamkeel.functions.time import floor_to, ms_to_timestamp
from streamkeel.operators.sequence import DEFAULT_SLICE_MS, Tasks, deal, partition_columns, tasks_for, with_neighbors, with_running

ORDER = ["ts_ms", "seq"]


def _duration(ms: int) -> str:
    return f"{ms} milliseconds"


def event_windows(df: DataFrame, size_ms: int, slide_ms: int | None = None) -> Column:
    """Spark window struct over the event time ``ts_ms`` (epoch-aligned, half-open)."""
    ts = ms_to_timestamp(F.col("ts_ms"))
    if slide_ms is None or slide_ms == size_ms:
        return F.window(ts, _duration(size_ms))
    return F.window(ts, _duration(size_ms), _duration(slide_ms))


def tumbling_stats(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per key and tumbling window: bounds, row count, mean, max and min."""
    t = F.col("temperature")
    return keyed_values(readings) \
        .groupBy("sensor_id", event_windows(readings, size_ms).alias("w")) \
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(t).alias("avg_temp"),
             F.max(t).alias("max_temp"), F.min(t).alias("min_temp")) \
        .select("sensor_id", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "n_rows", "avg_temp", "max_temp", "min_temp")


def tumbling_avg(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    return tumbling_stats(readings, size_ms).select("sensor_id", "window_start", "avg_temp")


def tumbling_with_bounds(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    return tumbling_stats(readings, size_ms) \
        .select("sensor_id", "window_start", "window_end", "n_rows", "avg_temp")


def event_time_tumble(readings: DataFrame, size_ms: int = 60_000) -> DataFrame:
    return tumbling_stats(readings, size_ms) \
        .select("sensor_id", "window_start", "window_end", "avg_temp", "max_temp", "min_temp", "n_rows")


def hop_avg(readings: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Per key, mean in windows of ``size_ms`` starting every ``slide_ms``."""
    return keyed_values(readings) \
        .groupBy("sensor_id", event_windows(readings, size_ms, slide_ms).alias("w")) \
        .agg(F.avg("temperature").alias("avg_temp")) \
        .select("sensor_id", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "avg_temp")


def sliding_max(readings: DataFrame, size_ms: int = 15_000, slide_ms: int = 5_000) -> DataFrame:
    """Per key, maximum in windows of ``size_ms`` starting every ``slide_ms``."""
    return keyed_values(readings) \
        .groupBy("sensor_id", event_windows(readings, size_ms, slide_ms).alias("w")) \
        .agg(F.max("temperature").alias("max_temp")) \
        .select("sensor_id", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "max_temp")


def halving_fold(values: Column) -> Column:
    """Fold an array left to right with ``a -> (a + v) / 2``, starting at its first element."""
    return F.aggregate(F.slice(values, 2, 1 << 30), F.get(values, 0), lambda a, v: (a + v) / 2)


def tumbling_halving_fold(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per key and tumbling window, the ordered halving fold of the values.

    A window of one key holds the readings of ``size_ms`` of event time, so the
    per-window list stays small; it is sorted by ``(ts_ms, seq)`` before folding.
    """
    row = F.struct("ts_ms", "seq", "temperature")
    grouped = keyed_values(readings) \
        .groupBy("sensor_id", event_windows(readings, size_ms).alias("w")) \
        .agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    return grouped.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        halving_fold(F.col("_rows.temperature")).alias("fold_value"),
        F.size("_rows").cast("long").alias("n_rows"),
        F.get(F.col("_rows"), 0)["ts_ms"].alias("first_ts_ms"))


def cumulate_windows(readings: DataFrame, max_ms: int = 300_000, step_ms: int = 60_000) -> DataFrame:
    """Cumulative windows: from each ``max_ms`` boundary, ends growing by ``step_ms``.

    Rows are summed per (key, base window, step); each step's partial sums feed
    every later end, so no row is copied more than ``max_ms / step_ms`` times
    after aggregation and never before it.
    """
    steps = max_ms // step_ms
    base = floor_to(F.col("ts_ms"), max_ms)
    step = F.floor((F.col("ts_ms") - base) / F.lit(float(step_ms))).cast("int")
    per_step = keyed_values(readings) \
        .groupBy("sensor_id", base.alias("_w"), step.alias("_step")) \
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("temperature").alias("_s"))
    ends = per_step.withColumn("_end", F.explode(F.sequence(F.col("_step") + 1, F.lit(steps))))
    return ends.groupBy("sensor_id", "_w", "_end") \
        .agg(F.sum("_n").alias("n_rows"), F.sum("_s").alias("sum_temp")) \
        .select("sensor_id", ms_to_timestamp(F.col("_w")).alias("window_start"),
                ms_to_timestamp(F.col("_w") + F.col("_end") * F.lit(step_ms)).alias("window_end"),
                "n_rows", "sum_temp")


def session_windows(readings: DataFrame, gap_ms: int = 5_000,
                    slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Per key, sessions split where the next row is more than ``gap_ms`` later.

    A gap of exactly ``gap_ms`` does not split.  The session id is a running
    count of session starts.  Each slice sums up its part of a session, and the
    parts are then a plain grouped aggregate.
    """
    tasks = tasks_for(readings)
    rows = keyed_values(readings).select("seq", "sensor_id", "ts_ms", "temperature")
    rows = with_neighbors(rows, "sensor_id", ORDER, ["ts_ms"], before=1, slice_ms=slice_ms,
                          keep=True, tasks=tasks)
    prev_ts = F.get(F.col("prev_rows"), 0)["ts_ms"]
    starts = F.when(prev_ts.isNull() | (F.col("ts_ms") - prev_ts > gap_ms), 1).otherwise(0)
    rows = rows.withColumn("_start", starts)
    rows = with_running(rows, "sensor_id", ORDER, {"_session": ("sum", F.col("_start"))},
                        slice_ms=slice_ms, keep=True)
    parts = rows.groupBy(*partition_columns(rows), "sensor_id", "_session").agg(
        F.min("ts_ms").alias("_first"), F.max("ts_ms").alias("_last"), F.count(F.lit(1)).alias("n_rows"),
        F.max(F.when(F.col("_start") == 1, F.col("temperature"))).alias("first_temperature"))
    return deal(parts, tasks, "sensor_id", "_session").groupBy("sensor_id", "_session").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("n_rows").alias("n_rows"), F.max("first_temperature").alias("first_temperature"),
    ).select("sensor_id", ms_to_timestamp(F.col("_first")).alias("session_start"),
             ms_to_timestamp(F.col("_last") + F.lit(gap_ms)).alias("session_end"),
             "n_rows", "first_temperature")


def with_row_numbers(rows: DataFrame, slice_ms: int = DEFAULT_SLICE_MS, keep: bool = False,
                     tasks: Tasks | None = None) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``(ts_ms, seq)`` order (column ``row_number``)."""
    return with_running(rows, "sensor_id", ORDER, {"row_number": ("count", F.lit(1))},
                        slice_ms=slice_ms, keep=keep, tasks=tasks)


def count_tumbling(readings: DataFrame, size: int = 5, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Per key, consecutive groups of ``size`` rows folded by halving; partial last group dropped."""
    rows = keyed_values(readings).select("seq", "sensor_id", "ts_ms", "temperature")
    rows = with_row_numbers(rows, slice_ms, tasks=tasks_for(readings))
    idx = F.floor((F.col("row_number") - 1) / F.lit(float(size))).cast("long")
    row = F.struct(F.col("row_number"), F.col("seq"), F.col("temperature"))
    groups = rows.groupBy("sensor_id", idx.alias("window_index")) \
        .agg(F.array_sort(F.collect_list(row)).alias("_rows")) \
        .where(F.size("_rows") == size)
    return groups.select("sensor_id", "window_index",
                         F.get(F.col("_rows"), 0)["seq"].alias("first_seq"),
                         F.get(F.col("_rows"), size - 1)["seq"].alias("last_seq"),
                         halving_fold(F.col("_rows.temperature")).alias("fold_value"))


def count_sliding(readings: DataFrame, size: int = 10, every: int = 5,
                  slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Per key, at every ``every``-th row the maximum of the last ``size`` rows."""
    rows = keyed_values(readings).select("seq", "sensor_id", "ts_ms", "temperature")
    rows = with_row_numbers(rows, slice_ms, keep=True, tasks=tasks_for(readings))
    rows = with_neighbors(rows, "sensor_id", ORDER, ["temperature"], before=size - 1,
                          slice_ms=slice_ms)
    last = F.concat(F.col("prev_rows.temperature"), F.array(F.col("temperature")))
    return rows.where(F.col("row_number") % every == 0) \
        .select("sensor_id", "row_number", "seq", F.array_max(last).alias("max_temp"))


TUMBLE_SQL = """
SELECT sensor_id,
       window.start AS window_start,
       window.end AS window_end,
       count(*) AS n_rows,
       avg(temperature) AS avg_temp
FROM {view}
WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL
GROUP BY sensor_id, window(timestamp_millis(ts_ms), '{size_ms} milliseconds')
"""


def tumbling_sql(readings: DataFrame, size_ms: int = 5_000, view: str = "readings_view") -> DataFrame:
    """Tumbling-window counts and means written in Spark SQL over a temporary view."""
    readings.createOrReplaceTempView(view)
    return readings.sparkSession.sql(TUMBLE_SQL.format(view=view, size_ms=size_ms))


def silences(readings: DataFrame, min_ms: int = 6_000, max_ms: int = 45_000,
             slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Per key, every silence between consecutive readings lasting ``min_ms`` to ``max_ms``.

    These are dropouts: longer than the reporting rhythm, shorter than a pause.
    """
    rows = keyed_values(readings).select("seq", "sensor_id", "ts_ms", "temperature")
    rows = with_neighbors(rows, "sensor_id", ORDER, ["seq", "ts_ms"], after=1, slice_ms=slice_ms,
                          tasks=tasks_for(readings))
    nxt = F.get(F.col("next_rows"), 0)
    gap = nxt["ts_ms"] - F.col("ts_ms")
    return rows.where(gap.between(min_ms, max_ms)).select(
        "sensor_id", F.col("seq").alias("before_seq"), nxt["seq"].alias("after_seq"),
        ms_to_timestamp(F.col("ts_ms")).alias("silent_from"),
        ms_to_timestamp(nxt["ts_ms"]).alias("silent_to"), gap.alias("silence_ms"))
