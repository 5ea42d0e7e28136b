"""Per-key running state, emitted for every reading.

These are the table forms of keyed state (value, list, map, reducing state):
running aggregates come from :func:`with_running`, previous-row state from
:func:`with_neighbors`.  Both cut each key into event-time slices, so a key
holding much of the data is scanned by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.rules import keyed_values
from streamkeel.operators.sequence import DEFAULT_SLICE_MS, Tasks, tasks_for, with_neighbors, with_running

ORDER = ["ts_ms", "seq"]


def _rows(readings: DataFrame) -> DataFrame:
    return keyed_values(readings).select("seq", "sensor_id", "ts_ms", "temperature")


def running_max(readings: DataFrame, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Each reading with its key's maximum so far."""
    out = with_running(_rows(readings), "sensor_id", ORDER,
                       {"max_so_far": ("max", F.col("temperature"))}, slice_ms, tasks=tasks_for(readings))
    return out.select("seq", "sensor_id", "max_so_far")


def rolling_reduce(readings: DataFrame, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Each reading's own event time beside its key's maximum so far."""
    out = with_running(_rows(readings), "sensor_id", ORDER,
                       {"max_so_far": ("max", F.col("temperature"))}, slice_ms, tasks=tasks_for(readings))
    return out.select("seq", "sensor_id", "ts_ms", "max_so_far")


def running_avg(readings: DataFrame, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Each reading with its key's mean and count so far."""
    out = with_running(_rows(readings), "sensor_id", ORDER,
                       {"_sum": ("sum", F.col("temperature")), "n_so_far": ("count", F.lit(1))},
                       slice_ms, tasks=tasks_for(readings))
    return out.select("seq", "sensor_id", (F.col("_sum") / F.col("n_so_far")).alias("avg_so_far"),
                      "n_so_far")


def rolling_max_by(readings: DataFrame, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Each reading with the whole hottest record so far of its key; ties keep the earliest."""
    best = F.struct(F.col("temperature").alias("t"), (-F.col("ts_ms")).alias("nts"),
                    (-F.col("seq")).alias("nseq"))
    out = with_running(_rows(readings), "sensor_id", ORDER, {"_best": ("max", best)}, slice_ms,
                       tasks=tasks_for(readings))
    return out.select("seq", "sensor_id", (-F.col("_best.nseq")).alias("best_seq"),
                      (-F.col("_best.nts")).alias("best_ts_ms"),
                      F.col("_best.t").alias("best_temperature"))


# Temperature bands of the running histogram; exactly 25 counts as high.
HISTOGRAM_BANDS = (("low", None, 20.0), ("moderate", 20.0, 25.0), ("high", 25.0, None))


def running_histogram(readings: DataFrame, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Each reading with its key's running count per band, listing only bands seen."""
    t = F.col("temperature")
    aggs = {}
    for name, lo, hi in HISTOGRAM_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= lo)
        if hi is not None:
            cond = cond & (t < hi)
        aggs[f"_n_{name}"] = ("sum", F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    out = with_running(_rows(readings), "sensor_id", ORDER, aggs, slice_ms, tasks=tasks_for(readings))
    entries = F.array(*[F.struct(F.lit(name).alias("key"), F.col(f"_n_{name}").alias("value"))
                        for name, _, _ in HISTOGRAM_BANDS])
    seen = F.filter(entries, lambda e: e["value"] > 0)
    return out.select("seq", "sensor_id", F.map_from_entries(seen).alias("counts"))


def recent_values(readings: DataFrame, n: int = 3, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Each reading with its key's last ``n`` values including it, oldest first."""
    out = with_neighbors(_rows(readings), "sensor_id", ORDER, ["temperature"], before=n - 1,
                         slice_ms=slice_ms, tasks=tasks_for(readings))
    recent = F.concat(F.col("prev_rows.temperature"), F.array(F.col("temperature")))
    return out.select("seq", "sensor_id", recent.alias("recent"))


def with_previous(readings: DataFrame, slice_ms: int = DEFAULT_SLICE_MS, keep: bool = False,
                  tasks: Tasks | None = None) -> DataFrame:
    """Usable rows with ``prev_ts`` and ``prev_temp`` of the key's previous row."""
    out = with_neighbors(_rows(readings), "sensor_id", ORDER, ["ts_ms", "temperature"], before=1,
                         slice_ms=slice_ms, keep=keep, tasks=tasks or tasks_for(readings))
    return out.withColumn("prev_ts", F.get(F.col("prev_rows"), 0)["ts_ms"]) \
        .withColumn("prev_temp", F.get(F.col("prev_rows"), 0)["temperature"]).drop("prev_rows")


def lag_change_rate(readings: DataFrame, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Previous value, difference and percent change per reading (first row: 0 percent)."""
    out = with_previous(readings, slice_ms)
    t, p = F.col("temperature"), F.col("prev_temp")
    pct = F.when(p.isNull(), F.lit(0.0)).otherwise(F.try_divide(100.0 * (t - p), p))
    return out.select("seq", "sensor_id", "temperature", "prev_temp", (t - p).alias("diff"),
                      pct.alias("pct_change"))


def change_alerts(readings: DataFrame, threshold: float = 1.0, forget_ms: int = 3_600_000,
                  slice_ms: int = DEFAULT_SLICE_MS, prepared: DataFrame | None = None) -> DataFrame:
    """Readings that moved by more than ``threshold`` from a previous value under ``forget_ms`` old.

    ``prepared`` may carry ``prev_ts`` and ``prev_temp`` already (see ``timers.adjacent``).
    """
    out = prepared if prepared is not None else with_previous(readings, slice_ms)
    counted = F.col("prev_ts").isNotNull() & (F.col("ts_ms") - F.col("prev_ts") < forget_ms)
    change = F.col("temperature") - F.col("prev_temp")
    return out.where(counted & (F.abs(change) > threshold)) \
        .select("seq", "sensor_id", "ts_ms", "prev_temp", change.alias("change"))


def running_stats_ttl(readings: DataFrame, ttl_ms: int = 600_000,
                      slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """First-seen flag, seconds since first seen, running mean and count, reset after ``ttl_ms`` idle."""
    tasks = tasks_for(readings)
    rows = with_previous(readings, slice_ms, keep=True, tasks=tasks)
    start = F.col("prev_ts").isNull() | (F.col("ts_ms") - F.col("prev_ts") >= ttl_ms)
    rows = rows.withColumn("is_first", start) \
        .withColumn("_start", F.when(start, 1).otherwise(0))
    rows = with_running(rows, "sensor_id", ORDER, {"_segment": ("sum", F.col("_start"))}, slice_ms)
    rows = with_running(rows, ["sensor_id", "_segment"], ORDER,
                        {"_sum": ("sum", F.col("temperature")), "n_so_far": ("count", F.lit(1)),
                         "_first_ts": ("min", F.col("ts_ms"))}, slice_ms, tasks=tasks)
    since = F.floor((F.col("ts_ms") - F.col("_first_ts")) / F.lit(1000.0)).cast("long")
    return rows.select("seq", "sensor_id", "is_first", since.alias("seconds_since_first"),
                       (F.col("_sum") / F.col("n_so_far")).alias("avg_so_far"), "n_so_far")
