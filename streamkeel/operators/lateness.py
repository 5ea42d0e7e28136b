"""Watermarks and late data, replayed over a table in arrival order.

A bounded out-of-order watermark is global: before row ``r`` it is the largest
event time among all rows that arrived earlier (smaller ``seq``), minus the
delay.  :func:`with_watermark_ms` computes it with the range-cut global scan of
:func:`with_prior_max`, so no step needs all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamkeel.functions.rules import has_key
from streamkeel.functions.time import floor_to, ms_to_timestamp
from streamkeel.operators.sequence import deal, tasks_for, with_prior_max


def with_watermark_ms(readings: DataFrame, delay_ms: int = 5_000, out: str = "wm_ms") -> DataFrame:
    """Each row with the watermark it met on arrival (null for the first arrival)."""
    return with_prior_max(readings, "seq", "ts_ms", "_prior") \
        .withColumn(out, F.col("_prior") - F.lit(delay_ms)).drop("_prior")


def watermark_lateness_audit(readings: DataFrame, delay_ms: int = 5_000) -> DataFrame:
    """Every reading with its watermark and whether its event time was already behind it."""
    d = with_watermark_ms(readings.select("seq", "ts_ms"), delay_ms)
    behind = F.coalesce(F.col("ts_ms") < F.col("wm_ms"), F.lit(False))
    return d.select("seq", "ts_ms", "wm_ms", behind.alias("behind"))


def out_of_order_audit(readings: DataFrame) -> DataFrame:
    """Readings whose event time is older than some earlier arrival, with the lag."""
    d = with_prior_max(readings.select("seq", "sensor_id", "ts_ms"), "seq", "ts_ms", "prior_max_ts_ms")
    return d.where(F.col("ts_ms") < F.col("prior_max_ts_ms")) \
        .select("seq", "sensor_id", "ts_ms", "prior_max_ts_ms",
                (F.col("prior_max_ts_ms") - F.col("ts_ms")).alias("lag_ms"))


def lateness_status(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 5_000,
                    lateness_ms: int = 2_000) -> DataFrame:
    """Label rows on_time, late_accepted or dropped against their window and watermark.

    The watermark comes from all rows; the labels are for rows with a key and a
    value.  With window end ``e``: on time if ``wm < e`` (or no watermark yet),
    accepted while ``wm < e + lateness_ms``, dropped after that.  Labels are taken
    before any aggregation so dropped rows can go to a late-data output.
    """
    d = with_watermark_ms(readings.select("seq", "sensor_id", "ts_ms", "temperature"), delay_ms)
    d = d.where(has_key() & F.col("temperature").isNotNull())
    start = floor_to(F.col("ts_ms"), size_ms)
    d = d.withColumn("window_start_ms", start).withColumn("window_end_ms", start + size_ms)
    wm, end = F.col("wm_ms"), F.col("window_end_ms")
    status = (F.when(wm.isNull() | (wm < end), "on_time")
              .when(wm < end + lateness_ms, "late_accepted").otherwise("dropped"))
    return d.withColumn("status", status)


def late_window_max(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 5_000,
                    lateness_ms: int = 2_000) -> DataFrame:
    """Per key and window: max over accepted rows and counts by lateness status."""
    d = deal(lateness_status(readings, size_ms, delay_ms, lateness_ms), tasks_for(readings), "sensor_id", "window_start_ms")
    st = F.col("status")
    return d.groupBy("sensor_id", "window_start_ms", "window_end_ms").agg(
        F.max(F.when(st != "dropped", F.col("temperature"))).alias("max_temp"),
        F.count_if(st == "on_time").alias("n_on_time"),
        F.count_if(st == "late_accepted").alias("n_late_accepted"),
        F.count_if(st == "dropped").alias("n_dropped"),
    ).select("sensor_id", ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
             ms_to_timestamp(F.col("window_end_ms")).alias("window_end"),
             "max_temp", "n_on_time", "n_late_accepted", "n_dropped")


def late_rows(readings: DataFrame, **kw) -> DataFrame:
    """The late-data output: rows dropped for lateness, kept rather than lost."""
    return lateness_status(readings, **kw).where(F.col("status") == "dropped")


def late_window_corrections(readings: DataFrame, **kw) -> DataFrame:
    """Windows whose published maximum is too low, or that were never published, because of dropped rows."""
    late = F.col("status") == "dropped"
    rows = deal(lateness_status(readings, **kw), tasks_for(readings), "sensor_id", "window_start_ms")
    return rows.groupBy("sensor_id", "window_start_ms", "window_end_ms").agg(
        F.max(F.when(~late, F.col("temperature"))).alias("published_max"), F.max("temperature").alias("corrected_max"),
        F.count_if(late).alias("n_late")).where("published_max IS NULL OR published_max < corrected_max").select(
            "sensor_id", ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
            ms_to_timestamp(F.col("window_end_ms")).alias("window_end"), "published_max", "corrected_max", "n_late")


def window_firing_audit(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 5_000) -> DataFrame:
    """Per key and window: on-time count and the watermark value at which it fired.

    The watermark after row ``r`` is ``P(r) - delay`` with ``P`` the running
    maximum of event time in arrival order.  A window ending at ``e`` fires at the
    smallest such value reaching ``e``.  Every value of ``P`` is mapped to the
    last window end it reaches; the smallest value per end, carried backwards to
    earlier ends, gives the firing watermark.  That table has one row per window
    end, so the backward scan's size follows the time span, not the row count.
    """
    base = readings.select("seq", "sensor_id", "ts_ms", "temperature")
    d = with_prior_max(base, "seq", "ts_ms", "_prior")
    d = d.withColumn("_upto", F.greatest(F.col("_prior"), F.col("ts_ms")))
    d = d.withColumn("wm_ms", F.col("_prior") - F.lit(delay_ms))
    start = floor_to(F.col("ts_ms"), size_ms)
    end = start + size_ms
    counted = d.where(has_key() & F.col("temperature").isNotNull()) \
        .withColumn("_start", start).withColumn("_end", end)
    on_time = F.col("wm_ms").isNull() | (F.col("wm_ms") < F.col("_end"))
    windows = deal(counted.where(on_time).select("sensor_id", "_start", "_end"), tasks_for(readings), "sensor_id", "_start") \
        .groupBy("sensor_id", "_start", "_end").agg(F.count(F.lit(1)).alias("n_on_time"))

    wm_after = F.col("_upto") - F.lit(delay_ms)
    reach = floor_to(wm_after, size_ms)  # last window end (a multiple of size) at or below it
    per_end = d.groupBy(reach.alias("_e")).agg(F.min(wm_after).alias("_fire"))
    ends = windows.select(F.col("_end").alias("_e")).distinct()
    both = ends.join(per_end, "_e", "full")
    later = Window.orderBy(F.col("_e").desc()).rowsBetween(Window.unboundedPreceding, 0)
    fire = both.select("_e", F.min("_fire").over(later).alias("fire_wm_ms"))
    return windows.join(fire, windows["_end"] == fire["_e"], "left").select(
        "sensor_id", ms_to_timestamp(F.col("_start")).alias("window_start"),
        ms_to_timestamp(F.col("_end")).alias("window_end"), "n_on_time", "fire_wm_ms")


def watermark_progress(readings: DataFrame, delay_ms: int = 3_000) -> DataFrame:
    """Per arrival minute: rows so far, largest event time so far and the watermark."""
    minute = F.date_trunc("minute", F.col("ingest_ts"))
    per_min = readings.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("ts_ms").alias("_mx"))
    upto = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_min.select(
        "minute", F.sum("_n").over(upto).alias("rows_so_far"),
        F.max("_mx").over(upto).alias("max_ts_ms")) \
        .withColumn("watermark_ms", F.col("max_ts_ms") - F.lit(delay_ms))
