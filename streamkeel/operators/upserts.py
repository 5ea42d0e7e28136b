"""Keyed merge semantics for tables fed by readings.

These compute what a keyed target holds after the readings are merged in, as
DataFrames; :mod:`streamkeel.sources.jdbc` applies the same merges to database
tables.  Per-key picks are arg-max aggregates (partial aggregation, skew-safe).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.rules import has_key, is_valid


def latest_arrivals(readings: DataFrame) -> DataFrame:
    """Per key, the reading that arrived last (largest seq) among usable readings."""
    usable = readings.where(has_key() & F.col("temperature").isNotNull())
    return usable.groupBy("sensor_id").agg(
        F.max_by(F.struct("ts_ms", "temperature"), F.col("seq")).alias("_r")) \
        .select("sensor_id", "_r.ts_ms", "_r.temperature")


def merge_latest(target: DataFrame, readings: DataFrame) -> DataFrame:
    """Insert or overwrite by key: the last-arrived reading wins, with no event-time guard."""
    upd = latest_arrivals(readings).withColumnRenamed("ts_ms", "_u_ts") \
        .withColumnRenamed("temperature", "_u_t")
    t = target.select("sensor_id", "ts_ms", "temperature", "updated_at")
    j = t.join(upd, "sensor_id", "full")
    hit = F.col("_u_ts").isNotNull()
    return j.select(
        "sensor_id",
        F.when(hit, F.col("_u_ts")).otherwise(F.col("ts_ms")).alias("ts_ms"),
        F.when(hit, F.col("_u_t")).otherwise(F.col("temperature")).alias("temperature"),
        F.when(hit, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"))


def update_matched(target: DataFrame, readings: DataFrame) -> DataFrame:
    """Set the value of target rows matched on (key, event time); insert nothing."""
    usable = readings.where(has_key() & F.col("temperature").isNotNull())
    keys = target.select("sensor_id", "ts_ms")
    # Only readings that hit a target row are aggregated: a semi-join first.
    upd = usable.join(keys, ["sensor_id", "ts_ms"], "left_semi").groupBy("sensor_id", "ts_ms").agg(
        F.max_by("temperature", "seq").alias("_u_t"))
    j = target.select("sensor_id", "ts_ms", "temperature").join(upd, ["sensor_id", "ts_ms"], "left")
    return j.select("sensor_id", "ts_ms",
                    F.coalesce(F.col("_u_t"), F.col("temperature")).alias("temperature"),
                    F.col("_u_t").isNotNull().alias("changed"))


def sensor_stats(readings: DataFrame) -> DataFrame:
    """Per non-null key: mean, max, min of values, row count and the update time."""
    t = F.col("temperature")
    return readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.avg(t).alias("avg_temperature"), F.max(t).alias("max_temperature"),
        F.min(t).alias("min_temperature"), F.count(F.lit(1)).alias("data_count"),
    ).select(F.col("sensor_id").alias("sensorId"), "avg_temperature", "max_temperature",
             "min_temperature", "data_count", F.current_timestamp().alias("update_time"))


def valid_with_ids(readings: DataFrame) -> DataFrame:
    """Valid readings with a generated unique 64-bit id and a write time."""
    return readings.where(is_valid()).select(
        F.monotonically_increasing_id().alias("id"), "seq", "sensor_id", "ts_ms", "temperature",
        F.current_timestamp().alias("created_at"))
