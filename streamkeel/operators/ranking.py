"""Top-n, leaderboards and keep-latest deduplication.

Rank-and-filter with a small ``n`` is planned as a group limit that keeps at most
``n`` rows per group in every task before the shuffle, so hot groups shrink to
``n`` rows early.  Keep-latest is an arg-max aggregate with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamkeel.functions.rules import has_key
from streamkeel.functions.time import floor_to, ms_to_timestamp
from streamkeel.operators.transforms import area_of


def top_n_per_key(readings: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` hottest readings of every key (ties by arrival)."""
    w = Window.partitionBy("sensor_id").orderBy(F.col("temperature").desc(), "seq")
    return readings.where(F.col("temperature").isNotNull()) \
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("sensor_id", "rank", "seq", "temperature")


def dedup_keep_latest(readings: DataFrame) -> DataFrame:
    """Per key, the reading with the latest event time (latest arrival among ties)."""
    best = F.max_by(F.struct("seq", "ts_ms", "temperature"), F.struct("ts_ms", "seq"))
    return readings.groupBy("sensor_id").agg(best.alias("_b")) \
        .select("sensor_id", "_b.seq", "_b.ts_ms", "_b.temperature")


def global_leaderboard(readings: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` hottest readings of the table with their rank.

    ``orderBy(...).limit(n)`` is a take-ordered: every task keeps its own top ``n``
    and only those reach the final merge; the rank is then taken over ``n`` rows.
    """
    top = readings.where(F.col("temperature").isNotNull()) \
        .orderBy(F.col("temperature").desc(), "seq").limit(n)
    w = Window.orderBy(F.col("temperature").desc(), "seq")
    return top.select(F.row_number().over(w).alias("rank"), "seq", "sensor_id", "temperature")


def top_n_per_area(readings: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` hottest readings in each area of the fixed key-to-area mapping."""
    w = Window.partitionBy("area").orderBy(F.col("temperature").desc(), "seq")
    return readings.where(F.col("temperature").isNotNull()) \
        .withColumn("area", area_of()) \
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("area", "rank", "seq", "sensor_id", "temperature")


def window_top_n(readings: DataFrame, size_ms: int = 60_000, n: int = 3) -> DataFrame:
    """In each event-time window, the ``n`` keys with the highest mean, labelled by window end."""
    start = floor_to(F.col("ts_ms"), size_ms)
    means = readings.where(has_key() & F.col("temperature").isNotNull()) \
        .groupBy(start.alias("_start"), "sensor_id").agg(F.avg("temperature").alias("avg_temp"))
    w = Window.partitionBy("_start").orderBy(F.col("avg_temp").desc(), "sensor_id")
    return means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select(ms_to_timestamp(F.col("_start") + F.lit(size_ms)).alias("window_end"),
                "rank", "sensor_id", "avg_temp")
