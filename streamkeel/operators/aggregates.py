"""Grouped and global aggregates.

All are hash aggregates with map-side partial aggregation, so a hot key is
pre-combined in every task before the shuffle and never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_stats(readings: DataFrame) -> DataFrame:
    """Per exact key: mean, max, min of non-null values, row count and value count."""
    t = F.col("temperature")
    return readings.groupBy("sensor_id").agg(
        F.avg(t).alias("avg_temp"), F.max(t).alias("max_temp"), F.min(t).alias("min_temp"),
        F.count(F.lit(1)).alias("n_rows"), F.count(t).alias("n_values"))


def grouped_having(readings: DataFrame, min_avg: float = 25.0) -> DataFrame:
    """Keys whose mean temperature exceeds ``min_avg``."""
    return readings.groupBy("sensor_id").agg(F.avg("temperature").alias("avg_temp")) \
        .where(F.col("avg_temp") > F.lit(min_avg))


def global_stats(readings: DataFrame) -> DataFrame:
    """One-row summary: rows, distinct keys, mean, extremes, sum, population stddev."""
    t = F.col("temperature")
    return readings.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sensor_id").alias("n_sensors"),
        F.avg(t).alias("avg_temp"), F.max(t).alias("max_temp"), F.min(t).alias("min_temp"),
        F.sum(t).alias("sum_temp"), F.stddev_pop(t).alias("stddev_pop_temp"))


def last_value_per_key(readings: DataFrame) -> DataFrame:
    """Per key, the last-arrived non-null value and the last-arrived event time."""
    t = F.col("temperature")
    return readings.groupBy("sensor_id").agg(
        F.max_by(t, F.when(t.isNotNull(), F.col("seq"))).alias("last_temperature"),
        F.max_by("ts_ms", "seq").alias("last_ts_ms"))


def page_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behaviour, trimmed and lower-cased, is a page view."""
    return behavior.where(F.lower(F.trim(F.col("behavior"))) == F.lit("pv"))


def page_pv_uv(behavior: DataFrame) -> DataFrame:
    """Per item: page views and exact distinct viewers."""
    return page_views(behavior).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))


def approx_page_uv(behavior: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per item: exact page views and a HyperLogLog++ estimate of distinct viewers.

    The sketch has a fixed size per item, so memory does not grow with viewers.
    """
    return page_views(behavior).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("uv_approx"))


def dashboard_metrics(readings: DataFrame, high_above: float = 30.0, low_below: float = 20.0) -> DataFrame:
    """One row: totals, distinct keys, mean and extremes, high and low counts, percent high."""
    t = F.col("temperature")
    return readings.agg(
        F.count(F.lit(1)).alias("total"), F.count_distinct("sensor_id").alias("sensors"),
        F.avg(t).alias("avg_temp"), F.max(t).alias("max_temp"), F.min(t).alias("min_temp"),
        F.count_if(t > high_above).alias("high_count"), F.count_if(t < low_below).alias("low_count"),
    ).withColumn("high_pct", F.try_divide(100.0 * F.col("high_count"), F.col("total")))


def item_conversion_funnel(behavior: DataFrame) -> DataFrame:
    """Per item, its viewers and how many of them put it in the cart or bought it after their first view."""
    kind = F.lower(F.trim(F.col("behavior")))

    def at(wanted: str):
        return F.when(kind == wanted, F.col("ts_ms"))

    users = behavior.groupBy("item_id", "user_id").agg(
        F.min(at("pv")).alias("viewed"), F.max(at("cart")).alias("carted"), F.max(at("buy")).alias("bought"))
    return users.where("viewed IS NOT NULL").groupBy("item_id").agg(
        F.count("*").alias("n_viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("n_carted"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("n_bought")).withColumn(
            "conversion_pct", 100.0 * F.col("n_bought") / F.col("n_viewers"))


def order_refund_audit(order_events: DataFrame, desk_refunds: DataFrame) -> DataFrame:
    """Orders refunded without a payment or paid twice, with the events that show it."""
    events = order_events.withColumn("kind", F.lower(F.trim(F.col("event_type")))).where("kind IN ('pay', 'refund')") \
        .groupBy(F.col("event_id").alias("id")).agg(F.first(F.struct("order_id", "kind", "amount")).alias("event"))
    desk = desk_refunds.where("order_id IS NOT NULL").groupBy(F.col("refund_id").alias("id")).agg(
        F.first(F.struct("order_id", F.lit("desk").alias("kind"), "amount")).alias("event"))
    every = events.unionByName(desk).select("id", "event.*")

    def ids(kind: str, name: str):
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.col("id")))).alias(name)

    def total(condition, name: str):
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0.0)).alias(name)

    orders = every.groupBy("order_id").agg(
        ids("pay", "pay_event_ids"), ids("refund", "refund_event_ids"), ids("desk", "desk_refund_ids"),
        total(F.col("kind") == "pay", "paid_amount"), total(F.col("kind") != "pay", "refunded_amount"))
    issue = F.when(F.size("pay_event_ids") == 0, "refund_without_pay").when(F.size("pay_event_ids") > 1, "paid_twice")
    return orders.select("order_id", issue.alias("issue"), *orders.columns[1:]).where("issue IS NOT NULL")
