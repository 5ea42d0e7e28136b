"""Reports that combine several operators into one result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.rules import has_key, in_range
from streamkeel.functions.time import floor_to, ms_to_timestamp
from streamkeel.operators import patterns, running, timers
from streamkeel.operators.routing import first_valid_arrivals
from streamkeel.operators.sequence import tasks_for


def with_quality_route(readings: DataFrame) -> DataFrame:
    """Keyed readings with route 'invalid', 'duplicate' (an earlier valid copy exists) or 'main'."""
    firsts = first_valid_arrivals(readings)
    t = F.col("temperature")
    route = (F.when(t.isNull() | ~in_range(), "invalid")
             .when(F.col("_first_valid") < F.col("seq"), "duplicate").otherwise("main"))
    return readings.where(has_key()).join(firsts, ["sensor_id", "ts_ms"], "left") \
        .withColumn("route", route).drop("_first_valid")


def hourly_sensor_report(readings: DataFrame, high_above: float = 30.0,
                         low_below: float = 18.0) -> DataFrame:
    """Per key and event-time hour: counts by route, clean-value stats and threshold alerts."""
    d = with_quality_route(readings)
    r, t = F.col("route"), F.col("temperature")
    main_t = F.when(r == "main", t)
    hour = ms_to_timestamp(floor_to(F.col("ts_ms"), 3_600_000))
    return d.groupBy("sensor_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(r == "invalid").alias("n_invalid"),
        F.count_if(r == "duplicate").alias("n_duplicate"),
        F.count_if(r == "main").alias("n_main"),
        F.avg(main_t).alias("avg_temp"), F.min(main_t).alias("min_temp"),
        F.max(main_t).alias("max_temp"),
        F.count_if((r == "main") & ((t > high_above) | (t < low_below))).alias("n_alerts"))


def order_funnel_report(order_events: DataFrame, pay_within_ms: int = 900_000) -> DataFrame:
    """Per hour of creation: created, paid in time, timed out, cancelled, paid amount, conversion."""
    creates = patterns.order_creates_with_payment(order_events, pay_within_ms)
    ev = patterns.order_events_clean(order_events)
    cancelled = ev.groupBy("order_id").agg(
        F.max(F.col("event_type") == "cancel").alias("_cancelled"))
    d = creates.join(cancelled, "order_id", "left")
    hour = ms_to_timestamp(floor_to(F.col("create_ts_ms"), 3_600_000))
    paid = F.col("paid")
    return d.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_created"), F.count_if(paid).alias("n_paid"),
        F.count_if(~paid).alias("n_timed_out"),
        F.count_if(F.coalesce(F.col("_cancelled"), F.lit(False))).alias("n_cancelled"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0.0)).alias("paid_amount"),
    ).withColumn("conversion_pct", 100.0 * F.col("n_paid") / F.col("n_created"))


def area_window_dashboard(readings: DataFrame, meta: DataFrame, size_ms: int = 300_000) -> DataFrame:
    """Per area and event-time window: reporting keys, clean rows, mean and max value."""
    clean = with_quality_route(readings).where(F.col("route") == "main")
    dim = meta.select("sensor_id", F.col("area").alias("_area"))
    d = clean.join(dim, "sensor_id", "left") \
        .withColumn("area", F.coalesce(F.col("_area"), F.lit("unknown")))
    start = floor_to(F.col("ts_ms"), size_ms)
    return d.groupBy("area", start.alias("_s")).agg(
        F.count_distinct("sensor_id").alias("n_sensors"), F.count(F.lit(1)).alias("n_rows"),
        F.avg("temperature").alias("avg_temp"), F.max("temperature").alias("max_temp"),
    ).select("area", ms_to_timestamp(F.col("_s")).alias("window_start"),
             ms_to_timestamp(F.col("_s") + F.lit(size_ms)).alias("window_end"),
             "n_sensors", "n_rows", "avg_temp", "max_temp")


def topic_workshop_report(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Per workshop and hour: sensors, readings, mean and largest temperature of the sensor topics.

    ``readings`` are those of :func:`streamkeel.sources.topics.topic_readings`.  A reading delivered on
    several topics counts once, with the value that the broker had first.
    """
    arrival = F.struct("broker_ts", "topic", "partition", "offset")
    once = readings.where("reason IS NULL").groupBy("sensor_id", "ts_ms").agg(F.min_by("temperature", arrival).alias("temperature"))
    workshop = F.coalesce("workshop", F.lit("unknown"))
    return once.join(meta.select("sensor_id", "workshop"), "sensor_id", "left").groupBy(
        workshop.alias("workshop"), ms_to_timestamp(floor_to(F.col("ts_ms"), 3_600_000)).alias("hour")).agg(
            F.count_distinct("sensor_id").alias("n_sensors"), F.count("*").alias("n_readings"),
            F.avg("temperature").alias("avg_temp"), F.max("temperature").alias("max_temp"))


def sensor_alerts(readings: DataFrame) -> DataFrame:
    """Every alert of every detector, with its type and time ``at``.

    The detectors share one previous/next-row pass over the readings.
    """
    t = F.col("temperature")
    threshold = readings.where(has_key() & ((t > 30.0) | (t < 18.0))) \
        .select("sensor_id", F.lit("threshold").alias("alert_type"), F.col("ts_ms").alias("at"))
    tasks = tasks_for(readings)
    shared = timers.adjacent(readings, tasks=tasks)
    change = running.change_alerts(readings, prepared=shared) \
        .select("sensor_id", F.lit("change").alias("alert_type"), F.col("ts_ms").alias("at"))
    rise = timers.sustained_rise(readings, prepared=shared, tasks=tasks) \
        .select("sensor_id", F.lit("sustained_rise").alias("alert_type"), F.col("alert_ts_ms").alias("at"))
    idle = timers.inactivity_timeout(readings, prepared=shared).where(F.col("kind") == "timeout") \
        .select("sensor_id", F.lit("inactivity").alias("alert_type"), F.col("ts_ms").alias("at"))
    spikes = timers.spike_recovery(readings, prepared=shared, tasks=tasks) \
        .select("sensor_id", F.col("event").alias("alert_type"), F.col("event_ts_ms").alias("at"))
    return threshold.unionByName(change).unionByName(rise).unionByName(idle).unionByName(spikes)


def alert_digest(readings: DataFrame) -> DataFrame:
    """Per key and alert type: number of alerts raised by each detector and the first time."""
    return sensor_alerts(readings).groupBy("sensor_id", "alert_type").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.min("at").alias("first_ts_ms"))
