"""What a reading says about the time after it: how long a sensor was hot, and where several were at once.

A reading holds until its sensor's next one, but no longer than ``hold_ms``.  Times are in epoch
milliseconds, a stretch includes its start and not its end.  Scans are sliced by time (see
:mod:`streamkeel.operators.sequence`), so a busy sensor or workshop is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.rules import is_valid, keyed_values
from streamkeel.functions.time import floor_to, ms_to_timestamp
from streamkeel.operators.running import ORDER
from streamkeel.operators.sequence import DEFAULT_SLICE_MS, Tasks, deal, narrowed, slice_of, tasks_for, with_neighbors, with_running

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def first_deliveries(readings: DataFrame, tasks: Tasks | None = None) -> DataFrame:
    """Valid readings, of those with the same sensor and time only the one that arrived first."""
    valid = readings.where(is_valid()).select("sensor_id", *ORDER, "temperature")
    return deal(valid, tasks, "sensor_id", "ts_ms").groupBy("sensor_id", "ts_ms").agg(F.min_by("temperature", "seq").alias("temperature"))


def held_readings(readings: DataFrame, hold_ms: int = 10_000, slice_ms: int = DEFAULT_SLICE_MS, tasks: Tasks | None = None) -> DataFrame:
    """First deliveries with ``until_ms``, the end of the time for which they hold."""
    rows = with_neighbors(first_deliveries(readings, tasks), "sensor_id", ["ts_ms"], ["ts_ms"], after=1, slice_ms=slice_ms, tasks=tasks)
    return rows.withColumn("until_ms", F.least(F.get("next_rows", 0)["ts_ms"], F.col("ts_ms") + hold_ms)).drop("next_rows")


def thermal_stress_report(readings: DataFrame, hot_above: float = 30.0, cold_below: float = 18.0, hold_ms: int = 10_000,
                          slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Per sensor and day: time observed, hot and cold, the mean weighted by time, and the largest climb."""
    tasks = tasks_for(readings)
    day = F.floor(F.col("ts_ms") / F.lit(float(DAY_MS))).cast("int")
    rows = held_readings(readings, hold_ms, slice_ms, tasks).withColumn("_day", day).withColumn("_held", F.col("until_ms") - F.col("ts_ms"))
    t, held = F.col("temperature"), F.col("_held")
    rows = with_running(rows, ["sensor_id", "_day"], ["ts_ms"], {"_lowest": ("min", t)}, slice_ms, tasks=tasks)
    return rows.groupBy("sensor_id", "_day").agg(
        F.sum(held).alias("observed_ms"), (F.sum(t * held) / F.sum(held)).alias("avg_temp"),
        F.sum(F.when(t > hot_above, held).otherwise(0)).alias("hot_ms"), F.sum(F.when(t < cold_below, held).otherwise(0)).alias("cold_ms"),
        F.max(t - F.col("_lowest")).alias("max_rise")).select(
            "sensor_id", F.date_from_unix_date("_day").alias("day"), "observed_ms", "avg_temp", "hot_ms", "cold_ms", "max_rise")


def confirmed_heat_incidents(readings: DataFrame, meta: DataFrame, hot_above: float = 30.0, sensors: int = 2, hold_ms: int = 10_000,
                             slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Stretches in which at least ``sensors`` sensors of one workshop were hot at every moment.

    The number of hot sensors is a running sum over the times at which one becomes hot or stops being it.
    A hot reading belongs to the incident open at its start and to those that begin while it holds.
    """
    tasks = tasks_for(readings)
    workshops = meta.where("workshop IS NOT NULL").select("sensor_id", "workshop")
    hot = held_readings(readings, hold_ms, slice_ms, tasks).where(F.col("temperature") > hot_above).join(workshops, "sensor_id")
    steps = F.array(F.struct(F.col("ts_ms").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until_ms").alias("at"), F.lit(-1).alias("step")))
    if tasks is not None:
        slice_ms = narrowed(slice_ms, readings)  # a workshop may have a good part of all readings
    edges = hot.select("workshop", F.inline(steps)).groupBy("workshop", "at").agg(F.sum("step").alias("step"))
    edges = with_running(edges, "workshop", ["at"], {"_hot": ("sum", F.col("step"))}, slice_ms, tasks=tasks)
    confirmed, before = F.col("_hot") >= sensors, F.col("_hot") - F.col("step") >= sensors
    turns = with_neighbors(edges.where(confirmed != before).select("workshop", "at", confirmed.alias("_begins")),
                           "workshop", ["at"], ["at"], after=1, slice_ms=slice_ms)
    incidents = turns.where("_begins").select("workshop", F.col("at").alias("start_ms"), F.get("next_rows", 0)["at"].alias("end_ms"))

    both = incidents.select("workshop", F.col("start_ms").alias("ts_ms"), F.lit(0).alias("_side"), F.struct("start_ms", "end_ms").alias("_incident")) \
        .unionByName(hot.withColumn("_side", F.lit(1)), allowMissingColumns=True)
    opened = with_running(both, "workshop", ["ts_ms", "_side"], {"_open": ("max", F.col("_incident"))}, slice_ms, tasks=tasks) \
        .where("_side = 1 AND _open.end_ms > ts_ms").select("workshop", "_open.*", "sensor_id", "temperature")
    stretches = F.sequence(slice_of("ts_ms", hold_ms), slice_of("until_ms", hold_ms))
    begun = hot.withColumn("_stretch", F.explode(stretches)).join(
        incidents.withColumn("_stretch", slice_of("start_ms", hold_ms)), ["workshop", "_stretch"]).where(
            "start_ms > ts_ms AND start_ms < until_ms").select(*opened.columns)
    return opened.unionByName(begun).groupBy("workshop", "start_ms", "end_ms").agg(
        F.count_distinct("sensor_id").alias("n_sensors"), F.max("temperature").alias("max_temp"))


def sensor_drift_report(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Each sensor's hourly mean beside the median of the other sensors of its workshop.

    Leaving out one value moves the median by one place at most, so the three middle means of a workshop
    and hour give every sensor's answer.
    """
    hourly = first_deliveries(readings).groupBy("sensor_id", floor_to(F.col("ts_ms"), HOUR_MS).alias("_hour")).agg(
        F.avg("temperature").alias("avg_temp"))
    hourly = hourly.join(meta.where("workshop IS NOT NULL").select("sensor_id", "workshop"), "sensor_id")
    group = ["workshop", "_hour"]
    ranked = with_running(hourly.withColumn("_at", F.lit(0).cast("long")), group, ["_at", "avg_temp", "sensor_id"],
                          {"_place": ("count", F.lit(1))}, 1)
    counted = ranked.join(hourly.groupBy(*group).agg((F.count("*") - 1).alias("n_neighbours")), group).where("n_neighbours > 0")
    # Places of the two middle values among the neighbours; they are the same for an odd number.
    low, high = F.floor((F.col("n_neighbours") + 1) / 2), F.floor(F.col("n_neighbours") / 2) + 1
    middle = counted.groupBy(*group).agg(*[
        F.max(F.when(F.col("_place") == place + more, F.col("avg_temp"))).alias(f"_{name}{more}")
        for name, place in (("low", low), ("high", high)) for more in (0, 1)])

    def without_own(name, place):
        return F.when(F.col("_place") <= place, F.col(f"_{name}1")).otherwise(F.col(f"_{name}0"))

    return counted.join(middle, group).select(
        "sensor_id", ms_to_timestamp(F.col("_hour")).alias("hour"), "workshop", "avg_temp", "n_neighbours",
        ((without_own("low", low) + without_own("high", high)) / 2).alias("neighbour_temp"))


def sensor_fault_report(readings: DataFrame, high_above: float = 30.0, low_below: float = 15.0, within_ms: int = 30_000,
                        silence_ms: int = 10_000, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Sensors that read high, then very low one or more times, and then fell silent."""
    t, key = F.col("temperature"), "sensor_id"
    rows = with_neighbors(keyed_values(readings).select(key, *ORDER, "temperature"), key, ORDER, ["ts_ms"], after=1, slice_ms=slice_ms, keep=True,
                          tasks=tasks_for(readings))
    rows = rows.withColumn("_next_ms", F.get("next_rows", 0)["ts_ms"]).drop("next_rows")
    # A run of low readings is numbered by the other readings before it.
    rows = with_running(rows, key, ORDER, {"_high": ("max", F.when(t > high_above, F.struct(*ORDER))),
                                           "_run": ("sum", (t >= low_below).cast("long"))}, slice_ms)
    runs = rows.where(t < low_below).groupBy(key, "_run").agg(
        F.min(F.struct(*ORDER, "_high")).alias("first"), F.max(F.struct(*ORDER, "_next_ms")).alias("last"), F.count("*").alias("n_low"))
    silent = F.col("last._next_ms") - F.col("last.ts_ms")
    return runs.where((F.col("first.ts_ms") - F.col("first._high.ts_ms") < within_ms) & (silent.isNull() | (silent >= silence_ms))).select(
        key, F.col("first._high.seq").alias("high_seq"), F.col("first.seq").alias("first_low_seq"), "n_low",
        F.col("last.ts_ms").alias("silent_from_ms"), silent.alias("silent_ms"))
