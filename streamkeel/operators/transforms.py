"""Row-level operators: filters, labels, projections, unions and encodings.

All of them are narrow (no shuffle) except :func:`above_global_mean`, which
needs one global aggregate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.functions import text
from streamkeel.functions.rules import MAX_TEMPERATURE, MIN_TEMPERATURE
from streamkeel.functions.time import seconds_timestamp


def filter_threshold(readings: DataFrame, threshold: float = 22.0) -> DataFrame:
    """Readings strictly hotter than ``threshold``; null values never pass."""
    return readings.where(F.col("temperature") > F.lit(threshold)) \
        .select("seq", "sensor_id", "ts_ms", "temperature")


def flat_map_warnings(readings: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Two warning lines per reading above ``threshold``: one names the sensor, one the value."""
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"),
                 F.concat(F.lit("high temperature warning: "),
                          F.coalesce(F.col("sensor_id"), F.lit("null"))).alias("message")),
        F.struct(F.lit(2).alias("line_no"),
                 F.concat(F.lit("temperature: "), text.double_text(F.col("temperature"))).alias("message")),
    )
    return readings.where(F.col("temperature") > F.lit(threshold)) \
        .select("seq", F.inline(lines))


def value_bands(readings: DataFrame, low_below: float = 20.0, high_from: float = 30.0) -> DataFrame:
    """Label low (< 20), normal (< 30) or high; a null value fails both tests and is high."""
    t = F.col("temperature")
    band = F.when(t < low_below, "low").when(t < high_from, "normal").otherwise("high")
    return readings.select("seq", "sensor_id", "temperature", band.alias("band"))


# Fixed sensor-to-area assignment: sensors 1 and 2 are east, 3 and 4 west, all others south.
EAST_SENSORS = ("sensor_1", "sensor_2")
WEST_SENSORS = ("sensor_3", "sensor_4")


def area_of(key: str = "sensor_id"):
    k = F.col(key)
    return (F.when(k.isin(*EAST_SENSORS), "east")
            .when(k.isin(*WEST_SENSORS), "west").otherwise("south"))


def key_to_area(readings: DataFrame) -> DataFrame:
    return readings.select("seq", "sensor_id", area_of().alias("area"))


def cleanse_readings(readings: DataFrame) -> DataFrame:
    """Drop null values, null out impossible ones, and label the raw value."""
    t = F.col("temperature")
    clean = F.when(t.between(MIN_TEMPERATURE, MAX_TEMPERATURE), t)
    quality = (F.when(t < 0, "abnormal").when(t < 20, "low")
               .when(t < 30, "normal").otherwise("high"))
    return readings.where(t.isNotNull()) \
        .select("seq", "sensor_id", clean.alias("clean_temperature"), quality.alias("quality"))


def threshold_levels(readings: DataFrame, high: float = 30.0, low: float = 18.0,
                     critical_high: float = 35.0, critical_low: float = 15.0,
                     also: tuple[str, ...] = ()) -> DataFrame:
    """Readings above ``high`` or below ``low`` with a graded level (unsorted), and the columns ``also``."""
    t = F.col("temperature")
    level = (F.when(t > critical_high, "critical_high").when(t < critical_low, "critical_low")
             .when(t > high, "warn_high").otherwise("warn_low"))
    return readings.where((t > high) | (t < low)) \
        .select("seq", "sensor_id", "temperature", level.alias("level"), *also)


def threshold_alerts(readings: DataFrame, **levels) -> DataFrame:
    """Graded alerts, hottest first (ties by arrival)."""
    return threshold_levels(readings, **levels).orderBy(F.col("temperature").desc(), "seq")


def above_global_mean(readings: DataFrame) -> DataFrame:
    """Readings hotter than the mean of all non-null temperatures of the table.

    The mean is an uncorrelated scalar subquery: one partial-aggregate pass,
    then a filter that needs no join.
    """
    mean = readings.select(F.avg("temperature")).scalar()
    return readings.where(F.col("temperature") > mean) \
        .select("seq", "sensor_id", "temperature")


def calibrate(readings: DataFrame, low_below: float = 20.0, high_above: float = 25.0,
              low_factor: float = 1.02, high_factor: float = 0.98) -> DataFrame:
    """Multiply by a factor chosen by temperature range."""
    t = F.col("temperature")
    factor = F.when(t < low_below, F.lit(low_factor)).when(t > high_above, F.lit(high_factor)) \
        .otherwise(F.lit(1.0))
    return readings.where(t.isNotNull()) \
        .select("seq", "sensor_id", "temperature", factor.alias("factor")) \
        .withColumn("calibrated", F.col("temperature") * F.col("factor"))


def reading_normalize(readings: DataFrame) -> DataFrame:
    """Typed helper columns: sensor number, last key character, whole-second time, formatted value."""
    key = F.col("sensor_id")
    suffix = F.trim(F.substring(key, 8, 1 << 30))
    sensor_num = F.when(suffix.rlike(r"^[0-9]+\z"), suffix.try_cast("int"))
    last_char = F.when(F.length(key) > 0, F.substring(key, -1, 1))
    t = F.col("temperature")
    return readings.select(
        "seq",
        sensor_num.alias("sensor_num"),
        last_char.alias("last_char"),
        seconds_timestamp(F.col("ts_ms")).alias("event_time"),
        text.two_decimals(t).alias("temp_text"),
        t.cast("int").alias("temp_int"),
    )


def json_encode(readings: DataFrame) -> DataFrame:
    """Each reading as compact UTF-8 JSON bytes."""
    payload = text.utf8(text.json_reading(F.col("sensor_id"), F.col("ts_ms"), F.col("temperature")))
    return readings.select("seq", payload.alias("payload"))


def csv_encode(readings: DataFrame) -> DataFrame:
    """Each reading as one ``key,ts,value`` line, value to two decimals."""
    line = text.csv_line(F.col("sensor_id"), F.col("ts_ms"), F.col("temperature"))
    return readings.select("seq", line.alias("line"))


def unified_event_feed(readings: DataFrame, order_events: DataFrame, logins: DataFrame) -> DataFrame:
    """Bag union of three event kinds into one typed feed with a source tag."""
    r = readings.select(F.lit("reading").alias("source"), F.col("seq").alias("source_id"),
                        F.col("sensor_id").alias("entity"), "ts_ms",
                        F.col("temperature").alias("value"), F.lit(None).cast("string").alias("label"))
    o = order_events.select(F.lit("order").alias("source"), F.col("event_id").alias("source_id"),
                            F.col("order_id").alias("entity"), "ts_ms",
                            F.col("amount").alias("value"), F.col("event_type").alias("label"))
    lg = logins.select(F.lit("login").alias("source"), F.col("attempt_id").alias("source_id"),
                       F.col("user_id").alias("entity"), "ts_ms",
                       F.lit(None).cast("double").alias("value"), F.col("status").alias("label"))
    return r.unionByName(o).unionByName(lg)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name: every row of every input, repeats kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def limit_rows(readings: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` readings, no order asked for."""
    return readings.select("seq", "sensor_id", "ts_ms", "temperature").limit(n)
