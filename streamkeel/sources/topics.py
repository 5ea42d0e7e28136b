"""Message-topic records: decoding, routing, replay and Kafka wiring.

A topic record is identified by ``(topic, partition, offset)``; redelivered
copies of a record are merged before any other work (a hash aggregate with
partial aggregation, so a hot group of copies is combined early).  The decoders
use Spark's own JSON and regular-expression functions, never a Python parser.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkeel.functions.rules import in_range
from streamkeel.functions.time import seconds_timestamp

RECORD_ID = ["topic", "partition", "offset"]

# Field layout of JSON sensor messages; every field is read as text first so
# that quoted numbers and numbers are treated alike, then cast.
SENSOR_JSON_FIELDS = T.StructType([
    T.StructField("sensorId", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("ts", T.StringType()),
])


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` value when rows with equal keys are copies of each other.

    A grouped aggregate (partial aggregation before the shuffle, so a large group
    of copies is combined in every task) that keeps any of the identical rows.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)


def distinct_records(payloads: DataFrame) -> DataFrame:
    """One row per record id; redelivered copies are identical and merged."""
    return one_per_key(payloads, RECORD_ID)


def of_topic(payloads: DataFrame, topic: str) -> DataFrame:
    return payloads.where(F.col("topic") == F.lit(topic))


def is_json_object(value: Column) -> Column:
    """True when the text is one complete JSON object (false for null and other text).

    The parser stops at the end of the first object.  Put into an array, alone and with a number
    behind it, the text must give one element and two: anything after the object breaks one of them.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    # Those functions also take single quotes and NaN, which are no JSON.
    strict = F.from_json(value, "_broken string", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                                                   "columnNameOfCorruptRecord": "_broken"})["_broken"].isNull()
    return F.coalesce(F.json_object_keys(value).isNotNull() & alone & followed & strict, F.lit(False))


def number(text: Column, pattern: str, kind: str) -> Column:
    """The number that the whole text is, or null."""
    return F.when(text.rlike(pattern), text.try_cast(kind))


def decode_sensor_json(value: Column) -> Column:
    """Struct ``(parsed, sensor_id, temperature, ts_ms)``; decoded fields are null unless parsed."""
    ok = is_json_object(value)
    body = F.from_json(value, SENSOR_JSON_FIELDS)
    return F.struct(
        ok.alias("parsed"),
        F.when(ok, body["sensorId"]).alias("sensor_id"),
        F.when(ok, number(body["temperature"], DECIMAL_TEXT, "double")).alias("temperature"),
        F.when(ok, number(body["ts"], DECIMAL_TEXT, "long")).alias("ts_ms"))


def payload_json_decode(payloads: DataFrame, topic: str = "sensor-json") -> DataFrame:
    """Typed readings from JSON messages, flagging records that are not JSON objects."""
    d = distinct_records(of_topic(payloads, topic)) \
        .select("partition", "offset", decode_sensor_json(F.col("value")).alias("r"))
    return d.select("partition", "offset", "r.parsed", "r.sensor_id", "r.temperature", "r.ts_ms",
                    seconds_timestamp(F.col("r.ts_ms")).alias("event_time"))


# A whole integer: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decode_sensor_csv(value: Column) -> Column:
    """Struct ``(ok, sensor_id, ts_ms, temperature)`` from a ``key,ts,value`` line.

    The line is split on commas with trailing empty fields dropped; it is
    accepted with exactly three fields, an integer time that fits 64 bits and a
    decimal value (spaces around the value allowed).
    """
    fields = F.split(F.regexp_replace(value, ",+$", ""), ",", -1)
    ts_text, v_text = fields[1], F.trim(fields[2])
    ts, v = number(ts_text, INTEGER_TEXT, "long"), number(v_text, DECIMAL_TEXT, "double")
    ok = value.isNotNull() & (F.length(value) > 0) & (F.size(fields) == 3) \
        & ts.isNotNull() & v.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(ok.alias("ok"), F.when(ok, fields[0]).alias("sensor_id"),
                    F.when(ok, ts).alias("ts_ms"), F.when(ok, v).alias("temperature"))


def payload_csv_decode(payloads: DataFrame, topic: str = "sensor-csv") -> DataFrame:
    """Typed readings from comma-separated messages; bad lines have ok = false."""
    return distinct_records(of_topic(payloads, topic)) \
        .select("partition", "offset", decode_sensor_csv(F.col("value")).alias("r")) \
        .select("partition", "offset", "r.ok", "r.sensor_id", "r.ts_ms", "r.temperature")


def decode_fault(topic: Column, value: Column) -> Column:
    """Why a record of a sensor topic can't be decoded into a whole reading; null when it can."""
    json, text = decode_sensor_json(value), F.split(F.regexp_replace(value, ",+\\z", ""), ",", -1)
    return F.when(value.isNull(), "null_value").when(
        topic == "sensor-json",
        F.when(~json["parsed"], "not_json").when(json["sensor_id"].isNull(), "no_sensor_id")
        .when(json["temperature"].isNull(), "no_temperature").when(json["ts_ms"].isNull(), "no_ts")).otherwise(
        F.when((value == "") | (F.size(text) != 3), "field_count")
        .when(number(F.get(text, 1), INTEGER_TEXT, "long").isNull(), "bad_ts")
        .when(number(F.trim(F.get(text, 2)), DECIMAL_TEXT, "double").isNull(), "bad_temperature"))


def payload_decode_quality(payloads: DataFrame) -> DataFrame:
    """Per sensor topic and hour: records decoded, quarantined by reason, and delivered again."""
    sensor = payloads.where(F.col("topic").isin("sensor-json", "sensor-csv"))
    record = sensor.groupBy(*RECORD_ID).agg(F.min("broker_ts").alias("broker_ts"), F.first("value").alias("value"),
                                            (F.count("*") - 1).alias("again"))
    judged = record.withColumn("reason", decode_fault(F.col("topic"), F.col("value"))).select(
        "topic", F.date_trunc("hour", "broker_ts").alias("hour"), F.explode(F.array(
            F.struct(F.when(F.col("reason").isNull(), "decoded").otherwise("quarantined").alias("outcome"),
                     F.coalesce("reason", F.lit("none")).alias("reason"), F.lit(1).cast("long").alias("n")),
            F.struct(F.lit("duplicate").alias("outcome"), F.lit("none").alias("reason"), F.col("again").alias("n")))).alias("r"))
    return judged.where("r.n > 0").groupBy("topic", "hour", "r.outcome", "r.reason").agg(F.sum("r.n").alias("n_records"))


def topic_readings(payloads: DataFrame) -> DataFrame:
    """Records of both sensor topics as readings; ``reason`` says why a record can't be used."""
    records = distinct_records(payloads.where(F.col("topic").isin("sensor-json", "sensor-csv")))
    json, text = decode_sensor_json(F.col("value")), decode_sensor_csv(F.col("value"))
    is_json = F.col("topic") == "sensor-json"
    read = records.select(*RECORD_ID, "broker_ts", "value", *[
        F.when(is_json, json[name]).otherwise(text[name]).alias(name) for name in ("sensor_id", "ts_ms", "temperature")])
    return read.withColumn("reason", F.coalesce(
        decode_fault(F.col("topic"), F.col("value")), F.when(F.col("sensor_id") == "", "empty_sensor_id"), F.when(~in_range(), "out_of_range")))


def csv_quarantine(payloads: DataFrame, topic: str = "sensor-csv") -> DataFrame:
    """Rejected lines with their raw value, for a quarantine output."""
    return distinct_records(of_topic(payloads, topic)) \
        .where(~decode_sensor_csv(F.col("value"))["ok"]) \
        .select("topic", "partition", "offset", "value")


def payload_topic_routing(payloads: DataFrame, buckets: int = 10) -> DataFrame:
    """Destination topic by message text (case-sensitive) and a stable bucket of the value."""
    v = F.col("value")
    dest = (F.when(v.contains("error"), "error-topic")
            .when(v.contains("warning"), "warning-topic").otherwise("info-topic"))
    return distinct_records(payloads).where(v.isNotNull()).select(
        "topic", "partition", "offset", dest.alias("dest_topic"),
        F.pmod(F.hash(v), F.lit(buckets)).cast("int").alias("bucket"))


def topic_replay_from_time(payloads: DataFrame, pattern: str = "^sensor-.*",
                           start: str = "2024-05-06 12:00:00") -> DataFrame:
    """Records of topics matching ``pattern`` whose broker time is at or after ``start`` (UTC)."""
    start_ms = int(datetime.fromisoformat(start).replace(tzinfo=timezone.utc).timestamp() * 1000)
    return distinct_records(payloads.where(F.col("topic").rlike(pattern))) \
        .where(F.col("broker_ts") >= F.timestamp_millis(F.lit(start_ms))) \
        .select("topic", "partition", "offset", "broker_ts", "msg_key", "value")


def sensor_topic_etl(payloads: DataFrame, topic: str = "sensor-json") -> DataFrame:
    """Each distinct record tagged as processed, with a stable record id for consumers."""
    record_id = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                            F.col("offset").cast("string"))
    return distinct_records(of_topic(payloads, topic)).select(
        "partition", "offset", record_id.alias("record_id"),
        F.concat(F.lit("Processed: "), F.col("value")).alias("out_value"))


# ---------------------------------------------------------------- Kafka wiring


def kafka_source_options(servers: str, topics: list[str] | None = None, pattern: str | None = None,
                         starting: str = "earliest", starting_timestamp_ms: int | None = None,
                         extra: dict | None = None) -> dict:
    """Options for ``spark.readStream.format("kafka")``.

    Subscribe by topic list or by name pattern; start at the earliest or latest
    offsets, or at the first record at or after a broker timestamp.
    """
    opts = {"kafka.bootstrap.servers": servers}
    if pattern:
        opts["subscribePattern"] = pattern
    else:
        opts["subscribe"] = ",".join(topics or [])
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(starting_timestamp_ms)
    else:
        opts["startingOffsets"] = starting
    opts.update(extra or {})
    return opts


def kafka_records_as_payloads(kafka_df: DataFrame) -> DataFrame:
    """Kafka source rows in the payload layout used by the decoders."""
    return kafka_df.select("topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
                           F.col("key").cast("string").alias("msg_key"),
                           F.col("value").cast("string").alias("value"))


def to_kafka_rows(df: DataFrame, key: Column, value: Column, topic: Column | None = None) -> DataFrame:
    """Columns ``key``, ``value`` (and ``topic``) as the Kafka sink expects them."""
    cols = [key.cast("string").alias("key"), value.cast("string").alias("value")]
    if topic is not None:
        cols.append(topic.alias("topic"))
    return df.select(*cols)
