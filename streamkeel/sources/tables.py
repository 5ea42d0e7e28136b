"""Reading the event tables of one data folder.

Each table is one Parquet data set named ``<name>.parquet`` inside the folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

ORDER_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
])

LOGINS_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("ip", T.StringType()),
])

USER_BEHAVIOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "order_events": ORDER_EVENTS_SCHEMA,
    "logins": LOGINS_SCHEMA,
    "user_behavior": USER_BEHAVIOR_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` with the table's explicit schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
