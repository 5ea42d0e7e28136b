"""Joining two streams by key and time when either side may be any amount late.

Spark's own stream-stream join forgets rows once a watermark has passed them.  Here nothing may be lost,
so both sides are kept as files, written in order of event time.  A micro-batch compares its own events
with all touches of their time, and earlier events with its own touches; the best touch of an event is the
largest of those found in any batch, so neither the order of arrival nor a repeated row matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.operators.sequence import DEFAULT_SLICE_MS, with_running
from streamkeel.streaming import sinks

TOUCHES = "user_id long, ts_ms long, item_id long"
EVENTS = "user_id long, ts_ms long, event_id long, order_id string, amount double"
CREDITS = "event_id long, touch struct<ts_ms: long, item_id: long>, event struct<order_id: string, user_id: long, amount: double, ts_ms: long>"


def latest_touch(events: DataFrame, touches: DataFrame, within_ms: int, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Each event with the last touch of its user up to its time, null if that is over ``within_ms`` earlier.

    Both sides are scanned once, in order of time and in slices, so no pairs are built and a busy user is
    shared by many tasks.
    """
    both = touches.select("user_id", "ts_ms", F.lit(0).alias("_side"), F.struct("ts_ms", "item_id").alias("_touch")).unionByName(
        events.withColumn("_side", F.lit(1)), allowMissingColumns=True)
    found = with_running(both, "user_id", ["ts_ms", "_side"], {"touch": ("max", F.col("_touch"))}, slice_ms).where("_side = 1")
    near = F.when(F.col("ts_ms") - F.col("touch.ts_ms") <= within_ms, F.col("touch"))
    return found.select("event_id", near.alias("touch"), F.struct("order_id", "user_id", "amount", "ts_ms").alias("event"))


def credit_touches(events: DataFrame, touches: DataFrame, folder: str, within_ms: int, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Run both streams to their present end; returns one row per event with its last touch.

    ``folder`` holds the checkpoint and everything seen; called again with it, the job goes on from there.
    """
    spark = events.sparkSession
    stream = events.select("*", F.lit(True).alias("_event")).unionByName(
        touches.select("*", F.lit(False).alias("_event")), allowMissingColumns=True)

    def earlier(kind: str, schema: str, batch_id: int, since: int | None, until: int | None) -> DataFrame:
        """What batches before this one have seen between two times; nothing when there are no times."""
        if batch_id == 0 or since is None:
            return spark.createDataFrame([], schema)
        seen = spark.read.schema(f"{schema}, batch_id long").parquet(f"{folder}/{kind}")
        return seen.where((F.col("batch_id") < batch_id) & F.col("ts_ms").between(since, until)).drop("batch_id")

    def extend(batch: DataFrame, batch_id: int) -> None:
        new, span = {}, {}
        for kind, schema, side in (("events", EVENTS, F.col("_event")), ("touches", TOUCHES, ~F.col("_event"))):
            rows = batch.where(side).select(*[field.split()[0] for field in schema.split(", ")])
            sinks.batch_folder_writer(f"{folder}/{kind}")(rows.repartitionByRange("ts_ms"), batch_id)
            new[kind] = spark.read.schema(schema).parquet(f"{folder}/{kind}/batch_id={batch_id}")
            span[kind] = new[kind].agg(F.min("ts_ms"), F.max("ts_ms")).first()
        (first, last), (opened, closed) = span["events"], span["touches"]
        known = earlier("touches", TOUCHES, batch_id, None if first is None else first - within_ms, last)
        waiting = earlier("events", EVENTS, batch_id, opened, None if closed is None else closed + within_ms)
        credits = latest_touch(new["events"], new["touches"].unionByName(known), within_ms, slice_ms)
        if batch_id > 0:
            credits = credits.unionByName(latest_touch(waiting, new["touches"], within_ms, slice_ms).where("touch IS NOT NULL"))
        sinks.batch_folder_writer(f"{folder}/credits")(credits, batch_id)

    sinks.foreach_batch(stream, extend, f"{folder}/checkpoint")
    best = spark.read.schema(CREDITS).parquet(f"{folder}/credits").groupBy("event_id").agg(F.max(F.struct("touch", "event")).alias("best"))
    return best.select("event_id", "best.event.*", F.col("best.touch.item_id").alias("item_id"), F.col("best.touch.ts_ms").alias("touch_ts_ms"))
