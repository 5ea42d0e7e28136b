"""Streams of readings handled in event-time order, with the operators that work on tables.

Readings arrive out of order.  Each micro-batch first tells late rows apart: a reading is late when its
event time is more than ``horizon_ms`` behind that of any reading that arrived before it, in the same
batch or earlier.  Late rows go to an output of their own.  Once the horizon has passed an event time,
all readings up to it are known, so that stretch of time is a plain table: a handler computes its
results with table operators and says what it must remember.

Everything a batch leaves behind is written by batch id next to the query's checkpoint:

========  ==================================================================
known     accepted readings that the batch before had not handled, and new ones
memory    what the handler remembers of all readings handled so far
results   rows that are final
late      late readings
marks     the largest arrival number and event time so far
========  ==================================================================

A batch that runs again after a failure replaces exactly its own output, and a job called again goes on
from its last batch.  Readings still waiting for the horizon are handled for the returned table only, so
readings that come later still find their place.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeel.functions.rules import keyed_values
from streamkeel.operators.sequence import with_prior_max
from streamkeel.streaming import sinks

#: How far behind the latest event time a reading may be.
HORIZON_MS = 14_400_000
KNOWN = "seq long, sensor_id string, ts_ms long, temperature double"
MARKS = "max_seq long, max_ts_ms long"


class Handler(Protocol):
    """Turns a complete stretch of event time into results."""

    #: Schemas of the results and of what is remembered.
    results: str
    memory: str

    def __call__(self, rows: DataFrame, memory: DataFrame, since: int | None,
                 until: int | None) -> tuple[DataFrame, DataFrame]:
        """Results for ``rows``, all readings from ``since`` up to but excluding ``until``, and the new memory.

        ``since`` is None at the start of the stream, ``until`` at its end.
        """


class Marks(NamedTuple):
    """The largest arrival number and event time of the readings so far."""

    seq: int | None = None
    ts_ms: int | None = None

    def complete_until(self, horizon_ms: int) -> int | None:
        return None if self.ts_ms is None else self.ts_ms - horizon_ms


def _read(spark: SparkSession, folder: str, kind: str, batch_id: int, schema: str) -> DataFrame:
    """What a batch has written; nothing before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{kind}/batch_id={batch_id}")


def read_marks(spark: SparkSession, folder: str, batch_id: int) -> Marks:
    return Marks(*(_read(spark, folder, "marks", batch_id, MARKS).first() or ()))


def next_marks(batch: DataFrame, before: Marks) -> Marks:
    """The marks after a batch; readings older than those of the batches before are an error."""
    first, seq, ts_ms = batch.agg(F.min("seq"), F.max("seq"), F.max("ts_ms")).first()
    if first is not None and before.seq is not None and first <= before.seq:
        raise ValueError(f"reading {first} arrived after {before.seq} was handled")
    return Marks(max((x for x in (before.seq, seq) if x is not None), default=None),
                 max((x for x in (before.ts_ms, ts_ms) if x is not None), default=None))


def _from(rows: DataFrame, since: int | None) -> DataFrame:
    return rows if since is None else rows.where(F.col("ts_ms") >= since)


def with_latest(batch: DataFrame, before: Marks) -> DataFrame:
    """Add ``latest_ms``: the largest event time of all readings that arrived before, null for the first."""
    judged = with_prior_max(batch, "seq", "ts_ms", "latest_ms")
    return judged.withColumn("latest_ms", F.greatest(F.col("latest_ms"), F.lit(before.ts_ms).cast("long")))


def split_late(batch: DataFrame, before: Marks, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Add ``late``: whether a reading is too far behind any reading that arrived before it."""
    judged = with_latest(batch, before)
    return judged.withColumn("late", F.coalesce(F.col("ts_ms") < F.col("latest_ms") - horizon_ms, F.lit(False))).drop("latest_ms")


def handle_in_order(readings: DataFrame, handler: Handler, folder: str, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Run ``handler`` over a stream of readings; returns its results for all of them.

    Readings of a batch may come in any order, but must have larger arrival numbers than those of the
    batches before; others are an error.  Readings without a key or value only count for lateness.
    """
    spark = readings.sparkSession

    def advance(batch: DataFrame, batch_id: int) -> None:
        before = read_marks(spark, folder, batch_id - 1)
        now = next_marks(batch, before)
        since, until = before.complete_until(horizon_ms), now.complete_until(horizon_ms)
        judged = split_late(batch.select("seq", "sensor_id", "ts_ms", "temperature"), before, horizon_ms)
        sinks.batch_folder_writer(f"{folder}/late")(judged.where("late").drop("late"), batch_id)
        waiting = _from(_read(spark, folder, "known", batch_id - 1, KNOWN), since)
        sinks.batch_folder_writer(f"{folder}/known")(
            waiting.unionByName(keyed_values(judged.where("NOT late")).drop("late")), batch_id)
        known = _read(spark, folder, "known", batch_id, KNOWN)
        results, memory = handler(known.where(F.col("ts_ms") < until), _read(spark, folder, "memory", batch_id - 1, handler.memory),
                                  since, until)
        sinks.batch_folder_writer(f"{folder}/memory")(memory, batch_id)
        sinks.batch_folder_writer(f"{folder}/results")(results, batch_id)
        sinks.batch_folder_writer(f"{folder}/marks")(spark.createDataFrame([now], MARKS), batch_id)

    sinks.foreach_batch(readings, advance, f"{folder}/checkpoint")
    last = spark.read.parquet(f"{folder}/marks").agg(F.max("batch_id")).first()[0]
    since = read_marks(spark, folder, last).complete_until(horizon_ms)
    rest, _ = handler(_from(_read(spark, folder, "known", last, KNOWN), since),
                      _read(spark, folder, "memory", last, handler.memory), since, None)
    done = spark.read.schema(handler.results).parquet(f"{folder}/results").drop("batch_id")
    return done.unionByName(rest)
