"""Replaying a table as a stream of files in arrival order.

A table of events is laid out as a sequence of Parquet folders, one per
micro-batch, each holding a contiguous range of the arrival column; the folders
are committed one after another, so the file source (``maxFilesPerTrigger``)
replays them in arrival order.  A bounded replay ends with an end-of-input
marker row whose event time lies far in the future: it moves the event-time
watermark past every open window and timer, so windows close and timers fire
exactly as they do when a bounded source signals its end.  The marker has a
null key and null values; operators skip it like any row without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event time of the end-of-input marker (2255-03-14 UTC), far past any real event yet
# inside the range of nanosecond timestamps used by Python workers.
END_OF_INPUT_MS = 9_000_000_000_000


#: Rows in one file of a part, about.
ROWS_PER_FILE = 1_000_000


def files_per_part(df: DataFrame, batches: int) -> int:
    """Files that each part is written to, so that no task writes more than about ``ROWS_PER_FILE`` rows."""
    return df.count() // (batches * ROWS_PER_FILE) + 1


def stage_replay(df: DataFrame, order: str, folder: str, batches: int = 8,
                 time_col: str | None = "ts_ms", end_marker: bool = True, files: int = 1) -> str:
    """Write ``df`` under ``folder`` as ``batches`` arrival-ordered parts; returns the glob to stream.

    Parts are cut by quantiles of ``order`` (computed by Spark, one small
    aggregate) so they hold similar row counts; each part has ``files`` files, so
    that many files per trigger are one part.  With ``end_marker`` a last part
    holds one marker row: ``order`` one past the maximum, ``time_col`` at
    :data:`END_OF_INPUT_MS`, every other column null.
    """
    spark = df.sparkSession
    probs = [i / batches for i in range(1, batches)]
    cuts = df.approxQuantile(order, probs, 0.001) if batches > 1 else []
    bounds = [None] + sorted(set(cuts)) + [None]
    part = 0
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(order) <= F.lit(hi))
        df.where(cond).repartition(files).sortWithinPartitions(order) \
            .write.parquet(f"{folder}/part_{part:05d}")
        part += 1
    if end_marker:
        top = df.agg(F.max(order)).first()[0]
        marker = _marker_row(spark, df.schema, order, (top or 0) + 1, time_col)
        marker.write.parquet(f"{folder}/part_{part:05d}")
    return f"{folder}/part_*"


def _marker_row(spark: SparkSession, schema: T.StructType, order: str, order_value: int,
                time_col: str | None) -> DataFrame:
    values = []
    for f in schema.fields:
        if f.name == order:
            values.append(order_value)
        elif f.name == time_col:
            values.append(END_OF_INPUT_MS)
        else:
            values.append(None)
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame([tuple(values)], nullable)


def replay_stream(spark: SparkSession, path: str, schema: T.StructType,
                  files_per_batch: int = 1) -> DataFrame:
    """Stream the staged parts in order, one part per micro-batch by default."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch)) \
        .parquet(path)
