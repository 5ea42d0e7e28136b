"""Running stream queries to completion and writing their output exactly once.

File sinks record every committed micro-batch in their own metadata log, so a
query restarted from its checkpoint neither loses nor repeats output files.
``foreachBatch`` writers make their writes idempotent by batch id: a batch
replayed after a failure overwrites exactly what its first attempt wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` on everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
    return query


def to_files(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
             mode: str = "append", fmt: str = "parquet") -> StreamingQuery:
    """Append the stream to files under ``path`` (exactly once through the sink's log)."""
    writer = stream.writeStream.format(fmt).outputMode(mode).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer, checkpoint)


def batch_folder_writer(path: str, fmt: str = "parquet",
                        partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``b`` to ``path/batch_id=b`` (overwrite).

    The folder of a batch is replaced as a whole when the batch is replayed, and
    it appears only once Spark's commit of that write succeeds, so the data of a
    batch and its progress marker (the folder itself) are committed together.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(f"{path}/batch_id={batch_id}")
    return write


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append") -> StreamingQuery:
    return run_available(stream.writeStream.outputMode(mode).foreachBatch(fn), checkpoint)


def latest_per_key(spark: SparkSession, path: str, key: list[str], version: str) -> DataFrame:
    """Final state of a keyed upsert log: for every key, the row with the largest ``version``."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def to_console(stream: DataFrame, rows: int = 20, mode: str = "append"):
    """Print each micro-batch (for inspection; not a production sink)."""
    return stream.writeStream.format("console").outputMode(mode).option("numRows", str(rows)) \
        .option("truncate", "false").start()


def to_kafka(stream: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
             options: dict | None = None, mode: str = "append"):
    """Write a stream of ``key``/``value`` (and optionally ``topic``) rows to Kafka.

    Spark's Kafka sink is at-least-once: a replayed batch may be written again,
    so records should carry a stable id (see ``sources.topics``) for consumers
    to deduplicate.  ``topic`` is the default when rows have no topic column.
    """
    writer = stream.writeStream.format("kafka").outputMode(mode) \
        .option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
