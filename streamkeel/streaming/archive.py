"""An archive of a stream of readings by hour of event time, whose hours are sealed one after another.

An hour is sealed by the first reading that arrives ``delay_ms + grace_ms`` of event time or more after its
end.  Readings of the hour that come from then on go to the late output, so a sealed hour never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.time import floor_to, ms_to_timestamp
from streamkeel.operators.sequence import tasks_for, with_following
from streamkeel.streaming import sinks
from streamkeel.streaming.incremental import MARKS, next_marks, read_marks, with_latest

HOUR_MS = 3_600_000
COUNTS = "hour_ms long, n_archived long, n_late long"
SEALS = "hour_ms long, sealed_by_seq long"


def archive_hours(readings: DataFrame, folder: str, late: str, delay_ms: int = 5_000, grace_ms: int = 2_000) -> DataFrame:
    """Archive the stream; returns per hour how many readings are archived and late, and what sealed it.

    ========  ==========================================================================
    archive   readings in a folder per hour (``hour_ms``), below it one per batch
    sealed    up to which hour the archive is complete, and the reading that made it so
    counts    readings archived and late, per hour and batch
    ========  ==========================================================================

    These and the checkpoint are below ``folder``, late readings below ``late``.  All are written by batch id,
    so a batch that runs again replaces its own rows, and a job called again goes on from its last batch.
    """
    spark = readings.sparkSession

    def extend(batch: DataFrame, batch_id: int) -> None:
        before = read_marks(spark, folder, batch_id - 1)
        now = next_marks(batch, before)
        # Every hour up to this one is sealed when the reading arrives.
        complete = floor_to(F.col("latest_ms") - delay_ms - grace_ms, HOUR_MS) - HOUR_MS
        rows = with_latest(batch, before).withColumn("hour_ms", floor_to(F.col("ts_ms"), HOUR_MS)).withColumn("_complete", complete)
        is_late = F.coalesce(F.col("hour_ms") <= F.col("_complete"), F.lit(False))
        rows = rows.withColumn("_late", is_late).drop("latest_ms")
        kept = rows.where("NOT _late").drop("_late", "_complete").withColumn("batch_id", F.lit(batch_id))
        # Writing sorts a task's rows by hour, so a large batch needs more tasks.
        tasks = tasks_for(batch)
        ranged = kept.repartitionByRange(tasks.number, "hour_ms", "seq") if tasks else kept.repartitionByRange("hour_ms", "seq")
        ranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("hour_ms", "batch_id").parquet(f"{folder}/archive")
        sinks.batch_folder_writer(late)(rows.where("_late").drop("_late", "_complete"), batch_id)
        sinks.batch_folder_writer(f"{folder}/counts")(rows.groupBy("hour_ms").agg(
            F.count_if(~F.col("_late")).alias("n_archived"), F.count_if("_late").alias("n_late")), batch_id)
        sinks.batch_folder_writer(f"{folder}/sealed")(rows.where("_complete IS NOT NULL").groupBy(F.col("_complete").alias("hour_ms")).agg(
            F.min("seq").alias("sealed_by_seq")), batch_id)
        sinks.batch_folder_writer(f"{folder}/marks")(spark.createDataFrame([now], MARKS), batch_id)

    sinks.foreach_batch(readings, extend, f"{folder}/checkpoint")
    hours = spark.read.schema(COUNTS).parquet(f"{folder}/counts").groupBy("hour_ms").agg(
        F.sum("n_archived").alias("n_archived"), F.sum("n_late").alias("n_late"))
    # An hour is sealed by the first reading that sealed it or a later one.
    seals = spark.read.schema(SEALS).parquet(f"{folder}/sealed").groupBy("hour_ms").agg(F.min("sealed_by_seq").alias("_seal"))
    both = hours.withColumn("_side", F.lit(0)).unionByName(seals.withColumn("_side", F.lit(1)), allowMissingColumns=True)
    found = with_following(both.withColumn("_all", F.lit(0)), "_all", ["hour_ms", "_side"], {"sealed_by_seq": ("min", F.col("_seal"))}, 1000 * HOUR_MS)
    return found.where("_side = 0").select(ms_to_timestamp(F.col("hour_ms")).alias("hour"), "n_archived", "n_late", "sealed_by_seq")
