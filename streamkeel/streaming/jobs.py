"""Stream jobs over a folder of event tables.

Jobs that take ``progress`` read the table's files directly.  That folder holds
their checkpoint and output: a job stopped at any point and called again with the
same folder goes on where it was, and files added since then are read as well.
Without it each call starts afresh.

The other jobs wait for event time to pass, so they replay their table in arrival
order up to an end-of-input marker (see :mod:`streamkeel.streaming.replay`).  All
jobs return the final result read back from their sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeel.functions.rules import is_valid, keyed_values
from streamkeel.operators.episodes import tidy
from streamkeel.operators.ranges import merge_ranges, range_ledger
from streamkeel.operators.sequence import with_running
from streamkeel.session import fresh_folder
from streamkeel.sources import topics
from streamkeel.sources.tables import SCHEMAS, read_stream, read_table, table_path
from streamkeel.streaming import operators as ops
from streamkeel.streaming import sinks
from streamkeel.streaming.archive import archive_hours
from streamkeel.streaming.attribution import credit_touches
from streamkeel.streaming.handlers import FirstArrivals, SensorAlerts, SensorState, Sessions
from streamkeel.streaming.incremental import handle_in_order
from streamkeel.streaming.replay import END_OF_INPUT_MS, files_per_part, replay_stream, stage_replay

# Arrival order and event-time column of each replayable table.
ARRIVAL = {
    "readings": ("seq", "ts_ms"),
    "order_events": ("event_id", "ts_ms"),
    "logins": ("attempt_id", "ts_ms"),
    "user_behavior": ("ts_ms", "ts_ms"),
}
# Width in arrival numbers of the slices in which a sensor's readings are scanned.
ARRIVALS_PER_SLICE = 1_000_000


def replayed(spark: SparkSession, folder: str, table: str, batches: int = 4) -> DataFrame:
    """The table as a stream in arrival order, ending with an end-of-input marker."""
    order, ts = ARRIVAL[table]
    work = fresh_folder(spark, f"replay-{table}")
    rows = read_table(spark, folder, table)
    files = files_per_part(rows, batches)
    path = stage_replay(rows, order, work, batches, time_col=ts, files=files)
    return replay_stream(spark, path, SCHEMAS[table], files)


def arriving(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table's files as a stream: all that are there in one batch, as they need not follow arrival order."""
    # The file source takes a table that is one file only through a pattern, hence the braces.
    return read_stream(spark, table_path(folder, f"{{{table}}}"), table)


def _run_to_files(spark: SparkSession, stream: DataFrame, purpose: str, mode: str = "append",
                  partition_by: list[str] | None = None, progress: str | None = None) -> DataFrame:
    out = progress or fresh_folder(spark, purpose)
    sinks.to_files(stream, f"{out}/data", f"{out}/checkpoint", partition_by, mode)
    return spark.read.parquet(f"{out}/data")


# ---------------------------------------------------------------- topics

def sensor_topic_etl(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """JSON topic from its earliest record, tagged and delivered once per record id."""
    s = arriving(spark, folder, "payloads")
    s = s.where(F.col("topic") == "sensor-json").dropDuplicates(topics.RECORD_ID)
    record_id = F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    out = s.select("partition", "offset", record_id.alias("record_id"),
                   F.concat(F.lit("Processed: "), F.col("value")).alias("out_value"))
    return _run_to_files(spark, out, "sensor-topic-etl", progress=progress)


def keyed_stats_publish(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Running per-sensor stats of the JSON topic, published as keyed JSON upserts."""
    s = arriving(spark, folder, "payloads")
    s = s.where(F.col("topic") == "sensor-json").dropDuplicates(topics.RECORD_ID) \
        .select(topics.decode_sensor_json(F.col("value")).alias("r")) \
        .where(F.col("r.parsed") & F.col("r.sensor_id").isNotNull()) \
        .select(F.col("r.sensor_id").alias("sensorId"), F.col("r.temperature").alias("t"),
                F.timestamp_seconds(F.floor(F.col("r.ts_ms") / F.lit(1000.0))).alias("event_time")) \
        .withWatermark("event_time", "5 seconds")
    stats = s.groupBy("sensorId").agg(F.avg("t").alias("avgTemp"), F.max("t").alias("maxTemp"),
                                      F.count(F.lit(1)).alias("cnt"))
    out = progress or fresh_folder(spark, "keyed-stats")

    def publish(batch: DataFrame, batch_id: int) -> None:
        upserts = batch.select(F.col("sensorId").alias("key"), F.to_json(F.struct("*")).alias("value"),
                               F.lit(batch_id).alias("version"))
        sinks.batch_folder_writer(f"{out}/log")(upserts, batch_id)

    sinks.foreach_batch(stats, publish, f"{out}/checkpoint", mode="update")
    final = sinks.latest_per_key(spark, f"{out}/log", ["key"], "version")
    fields = "sensorId string, avgTemp double, maxTemp double, cnt long"
    return final.select(F.from_json("value", fields).alias("r")).select("r.*")


def json_topic_ingest(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """JSON topic into a date-partitioned readings folder; bad records to a quarantine folder."""
    out = progress or fresh_folder(spark, "json-ingest")
    s = arriving(spark, folder, "payloads")
    records = s.where(F.col("topic") == "sensor-json").dropDuplicates(topics.RECORD_ID) \
        .withColumn("r", topics.decode_sensor_json(F.col("value")))
    good = F.col("r.parsed") & F.col("r.sensor_id").isNotNull() & F.col("r.temperature").isNotNull() \
        & F.col("r.ts_ms").isNotNull()
    reason = F.when(~F.col("r.parsed"), "not_json_object").when(F.col("r.sensor_id").isNull(), "missing_sensor_id") \
        .when(F.col("r.temperature").isNull(), "missing_temperature").otherwise("missing_ts")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = batch.where(good).select(
            "partition", "offset", F.col("r.sensor_id").alias("sensor_id"),
            F.col("r.temperature").alias("temperature"), F.col("r.ts_ms").alias("ts_ms"),
            F.date_from_unix_date(F.floor(F.col("r.ts_ms") / F.lit(86_400_000.0)).cast("int")).alias("event_date"))
        bad = batch.where(~good).select("topic", "partition", "offset", "value", reason.alias("reason"))
        sinks.batch_folder_writer(f"{out}/readings", partition_by=["event_date"])(ok, batch_id)
        sinks.batch_folder_writer(f"{out}/quarantine")(bad, batch_id)
        batch.unpersist()

    sinks.foreach_batch(records, route, f"{out}/checkpoint")
    fields = "partition int, offset long, sensor_id string, temperature double, ts_ms long, event_date date"
    return spark.read.schema(fields).parquet(f"{out}/readings").select(*[f.split()[0] for f in fields.split(", ")])


def topic_offset_ledger(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Unbroken ranges of offsets received from every topic, the gaps between them, and repeated deliveries.

    What is remembered grows with the number of gaps, not of records.  Each batch writes the ranges of all
    records so far by its id; records may arrive in any order.
    """
    out, keys = progress or fresh_folder(spark, "offset-ledger"), ["topic", "partition"]
    fields = "topic string, partition int, first_offset long, last_offset long, n_received long"

    def ranges(batch_id: int) -> DataFrame:
        return spark.read.schema(fields).parquet(f"{out}/ranges/batch_id={batch_id}")

    def extend(batch: DataFrame, batch_id: int) -> None:
        seen = batch if batch_id == 0 else batch.unionByName(ranges(batch_id - 1))
        sinks.batch_folder_writer(f"{out}/ranges")(merge_ranges(seen, keys), batch_id)

    records = arriving(spark, folder, "payloads").select(
        *keys, F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"), F.lit(1).cast("long").alias("n_received"))
    sinks.foreach_batch(records, extend, f"{out}/checkpoint")
    last = spark.read.parquet(f"{out}/ranges").agg(F.max("batch_id")).first()[0]
    return range_ledger(ranges(last), keys)


# ---------------------------------------------------------------- readings

def idempotent_reading_load(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Valid readings loaded batch by batch; a replayed batch replaces its own output."""
    out = progress or fresh_folder(spark, "reading-load")
    s = arriving(spark, folder, "readings").where(is_valid()) \
        .select("seq", "sensor_id", "ts_ms", "temperature")
    sinks.foreach_batch(s, sinks.batch_folder_writer(f"{out}/table"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").select("seq", "sensor_id", "ts_ms", "temperature")


def resumable_sensor_stats(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Each reading with its sensor's count and maximum so far, by ``seq``.

    A batch scans its own readings in slices, so a sensor with most of them is shared by many
    tasks, and adds the totals that the batch before it left.  Rows and totals are written by
    batch id: a batch that runs again replaces its own.  Files of one batch may hold readings in any
    order; a reading older than those counted by an earlier batch is an error.
    """
    out = progress or fresh_folder(spark, "running-stats")

    def extend(batch: DataFrame, batch_id: int) -> None:
        batch = keyed_values(batch).select("seq", "sensor_id", "temperature")
        rows = with_running(batch, "sensor_id", ["seq"], {
            "running_count": ("count", F.lit(1)), "running_max": ("max", F.col("temperature"))}, ARRIVALS_PER_SLICE)
        totals = batch.groupBy("sensor_id").agg(F.count("*").alias("n"), F.max("temperature").alias("top"), F.max("seq").alias("last"))
        if batch_id > 0:
            before = batch.sparkSession.read.schema(totals.schema).parquet(f"{out}/totals/batch_id={batch_id - 1}")
            first, last = batch.agg(F.min("seq")).first()[0], before.agg(F.max("last")).first()[0]
            if first is not None and last is not None and first <= last:
                raise ValueError(f"reading {first} arrived after {last} was counted")
            rows = rows.join(before, "sensor_id", "left").withColumn(
                "running_count", F.col("running_count") + F.coalesce("n", F.lit(0))).withColumn(
                "running_max", F.greatest("running_max", "top"))
            totals = totals.unionByName(before).groupBy("sensor_id").agg(F.sum("n").alias("n"), F.max("top").alias("top"),
                                                                             F.max("last").alias("last"))
        sinks.batch_folder_writer(f"{out}/rows")(rows.select("seq", "sensor_id", "running_count", "running_max"), batch_id)
        sinks.batch_folder_writer(f"{out}/totals")(totals, batch_id)

    sinks.foreach_batch(arriving(spark, folder, "readings"), extend, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows").drop("batch_id")


def streaming_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _run_to_files(spark, ops.window_stats(replayed(spark, folder, "readings")), "window-stats")


def _in_order(spark: SparkSession, folder: str, handler, progress: str | None) -> DataFrame:
    return handle_in_order(arriving(spark, folder, "readings"), handler, progress or fresh_folder(spark, "readings-in-order"))


def streaming_dedup(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Each sensor's first delivery of every event time."""
    return _in_order(spark, folder, FirstArrivals(), progress)


def streaming_sessions(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Stretches in which a sensor is active."""
    return _in_order(spark, folder, Sessions(), progress)


def streaming_inactivity_alerts(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Sensors that have sent nothing for 10 seconds."""
    alerts = _in_order(spark, folder, SensorAlerts("inactivity"), progress)
    return alerts.select("sensor_id", F.col("alert_ts_ms").alias("timeout_ts_ms"))


def streaming_spike_alerts(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Sudden jumps of a sensor, and whether it recovered from them."""
    alerts = _in_order(spark, folder, SensorAlerts("spike"), progress)
    return alerts.select("sensor_id", F.col("alert_type").alias("event"), F.col("alert_ts_ms").alias("event_ts_ms"), "value")


def streaming_alert_feed(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Every kind of sensor alert in one feed."""
    return _in_order(spark, folder, SensorAlerts(), progress)


def streaming_sensor_state(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Each reading with its sensor's recent values, histogram and expiring statistics."""
    return _in_order(spark, folder, SensorState(), progress)


def sealed_hour_archive(spark: SparkSession, folder: str, progress: str | None = None, late: str | None = None) -> DataFrame:
    """Readings archived by hour; what comes after an hour is sealed goes to the folder ``late``."""
    out = progress or fresh_folder(spark, "hour-archive")
    return archive_hours(arriving(spark, folder, "readings"), out, late or f"{out}/late")


def time_context_annotation(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_to_files(spark, ops.time_context(replayed(spark, folder, "readings")), "time-context")
    return out.where(F.col("ts_ms") < F.lit(END_OF_INPUT_MS))


# ---------------------------------------------------------------- orders, logins, behaviour

def streaming_order_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Timeouts once their deadline passes in event time; paid matches go to their own output."""
    outcomes = _run_to_files(spark, ops.order_outcomes(replayed(spark, folder, "order_events")),
                             "order-outcomes", partition_by=["status"])
    return outcomes.where(F.col("status") == "timeout").select(
        "order_id", "create_event_id", "user_id", "amount", "create_ts_ms", "deadline_ms")


def streaming_order_attribution(spark: SparkSession, folder: str, progress: str | None = None, within_ms: int = 1_800_000) -> DataFrame:
    """New orders with the item page that their buyer viewed last in the half hour before."""
    creates = arriving(spark, folder, "order_events").where(tidy("event_type") == "create").drop("event_type")
    views = arriving(spark, folder, "user_behavior").where(tidy("behavior") == "pv").select("user_id", "item_id", "ts_ms")
    credited = credit_touches(creates, views, progress or fresh_folder(spark, "order-attribution"), within_ms)
    return credited.select(F.col("event_id").alias("create_event_id"), "order_id", "user_id", "amount",
                           F.col("ts_ms").alias("create_ts_ms"), "item_id", F.col("touch_ts_ms").alias("view_ts_ms"))


def streaming_login_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _run_to_files(spark, ops.login_failures(replayed(spark, folder, "logins")), "login-alerts")


def streaming_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    updates = _run_to_files(spark, ops.page_views(replayed(spark, folder, "user_behavior")), "pv-uv")
    return updates.groupBy("item_id").agg(F.max("pv").alias("pv"), F.max("uv").alias("uv"))


def streaming_late_routing(spark: SparkSession, folder: str, delay_ms: int = 5_000) -> DataFrame:
    """Label every reading on time, late but accepted, or dropped against the live watermark.

    Each micro-batch reads the high-water mark left by the previous batch, labels
    its rows, writes them (dropped rows also to a late output) and records its
    own high-water mark - all keyed by batch id, so a replayed batch rewrites
    exactly its own output.
    """
    out = fresh_folder(spark, "late-routing")
    s = replayed(spark, folder, "readings").where(F.col("ts_ms") < F.lit(END_OF_INPUT_MS))

    def route(batch: DataFrame, batch_id: int) -> None:
        wm = None
        if batch_id > 0:
            prev = spark.read.parquet(f"{out}/high_water/batch_id={batch_id - 1}").first()
            wm = None if prev is None or prev[0] is None else prev[0] - delay_ms
        batch.persist()
        labeled = ops.lateness_labels(batch, wm).persist()
        sinks.batch_folder_writer(f"{out}/labeled")(labeled, batch_id)
        sinks.batch_folder_writer(f"{out}/late")(labeled.where(F.col("status") == "dropped"), batch_id)
        top = batch.agg(F.max("ts_ms").alias("max_ts_ms"))
        if wm is not None:
            top = top.select(F.greatest(F.col("max_ts_ms"), F.lit(wm + delay_ms)).alias("max_ts_ms"))
        sinks.batch_folder_writer(f"{out}/high_water")(top, batch_id)
        labeled.unpersist()
        batch.unpersist()

    sinks.foreach_batch(s, route, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/labeled").drop("batch_id")
