"""Stream jobs equal their table forms, and survive a stop and restart."""

from pyspark.sql import functions as F

from streamkeel.operators import patterns, timers
from streamkeel.plans import jobs
from streamkeel.sources.tables import READINGS_SCHEMA, SCHEMAS, read_table
from streamkeel.streaming import jobs as stream_jobs
from streamkeel.streaming import operators as ops
from streamkeel.streaming import sinks
from streamkeel.streaming.replay import replay_stream, stage_replay
from tests.conftest import folder

SMALL = "sf0.001"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_spikes_equal_table_spikes(spark):
    where = folder(SMALL)
    assert same(stream_jobs.streaming_spike_alerts(spark, where),
                timers.spike_recovery(read_table(spark, where, "readings")))


def test_stream_login_alerts_equal_table_alerts(spark):
    where = folder(SMALL)
    assert same(stream_jobs.streaming_login_alerts(spark, where),
                patterns.login_failure_alerts(read_table(spark, where, "logins")))


def test_stream_order_timeouts_equal_table_timeouts(spark):
    where = folder(SMALL)
    assert same(stream_jobs.streaming_order_timeouts(spark, where), jobs.order_timeout_alerts(spark, where))


def test_stream_window_stats_within_allowed_range(spark):
    where = folder(SMALL)
    got = stream_jobs.streaming_window_stats(spark, where)
    full = jobs.event_time_tumble(spark, where).select("sensor_id", "window_start", "n_rows", "max_temp")
    j = got.join(full.withColumnRenamed("n_rows", "all_rows").withColumnRenamed("max_temp", "all_max"),
                 ["sensor_id", "window_start"], "left")
    assert j.where(F.col("all_rows").isNull() | (F.col("n_rows") > F.col("all_rows"))
                   | (F.col("max_temp") > F.col("all_max"))).count() == 0


def test_sessions_split_only_beyond_the_gap(spark, tmp_path):
    times = [0, 5_000, 10_001, 15_001]
    rows = spark.createDataFrame([(i, "sensor_9", t, 20.0, None) for i, t in enumerate(times)], READINGS_SCHEMA)
    rows.coalesce(1).write.parquet(f"{tmp_path}/in/readings.parquet")
    assert sorted(r["n_rows"] for r in stream_jobs.streaming_sessions(spark, f"{tmp_path}/in").collect()) == [2, 2]


def test_late_order_events_count(spark, tmp_path):
    """A payment that arrives two hours of event time late still pays its order."""
    schema = SCHEMAS["order_events"]
    start = 1_714_953_600_000
    rows = spark.createDataFrame([
        (1, "a", 7, "create", 5.0, start), (2, "b", 7, "create", 5.0, start + 7_200_000),
        (3, "a", 7, "pay", 5.0, start + 60_000)], schema)
    path = stage_replay(rows, "event_id", f"{tmp_path}/in", batches=3)
    sinks.to_files(ops.order_outcomes(replay_stream(spark, path, schema)), f"{tmp_path}/out", f"{tmp_path}/state")
    got = {r["order_id"]: r["status"] for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {"a": "paid", "b": "timeout"}


def test_finished_orders_and_old_logins_leave_no_state(spark, tmp_path):
    for table, operator in (("order_events", ops.order_outcomes), ("logins", ops.login_failures)):
        order = stream_jobs.ARRIVAL[table][0]
        path = stage_replay(read_table(spark, folder(SMALL), table), order, f"{tmp_path}/{table}", batches=2)
        state = f"{tmp_path}/{table}-state"
        sinks.to_files(operator(replay_stream(spark, path, SCHEMAS[table])), f"{tmp_path}/{table}-out", state)
        for name in ("machine", "buffer"):
            left = spark.read.format("statestore").option("stateVarName", name).load(state)
            assert left.where("key is not null").count() == 0
