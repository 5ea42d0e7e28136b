"""Streams handled in event-time order equal the table operators, also when stopped between any two files."""

import pytest
from pyspark.sql import functions as F

from streamkeel.operators import running, timers, transforms, windows
from streamkeel.sources.tables import READINGS_SCHEMA, read_table
from streamkeel.streaming import jobs
from tests.conftest import folder

HOURS = 3_600_000


def rows_of(table):
    def plain(value):
        return round(value, 6) if isinstance(value, float) else sorted(value.items()) if isinstance(value, dict) else value
    return sorted((tuple(map(plain, row)) for row in table.collect()), key=str)


def expected(readings, job):
    """Results of the table operators for readings none of which is late."""
    if job == "streaming_sessions":
        return windows.session_windows(readings)
    if job == "streaming_sensor_state":
        return running.recent_values(readings).join(running.running_histogram(readings), ["seq", "sensor_id"]).join(
            running.running_stats_ttl(readings), ["seq", "sensor_id"])
    idle = timers.inactivity_timeout(readings).where("kind = 'timeout'")
    return transforms.threshold_levels(readings.where("sensor_id != ''"), also=("ts_ms",)).select(
        "sensor_id", F.lit("threshold"), "ts_ms", "temperature").union(
        running.change_alerts(readings).select("sensor_id", F.lit("change"), "ts_ms", "change")).union(
        timers.sustained_rise(readings).select("sensor_id", F.lit("sustained_rise"), "alert_ts_ms", "value")).union(
        idle.select("sensor_id", F.lit("inactivity"), "ts_ms", F.lit(None).cast("double"))).union(timers.spike_recovery(readings))


@pytest.mark.parametrize("job", ["streaming_alert_feed", "streaming_sensor_state", "streaming_sessions"])
def test_resumed_stream_equals_table(spark, tmp_path, job):
    readings = read_table(spark, folder("sf0.001"), "readings")
    cut = readings.approxQuantile("seq", [0.7], 0)[0]
    for part in (F.col("seq") <= cut, F.col("seq") > cut):
        readings.where(part).repartition(2).write.mode("append").parquet(f"{tmp_path}/in/readings.parquet")
        last = getattr(jobs, job)(spark, f"{tmp_path}/in", f"{tmp_path}/progress")
    assert rows_of(last) == rows_of(expected(readings, job))


def test_late_rows_are_set_aside_row_by_row(spark, tmp_path):
    """Lateness counts against every earlier arrival, in the same batch too; exactly four hours is in time."""
    day = 1_714_953_600_000
    times = [day, day + 5 * HOURS, day + 1, day + HOURS, day + HOURS - 1, day + 5 * HOURS + 1]
    table = spark.createDataFrame([(i, "sensor_9", t, 20.0 + i, None) for i, t in enumerate(times)], READINGS_SCHEMA)
    table.coalesce(1).write.parquet(f"{tmp_path}/in/readings.parquet")
    kept = jobs.streaming_dedup(spark, f"{tmp_path}/in", f"{tmp_path}/progress")
    assert sorted(r["seq"] for r in kept.collect()) == [0, 1, 3, 5]
    assert sorted(r["seq"] for r in spark.read.parquet(f"{tmp_path}/progress/late").collect()) == [2, 4]


def test_readings_from_before_the_last_batch_are_an_error(spark, tmp_path):
    for seq in (5, 3):
        spark.createDataFrame([(seq, "sensor_9", 1_714_953_600_000, 20.0, None)], READINGS_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/in/readings.parquet")
        if seq == 5:
            jobs.streaming_dedup(spark, f"{tmp_path}/in", f"{tmp_path}/progress")
    with pytest.raises(Exception, match="reading 3 arrived after 5 was handled"):
        jobs.streaming_dedup(spark, f"{tmp_path}/in", f"{tmp_path}/progress")
