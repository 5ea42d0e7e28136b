"""Large tables are dealt out so that the rows of one task stay bounded."""

import pytest
from pyspark.sql import functions as F

from streamkeel.operators import exposure, sequence
from streamkeel.plans import jobs
from streamkeel.streaming import handlers
from streamkeel.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """4,000 readings of 40 sensors over half a day, made up for the test."""
    path = str(tmp_path_factory.mktemp("tables"))
    n = F.col("id")
    spark.range(4000).select(
        n.alias("seq"), F.concat(F.lit("sensor_"), F.floor(n / 5) % 40).alias("sensor_id"),
        (n * 8_000 - F.when(n % 97 == 0, 50_000).otherwise(0) + 1_714_953_600_000).alias("ts_ms"),
        (n * 7919 % 41).cast("double").alias("temperature")).coalesce(1).write.parquet(f"{path}/readings.parquet")
    spark.range(40).select(F.concat(F.lit("sensor_"), "id").alias("sensor_id"),
                           F.lit("hall").alias("workshop")).write.parquet(f"{path}/sensor_meta.parquet")
    return path


def first_arrivals(spark, folder):
    rows = spark.read.parquet(f"{folder}/readings.parquet")
    return handlers.FirstArrivals()(rows, rows, None, None)[0]


def sensor_alerts(spark, folder):
    rows = spark.read.parquet(f"{folder}/readings.parquet").drop("ingest_ts")
    return handlers.SensorAlerts("inactivity")(rows, rows.limit(0), None, None)[0]


def rounded(job):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in job.collect())


@pytest.mark.parametrize("job", [
    jobs.session_windows,
    jobs.count_sliding,
    jobs.sustained_rise,
    jobs.spike_recovery,
    jobs.running_stats_ttl,
    jobs.alert_digest,
    jobs.sensor_fault_report,
    jobs.thermal_stress_report,
    jobs.confirmed_heat_incidents,
    jobs.late_window_max,
    jobs.late_window_corrections,
    jobs.out_of_order_audit,
    jobs.window_firing_audit,
    jobs.late_readings,
    first_arrivals,
    sensor_alerts,
], ids=lambda job: job.__name__)
def test_rows_of_a_task_are_bounded(spark, folder, monkeypatch, capsys, job):
    usual = rounded(job(spark, folder))
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 50)
    dealt = job(spark, folder)
    assert rounded(dealt) == usual and usual
    dealt.explain()
    assert ", 80), REPARTITION_BY_NUM" in capsys.readouterr().out


@pytest.mark.parametrize(("job", "segment"), [
    (jobs.sustained_rise, "_run"), (jobs.spike_recovery, "_segment")], ids=lambda x: getattr(x, "__name__", x))
def test_segments_are_dealt_out(spark, folder, monkeypatch, job, segment):
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 50)
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert any(f"{segment}#" in line and ", 80), REPARTITION_BY_NUM" in line for line in plan.splitlines())


def test_rows_are_shuffled_once(spark, folder, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 50)
    digest = jobs.alert_digest(spark, folder)
    digest.collect()
    final = digest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in final.splitlines() if ", 80), REPARTITION_BY_NUM" in line and "ReusedExchange" not in line]
    assert len([line for line in shuffles if "_sk_slice_" in line]) == 1


def test_slices_of_a_busy_sensor_are_cut(spark, monkeypatch):
    """One sensor with 3,000 readings in an hour, made up for the test, and one with a reading a minute."""
    busy = spark.range(3000).selectExpr("id AS seq", "'sensor_1' AS sensor_id", "id * 1200 AS ts_ms")
    rows = busy.unionAll(spark.range(60).selectExpr("id + 3000 AS seq", "'sensor_2' AS sensor_id", "id * 60000 AS ts_ms"))
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 100)
    scanned = sequence.with_running(rows, "sensor_id", ["ts_ms", "seq"], {"place": ("count", F.lit(1))}, keep=True, tasks=sequence.tasks_for(rows))
    sizes = scanned.groupBy("sensor_id", *sequence.partition_columns(scanned)).count()
    assert {r[0]: r[1:] for r in sizes.groupBy("sensor_id").agg(F.count("*"), F.max("count")).collect()} == {
        "sensor_1": (30, 100), "sensor_2": (1, 60)}
    assert scanned.where("place <> seq % 3000 + 1").count() == 0


def test_scans_by_workshop_have_narrower_slices(spark, folder, monkeypatch):
    widths = []
    scan = sequence.with_running
    monkeypatch.setattr(exposure, "with_running", lambda df, key, order, aggs, slice_ms, **kw: widths.append(slice_ms) or scan(
        df, key, order, aggs, slice_ms, **kw))
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 50)
    jobs.confirmed_heat_incidents(spark, folder)
    assert widths and max(widths) <= sequence.DEFAULT_SLICE_MS // 9


def test_archive_is_written_by_many_tasks(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 50)
    hours = stream_jobs.sealed_hour_archive(spark, folder, str(tmp_path))
    assert hours.agg(F.sum("n_archived") + F.sum("n_late")).first()[0] == 4000
    assert len(list(tmp_path.glob("archive/*/*/*.parquet"))) > 40
