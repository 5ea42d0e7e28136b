"""A job that is stopped and called again gives the rows of one uninterrupted run."""

import pytest
from pyspark.sql import functions as F

from streamkeel.plans import reference_sql
from streamkeel.sources.tables import SCHEMAS, read_table
from streamkeel.streaming import jobs
from tests.compare import assert_same_rows, duck_result
from tests.conftest import folder

RESUMABLE = {
    "sensor_topic_etl": ("payloads", "offset"), "keyed_stats_publish": ("payloads", "offset"),
    "json_topic_ingest": ("payloads", "offset"), "idempotent_reading_load": ("readings", "seq"),
    "resumable_sensor_stats": ("readings", "seq"), "topic_offset_ledger": ("payloads", "offset"),
    "sealed_hour_archive": ("readings", "seq"),
}


def rounded(table):
    """Rows in a fixed order, with means rounded, as their last digits depend on the order of addition."""
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in table.fillna("none").fillna(-1).collect())


@pytest.mark.parametrize("name", RESUMABLE)
def test_job_goes_on_where_it_stopped(spark, tmp_path, name):
    table, order = RESUMABLE[name]
    job, rows = getattr(jobs, name), read_table(spark, folder("sf0.001"), table)
    middle = rows.approxQuantile(order, [0.5], 0)[0]
    source, progress = str(tmp_path / "source"), str(tmp_path / "progress")
    rows.where(F.col(order) <= middle).coalesce(1).write.parquet(f"{source}/{table}.parquet")
    first = job(spark, source, progress).count()
    assert first > 0
    assert job(spark, source, progress).count() == first
    rows.where(F.col(order) > middle).coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")
    resumed, whole = rounded(job(spark, source, progress)), rounded(job(spark, folder("sf0.001")))
    assert resumed == whole


@pytest.mark.parametrize("first", ["order_events", "user_behavior"])
def test_either_stream_may_come_first(spark, tmp_path, first):
    """Half of one table, then half of the other, then the rest: every order finds the same view."""
    source, progress = str(tmp_path / "source"), str(tmp_path / "progress")
    tables = {name: read_table(spark, folder("odd"), name) for name in ("order_events", "user_behavior")}
    second = next(name for name in tables if name != first)

    def deliver(name, part):
        half = F.pmod(F.hash("ts_ms", "user_id"), F.lit(2)) == part
        tables[name].where(half).coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")

    tables[second].limit(0).write.parquet(f"{source}/{second}.parquet")
    for name, part in ((first, 0), (second, 1), (first, 1), (second, 0)):
        deliver(name, part)
        result = jobs.streaming_order_attribution(spark, source, progress)
    assert_same_rows(result, duck_result(folder("odd"), reference_sql.load("streaming_order_attribution")))


def test_archive_and_late_output_hold_every_reading_once(spark, tmp_path):
    """Made-up readings of three hours, some of the first hour long after its end."""
    times = [1_000, 3_599_000, 3_606_999, 5_000, 3_607_000, 2_000, 7_300_000, 3_000, 7_100_000, 4_000]
    rows = [(i, "s", ts, 20.0, None) for i, ts in enumerate(times)]
    spark.createDataFrame(rows, SCHEMAS["readings"]).coalesce(1).write.parquet(str(tmp_path / "readings.parquet"))
    out, late = str(tmp_path / "out"), str(tmp_path / "late")
    found = jobs.sealed_hour_archive(spark, str(tmp_path), out, late).select(F.unix_millis("hour"), "n_archived", "n_late", "sealed_by_seq")
    assert sorted(map(tuple, found.collect())) == [(0, 3, 3, 5), (3_600_000, 2, 1, 7), (7_200_000, 1, 0, None)]
    archived = {(row["seq"], row["hour_ms"]) for row in spark.read.parquet(f"{out}/archive").collect()}
    assert archived == {(0, 0), (1, 0), (3, 0), (4, 3_600_000), (2, 3_600_000), (6, 7_200_000)}
    assert {row["seq"] for row in spark.read.parquet(late).collect()} == {5, 7, 8, 9}
