"""Database sinks against an embedded Derby database (in-process, no server)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from streamkeel.operators import upserts
from streamkeel.sources import jdbc
from streamkeel.sources.tables import read_table
from tests.conftest import folder

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
TYPES = "sensor_id VARCHAR(64)"


@pytest.fixture()
def db():
    return f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"


def _readings(spark):
    return read_table(spark, folder("sf0.001"), "readings")


def test_upsert_keeps_last_arrival(spark, db):
    jdbc.execute(spark, db, ["CREATE TABLE latest (sensor_id VARCHAR(64) NOT NULL, "
                             "ts_ms BIGINT, temperature DOUBLE, updated_at TIMESTAMP)"], driver=DRIVER)
    target = read_table(spark, folder("sf0.001"), "sensor_latest")
    jdbc.append_once(target.select("sensor_id", "ts_ms", "temperature", "updated_at"), db, "latest",
                     ["sensor_id"], TYPES, driver=DRIVER)
    updates = upserts.latest_arrivals(_readings(spark))
    jdbc.upsert(updates, db, "latest", ["sensor_id"], TYPES, stamp_col="updated_at", driver=DRIVER)
    got = jdbc.read_table(spark, db, "latest", driver=DRIVER).select("sensor_id", "ts_ms", "temperature")
    want = upserts.merge_latest(target, _readings(spark)).select("sensor_id", "ts_ms", "temperature")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_update_touches_matched_rows_only(spark, db):
    jdbc.execute(spark, db, ["CREATE TABLE latest (sensor_id VARCHAR(64) NOT NULL, "
                             "ts_ms BIGINT, temperature DOUBLE)"], driver=DRIVER)
    target = read_table(spark, folder("sf0.001"), "sensor_latest").select("sensor_id", "ts_ms", "temperature")
    jdbc.append_once(target, db, "latest", ["sensor_id"], TYPES, driver=DRIVER)
    usable = _readings(spark).where("sensor_id is not null and sensor_id <> '' and temperature is not null")
    per_key = usable.groupBy("sensor_id", "ts_ms").agg(F.max_by("temperature", "seq").alias("temperature"))
    jdbc.update(per_key, db, "latest", ["sensor_id", "ts_ms"], ["temperature"], TYPES, driver=DRIVER)
    got = jdbc.read_table(spark, db, "latest", driver=DRIVER)
    want = upserts.update_matched(target, _readings(spark)).drop("changed")
    assert got.count() == target.count()
    assert got.exceptAll(want).count() == 0


def test_append_once_never_writes_twice(spark, db):
    jdbc.execute(spark, db, ["CREATE TABLE readings (id BIGINT GENERATED ALWAYS AS IDENTITY, seq BIGINT NOT NULL, "
                             "sensor_id VARCHAR(64), ts_ms BIGINT, temperature DOUBLE, "
                             "created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP)"], driver=DRIVER)
    valid = upserts.valid_with_ids(_readings(spark)).select("seq", "sensor_id", "ts_ms", "temperature")
    first = jdbc.append_once(valid, db, "readings", ["seq"], TYPES, driver=DRIVER)
    again = jdbc.append_once(valid, db, "readings", ["seq"], TYPES, driver=DRIVER)
    assert first == valid.count() and again == 0
    assert jdbc.query_scalar(spark, db, "SELECT COUNT(DISTINCT id) FROM readings", driver=DRIVER) == first


def test_replayed_batch_adds_nothing(spark, db):
    jdbc.execute(spark, db, [
        "CREATE TABLE loaded (seq BIGINT, sensor_id VARCHAR(64), ts_ms BIGINT, temperature DOUBLE)",
        jdbc.PROGRESS_DDL.format(table="progress")], driver=DRIVER)
    write = jdbc.exactly_once_batches(db, "loaded", "progress", "q1", TYPES, driver=DRIVER)
    batch = _readings(spark).limit(50).select("seq", "sensor_id", "ts_ms", "temperature")
    write(batch, 0)
    write(batch, 0)
    assert jdbc.query_scalar(spark, db, "SELECT COUNT(*) FROM loaded", driver=DRIVER) == 50
