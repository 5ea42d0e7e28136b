"""Episodes against plain versions on the odd tables too, with slices narrow enough to cut every episode."""

import duckdb
import pytest

from streamkeel.operators import episodes, exposure
from streamkeel.plans import reference_sql
from streamkeel.sources.tables import read_table
from tests.compare import assert_same_rows, duck_result
from tests.conftest import folder

MINUTE = 60_000
TABLES = {
    "login_burst_sources": ("logins", "gateway_logins"), "account_takeover_review": ("logins", "order_events"),
    "flapping_episodes": ("readings",), "sensor_pause_report": ("readings",), "minute_temperature_series": ("readings",)}

EXPOSURE = {
    "thermal_stress_report": ("readings",), "confirmed_heat_incidents": ("readings", "sensor_meta"), "sensor_fault_report": ("readings",)}


@pytest.mark.parametrize("name", [*TABLES, *EXPOSURE])
def test_narrow_slices_change_nothing(spark, name):
    where = folder("odd")
    module, names = (episodes, TABLES[name]) if name in TABLES else (exposure, EXPOSURE[name])
    tables = [read_table(spark, where, table) for table in names]
    assert_same_rows(getattr(module, name)(*tables, slice_ms=7 * MINUTE), duck_result(where, reference_sql.load(name)))


def test_overlapping_spans_of_one_busy_address(spark):
    """Made-up attempts: users take turns so that spans overlap, touch, or fall just short."""
    attempts = [(i, f"user_{i % 4 // (1 + i % 3)}" if i % 7 else None, " FAIL" if i % 5 else "success", (i * 37 % 97) * 61_000 + i // 97 * 7_000_000,
                 "192.0.2.1 " if i % 11 else "") for i in range(400)]
    logins = spark.createDataFrame(attempts, "attempt_id long, user_id string, status string, ts_ms long, ip string")
    other = logins.limit(0).withColumnRenamed("attempt_id", "entry_id")
    connection = duckdb.connect()
    connection.register("logins", logins.toPandas())
    connection.register("gateway_logins", other.toPandas().astype({"ts_ms": "int64", "ip": "str", "status": "str", "user_id": "str"}))
    wanted = connection.execute(reference_sql.load("login_burst_sources")).df()
    assert len(wanted) > 1
    assert_same_rows(episodes.login_burst_sources(logins, other, slice_ms=4 * MINUTE), wanted)
