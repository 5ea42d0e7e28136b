"""Reports on held readings over dense made-up readings, where stretches touch, overlap and end together."""

import random

import duckdb
import pytest

from streamkeel.operators import exposure
from streamkeel.plans import reference_sql
from tests.compare import assert_same_rows

READINGS = "seq long, sensor_id string, ts_ms long, temperature double"


@pytest.mark.parametrize("name", ["confirmed_heat_incidents", "sensor_drift_report", "sensor_fault_report", "thermal_stress_report"])
def test_dense_readings(spark, name):
    draw = random.Random(11)
    readings = spark.createDataFrame([
        (i, draw.choice(["a", "b", "c", "d", "e", "A", "", None]), draw.randrange(2_000) * 1_000 + 86_000_000,
         draw.choice([9.0, 14.5, 15.0, 22.0, 30.0, 31.0, 33.5, 200.0, None])) for i in range(2_500)], READINGS)
    meta = spark.createDataFrame([("a", "w"), ("b", "w"), ("c", "w"), ("d", "v"), ("e", "v"), ("A", None)], "sensor_id string, workshop string")
    connection = duckdb.connect()
    connection.register("readings", readings.toArrow())
    connection.register("sensor_meta", meta.toArrow())
    wanted = connection.execute(reference_sql.load(name)).df()
    assert len(wanted) > 5
    tables = [readings, meta] if name in ("confirmed_heat_incidents", "sensor_drift_report") else [readings]
    more = {} if name == "sensor_drift_report" else {"slice_ms": 60_000}
    assert_same_rows(getattr(exposure, name)(*tables, **more), wanted)
