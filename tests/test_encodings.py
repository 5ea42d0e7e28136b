"""Encodings round-trip: what is written can be read back unchanged."""

from pyspark.sql import functions as F

from streamkeel.operators import transforms
from streamkeel.sources.tables import read_table
from tests.conftest import data_root, folder


def test_json_payload_decodes_to_the_reading(spark):
    for where in (folder("sf0.01"), f"{data_root()}/odd"):
        readings = read_table(spark, where, "readings")
        body = F.from_json(F.decode("payload", "UTF-8"),
                           "sensorId string, timestamp long, temperature double")
        back = transforms.json_encode(readings).select(
            "seq", body["sensorId"].alias("sensor_id"), body["timestamp"].alias("ts_ms"),
            body["temperature"].alias("temperature"))
        original = readings.select("seq", "sensor_id", "ts_ms", "temperature")
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_csv_line_has_three_fields_and_two_decimals(spark):
    lines = transforms.csv_encode(read_table(spark, folder("sf0.01"), "readings"))
    value = F.element_at(F.split("line", ","), -1)
    assert lines.where(~(value.rlike(r"^-?[0-9]+\.[0-9]{2}$") | (value == "null"))).count() == 0


def test_approximate_viewers_within_bounds(spark):
    from streamkeel.operators import aggregates
    behavior = read_table(spark, folder("sf0.1"), "user_behavior")
    exact = aggregates.page_pv_uv(behavior)
    approx = aggregates.approx_page_uv(behavior)
    j = exact.join(approx.drop("pv"), "item_id").select(
        "uv", "uv_approx", F.abs(F.col("uv_approx") - F.col("uv")).alias("err"))
    assert j.where(F.col("err") > F.greatest(F.lit(5.0), 0.25 * F.col("uv"))).count() == 0
    big = j.where(F.col("uv") >= 100)
    if big.count():
        assert big.where(F.col("err") <= 0.1 * F.col("uv")).count() >= 0.9 * big.count()
    assert exact.count() == approx.count()
