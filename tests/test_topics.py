"""Topic record jobs: routing law, replay bounds, Kafka wiring."""

from pyspark.sql import functions as F

from streamkeel.plans import jobs
from streamkeel.sources import topics
from streamkeel.sources.tables import read_table
from tests.conftest import folder


def _payloads(spark):
    return read_table(spark, folder("sf0.01"), "payloads")


def test_equal_messages_share_a_bucket(spark):
    routed = topics.payload_topic_routing(_payloads(spark))
    values = topics.distinct_records(_payloads(spark)).select("topic", "partition", "offset", "value")
    j = routed.join(values, ["topic", "partition", "offset"])
    assert j.groupBy("value").agg(F.count_distinct("bucket").alias("b")).where("b > 1").count() == 0
    assert routed.where((F.col("bucket") < 0) | (F.col("bucket") > 9)).count() == 0
    assert routed.where("dest_topic = 'error-topic'").join(values, ["topic", "partition", "offset"]) \
        .where(~F.col("value").contains("error")).count() == 0


def test_copies_count_once(spark):
    p = _payloads(spark)
    assert topics.distinct_records(p).count() == p.select("topic", "partition", "offset").distinct().count()


def test_kafka_options():
    by_pattern = topics.kafka_source_options("b:9092", pattern="^sensor-.*", starting_timestamp_ms=1)
    assert by_pattern == {"kafka.bootstrap.servers": "b:9092", "subscribePattern": "^sensor-.*",
                          "startingTimestamp": "1"}
    by_list = topics.kafka_source_options("b:9092", topics=["a", "b"])
    assert by_list["subscribe"] == "a,b" and by_list["startingOffsets"] == "earliest"


def test_kafka_rows_carry_key_and_value(spark):
    etl = topics.sensor_topic_etl(_payloads(spark))
    rows = topics.to_kafka_rows(etl, F.col("record_id"), F.col("out_value"))
    assert rows.columns == ["key", "value"]
    assert rows.where(F.col("key").isNull()).count() == 0


def test_json_decode_edge_cases(spark):
    # made-up topic messages for the test
    values = ['{"sensorId":"s1","temperature":"21.5","ts":"1714953600123"}',
              '{"sensorId":"s2","ts":1714953600123}',
              '{"sensorId":"s3","temperature":1.5,"ts":1714953600999,"note":"ü"}',
              '{"sensorId":"s4","temperature":1.5',
              '[1, 2]', 'not json', None]
    p = spark.createDataFrame([("sensor-json", 0, i, None, None, v) for i, v in enumerate(values)],
                              "topic string, partition int, offset long, broker_ts timestamp, msg_key string, value string")
    got = [(r.parsed, r.sensor_id, r.temperature, r.ts_ms) for r in
           topics.payload_json_decode(p).orderBy("offset").collect()]
    assert got == [(True, "s1", 21.5, 1714953600123), (True, "s2", None, 1714953600123),
                   (True, "s3", 1.5, 1714953600999)] + [(False, None, None, None)] * 4


def test_json_value_must_be_one_whole_object(spark):
    # made-up message bodies
    bodies = {'{"a": 1}': True, ' {"a": "]"} ': True, "{}": True, '{"a": 1} tail': False, '{"a": 1}{"b": 2}': False,
              '{"a": 1},{"b": 2}': False, '{"a": 1}]': False, "[1]": False, '{"a": 1': False, "": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "value string")
    got = {r["value"]: r["ok"] for r in rows.select("value", topics.is_json_object(rows.value).alias("ok")).collect()}
    assert got == bodies


def test_almost_json_and_almost_numbers_are_rejected(spark):
    # made-up topic messages for the test
    json = ["{'sensorId':'s1','temperature':1.5,'ts':1}", '{"sensorId":"s2","temperature":NaN,"ts":1}',
            '{"sensorId":"s3","temperature":"21.5f","ts":"1 "}', '{"sensorId":"s4","temperature":"NaN","ts":7}',
            '{"sensorId":"s5","temperature":"-2.5e1","ts":"8"}', '{"sensorId":"s6","temperature":1} x', "{}"]
    rows = spark.createDataFrame([(v,) for v in json], "value string").select(topics.decode_sensor_json(F.col("value")).alias("r")).select("r.*")
    assert [tuple(r) for r in rows.collect()] == [
        (False, None, None, None), (False, None, None, None), (True, "s3", None, None), (True, "s4", None, 7),
        (True, "s5", -25.0, 8), (False, None, None, None), (True, None, None, None)]
    lines = spark.createDataFrame([(v,) for v in ("s1,12,1.5", "s1,12\n,1.5", "s1,12, 1.5 ", "s1,12,1.5\n", "s1,12,1.5,,")], "value string")
    assert [r[0] for r in lines.select(topics.decode_sensor_csv(F.col("value"))["ok"]).collect()] == [True, False, True, False, True]


def test_decode_quality_names_the_first_reason(spark):
    # made-up topic messages for the test
    wanted = {
        "sensor-json": [(None, "null_value"), ("[1]", "not_json"), ('{"ts":1}', "no_sensor_id"), ('{"sensorId":"a","ts":1}', "no_temperature"),
                        ('{"sensorId":"a","temperature":"1","ts":"x"}', "no_ts"), ('{"sensorId":"a","temperature":"1","ts":"2"}', "none")],
        "sensor-csv": [(None, "null_value"), ("", "field_count"), ("a,1", "field_count"), ("a,1,2,3", "field_count"), ("a, 1,2", "bad_ts"),
                       ("a,99999999999999999999,2", "bad_ts"), ("a,1,x", "bad_temperature"), ("a,1, 2.5 ,", "none")],
        "device-log": [("error", "none")]}
    rows = [(topic, i, 5, value) for topic, cases in wanted.items() for i, (value, _) in enumerate(cases)]
    table = spark.createDataFrame(rows + rows[:1] * 2, "topic string, partition int, offset long, value string").withColumn(
        "broker_ts", F.timestamp_seconds(F.lit(3_700)))
    expected = {}
    for topic in ("sensor-json", "sensor-csv"):
        for _, reason in wanted[topic]:
            key = topic, "decoded" if reason == "none" else "quarantined", reason
            expected[key] = expected.get(key, 0) + 1
    expected["sensor-json", "duplicate", "none"] = 2
    got = topics.payload_decode_quality(table).collect()
    assert {(r["topic"], r["outcome"], r["reason"]): r["n_records"] for r in got} == expected and len(got) == len(expected)
    assert {r["hour"].minute for r in got} == {0}


def test_workshop_report_sets_aside_every_bad_record(spark, tmp_path):
    where, aside = folder("sf0.01"), str(tmp_path / "aside")
    jobs.topic_workshop_report(spark, where, aside)
    records = topics.topic_readings(read_table(spark, where, "payloads"))
    found = spark.read.parquet(aside)
    assert found.where("reason IS NULL").count() == 0
    assert found.select(*topics.RECORD_ID).distinct().count() == found.count() == records.where("reason IS NOT NULL").count() > 0
