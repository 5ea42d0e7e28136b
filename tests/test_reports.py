"""Results of the alert report, the stream's lateness labels and the row limit."""

from collections import defaultdict

from streamkeel.functions.rules import has_key, keyed_values
from streamkeel.operators import running, timers, transforms
from streamkeel.plans import jobs
from streamkeel.sources.tables import read_table
from streamkeel.streaming.jobs import streaming_late_routing
from tests.conftest import folder


def test_alert_digest_counts_what_each_detector_raises(spark):
    where = folder("sf0.001")
    readings = read_table(spark, where, "readings")
    over = transforms.threshold_alerts(readings).select("seq").join(readings, "seq").where(has_key())
    times = defaultdict(list)
    for r in over.collect():
        times[r["sensor_id"], "threshold"].append(r["ts_ms"])
    for r in running.change_alerts(readings).collect():
        times[r["sensor_id"], "change"].append(r["ts_ms"])
    for r in timers.sustained_rise(readings).collect():
        times[r["sensor_id"], "sustained_rise"].append(r["alert_ts_ms"])
    for r in timers.inactivity_timeout(readings).where("kind = 'timeout'").collect():
        times[r["sensor_id"], "inactivity"].append(r["ts_ms"])
    for r in timers.spike_recovery(readings).collect():
        times[r["sensor_id"], r["event"]].append(r["event_ts_ms"])
    got = {(r["sensor_id"], r["alert_type"]): (r["n_alerts"], r["first_ts_ms"])
           for r in jobs.alert_digest(spark, where).collect()}
    assert got == {key: (len(found), min(found)) for key, found in times.items()}


def test_late_routing_labels_every_reading_once(spark):
    where = folder("sf0.001")
    labels = streaming_late_routing(spark, where).collect()
    readings = keyed_values(read_table(spark, where, "readings")).select("seq").collect()
    assert sorted(r["seq"] for r in labels) == sorted(r["seq"] for r in readings)
    for r in labels:
        end, watermark = r["ts_ms"] // 10_000 * 10_000 + 10_000, r["wm_ms"]
        on_time = watermark is None or watermark < end
        assert r["status"] == ("on_time" if on_time else "late_accepted" if watermark < end + 2_000 else "dropped")


def test_limit_returns_rows_of_the_table(spark):
    where = folder("sf0.001")
    got = jobs.limit_rows(spark, where)
    rows = read_table(spark, where, "readings").select(got.columns)
    assert got.count() == 5 and got.exceptAll(rows).count() == 0
